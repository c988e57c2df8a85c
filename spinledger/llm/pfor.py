"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of `BLOCK_SIZE`. All numbers are little-endian. The block layout is:

    base u32, width u8, n_exceptions u8, high_bytes u8
    the low `width` bits of each delta (value minus `base`), bit-packed
    per exception: its position u8, and its remaining bits in `high_bytes` bytes

`base` is the block's minimum, and `width` is the bit width that fits a given percentile of the
deltas. The final block is padded with its last value.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

BLOCK_SIZE = 128
PERCENTILE = 90

_WORD_DTYPE = np.dtype("<u4")
_HEADER_DTYPE = np.dtype(
    [
        ("base", _WORD_DTYPE),
        ("width", "u1"),
        ("n_exceptions", "u1"),
        ("high_bytes", "u1"),
    ]
)


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values`, returning the encoded bytes and the byte offset of each block."""
    blocks = np.pad(
        values.astype(_WORD_DTYPE), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    header = np.zeros(len(blocks), _HEADER_DTYPE)
    header["base"] = blocks.min(axis=1)
    deltas = blocks - header["base"][:, None]
    sorted_deltas = np.sort(deltas, axis=1)
    width = _bit_length(
        sorted_deltas[:, max(math.ceil(BLOCK_SIZE * percentile / 100), 1) - 1]
    )
    max_packed = ((1 << width) - 1).astype(_WORD_DTYPE)[:, None]
    block_ids, positions = np.nonzero(deltas > max_packed)
    header["width"] = width
    header["n_exceptions"] = np.bincount(block_ids, minlength=len(blocks))
    header["high_bytes"] = (_bit_length(sorted_deltas[:, -1]) - width + 7) // 8

    sizes = _fixed_size(header) + header["n_exceptions"] * (
        header["high_bytes"].astype(int) + 1
    )
    block_offsets = np.cumsum(sizes) - sizes
    data = np.zeros(sizes.sum(), np.uint8)
    for bits in np.unique(width).tolist():
        has_width = width == bits
        fixed_bytes = np.hstack(
            [
                header[has_width].view(np.uint8).reshape(-1, _HEADER_DTYPE.itemsize),
                _pack(deltas[has_width] & max_packed[has_width], bits),
            ]
        )
        sliding_window_view(data, fixed_bytes.shape[1], writeable=True)[
            block_offsets[has_width]
        ] = fixed_bytes

    _, exception_offsets = _locate_exceptions(header, block_offsets)
    data[exception_offsets] = positions
    high_bits = deltas[block_ids, positions] >> width[block_ids]
    for byte in range(_WORD_DTYPE.itemsize):
        has_byte = header["high_bytes"][block_ids] > byte
        data[exception_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte & 0xFF
        )
    return data, block_offsets


def decode(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at `block_offsets`, which may be any subset of the block index."""
    block_offsets = block_offsets.astype(np.int64)
    header = (
        data[block_offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    deltas = np.zeros((len(block_offsets), BLOCK_SIZE), _WORD_DTYPE)
    for bits in set(header["width"].tolist()) - {0}:
        has_width = header["width"] == bits
        packed = sliding_window_view(data, BLOCK_SIZE * bits // 8)[
            block_offsets[has_width] + _HEADER_DTYPE.itemsize
        ]
        deltas[has_width] = _unpack(packed, bits)

    block_ids, exception_offsets = _locate_exceptions(header, block_offsets)
    high_bits = np.zeros(len(block_ids), _WORD_DTYPE)
    for byte in range(_WORD_DTYPE.itemsize):
        has_byte = header["high_bytes"][block_ids] > byte
        high_bits[has_byte] |= (
            data[exception_offsets[has_byte] + 1 + byte].astype(_WORD_DTYPE) << 8 * byte
        )
    deltas[block_ids, data[exception_offsets]] |= (
        high_bits << header["width"][block_ids]
    )
    return (deltas + header["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1].astype(np.int64)


def _fixed_size(header: np.ndarray) -> np.ndarray:
    return _HEADER_DTYPE.itemsize + header["width"].astype(np.int64) * (BLOCK_SIZE // 8)


def _locate_exceptions(
    header: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block id and byte offset of each exception."""
    counts = header["n_exceptions"].astype(np.int64)
    block_ids = np.repeat(np.arange(len(header)), counts)
    rank = np.arange(len(block_ids)) - (np.cumsum(counts) - counts)[block_ids]
    return block_ids, (block_offsets + _fixed_size(header))[block_ids] + rank * (
        header["high_bytes"][block_ids] + 1
    )


def _pack(blocks: np.ndarray, bits: int) -> np.ndarray:
    """Bit-pack each group of 32 values into `bits` words, vectorized across groups."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, 32).T)
    words = np.zeros((bits + 1, lanes.shape[1]), _WORD_DTYPE)
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * bits, 32)
        words[word] |= values << shift
        if shift + bits > 32:
            words[word + 1] |= values >> (32 - shift)
    return np.ascontiguousarray(words[:bits].T).view(np.uint8).reshape(len(blocks), -1)


def _unpack(packed: np.ndarray, bits: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view(_WORD_DTYPE).reshape(-1, bits).T)
    lanes = np.empty((32, words.shape[1]), _WORD_DTYPE)
    for lane in range(32):
        word, shift = divmod(lane * bits, 32)
        lanes[lane] = words[word] >> shift
        if shift + bits > 32:
            lanes[lane] |= words[word + 1] << (32 - shift)
    return (lanes & np.uint32(2**bits - 1)).T.reshape(-1, BLOCK_SIZE)

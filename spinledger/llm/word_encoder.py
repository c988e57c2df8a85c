"""Vectorized pre-tokenization: split batches of text into words for byte-level BPE to encode.

A word is a run of letters, digits or other symbols, with at most one leading space; an
English contraction; a run of whitespace; or one of the tokenizer's added tokens.
"""

import re
import sys
from array import array
from collections.abc import Mapping
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from spinledger.llm import corpus

ID_TYPE = np.dtype("<u4")

# Each Python worker caches token IDs for this many words (about 50 MB). Common words appear
# early, so the cache keeps the first words it sees and resets only after many more misses.
WORD_CACHE_SIZE = 345_000

_MAX_CACHED_WORD_LENGTH = 32
_MISSES_BEFORE_CACHE_RESET = 8 * WORD_CACHE_SIZE
_OTHER, _LETTER, _DIGIT, _BLANK = range(4)
_CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


class WordEncoder:
    """Encodes texts by encoding each distinct word once. Subclasses implement `encode_word`."""

    def __init__(self, added_tokens: Mapping[bytes, int]):
        self._added_ids = {
            token: [token_id] for token, token_id in added_tokens.items()
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"\xff")
        self._kinds = _build_character_classes()
        self._known: dict[bytes, bytes] = {}
        self._n_misses = 0

    def encode_word(self, word: bytes) -> list[int]:
        """Return the token IDs of a word that is not an added token."""
        raise NotImplementedError

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token IDs of each text. Texts must be valid UTF-8."""
        data = b"".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        word_starts = self._word_starts(data, text_starts.tolist())
        words = split_bytes(data, word_starts).dictionary_encode()

        ids_per_word = self._ids_of(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, byte_offsets = concat_bytes(ids_per_word.take(words.indices))
        offsets = (
            byte_offsets[np.searchsorted(word_starts, text_starts)] // ID_TYPE.itemsize
        )
        return pa.ListArray.from_arrays(offsets, np.frombuffer(ids, "<i4", offsets[-1]))

    def _ids_of(self, words: list[bytes]) -> pa.BinaryArray:
        """Return each word's token IDs packed as `ID_TYPE`, using the cache where possible."""
        if self._n_misses > _MISSES_BEFORE_CACHE_RESET:
            self._known, self._n_misses = {}, 0
        packed_ids = list(map(self._known.get, words))
        misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        self._n_misses += len(misses)
        for index in misses:
            word = words[index]
            packed_ids[index] = array(
                "I", self._added_ids.get(word) or self.encode_word(word)
            ).tobytes()
            if (
                len(self._known) < WORD_CACHE_SIZE
                and len(word) <= _MAX_CACHED_WORD_LENGTH
            ):
                self._known[word] = packed_ids[index]
        return pa.array(packed_ids, pa.binary())

    def _word_starts(self, data: bytes, text_starts: list[int]) -> np.ndarray:
        """Return the byte offset of each word, followed by the end offset of the last one."""
        text_spans = list(pairwise(text_starts))
        added_spans = [
            match.span()
            for span in text_spans
            for match in self._added.finditer(data, *span)
        ]
        # A trailing space is the end sentinel. `char_offsets` points to each character's first byte.
        padded = data + b" "
        char_offsets = np.flatnonzero(np.frombuffer(padded, np.uint8) & 0xC0 != 0x80)
        code_points = np.frombuffer(padded.decode().encode("utf-32-le"), "<u4")
        is_boundary = np.zeros(len(code_points), bool)
        is_boundary[
            np.searchsorted(char_offsets, [*text_starts, *np.ravel(added_spans)])
        ] = True

        char_classes = self._kinds.take(code_points)
        is_last_whitespace = (
            (char_classes[:-1] == _BLANK)
            & (char_classes[1:] != _BLANK)
            & ~is_boundary[1:]
        )
        is_word_start = is_boundary.copy()
        is_word_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_word_start[:-1] |= is_last_whitespace

        contraction_spans = [
            match.span()
            for span in text_spans
            for match in _CONTRACTION_PATTERN.finditer(data, *span)
        ]
        for start, end in np.searchsorted(char_offsets, contraction_spans).tolist():
            if is_word_start[start] and not is_boundary[start + 1 : end].any():
                is_word_start[start + 1], is_word_start[end] = False, True
        for start, end in np.searchsorted(char_offsets, added_spans).tolist():
            is_word_start[start + 1 : end] = False
        return char_offsets[is_word_start]


def valid_text_bytes() -> Column:
    """Return the text as a UTF-8 binary column `data`, replacing malformed bytes with U+FFFD."""
    return F.make_valid_utf8(corpus.text()).cast("binary").alias("data")


def split_bytes(data, offsets: np.ndarray) -> pa.BinaryArray:
    """Split `data` into the slices between consecutive `offsets`, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_bytes(values: pa.BinaryArray) -> tuple[pa.Buffer, np.ndarray]:
    """Return the data buffer and offsets of an unsliced array. Inverse of `split_bytes`."""
    _, offsets, data = values.buffers()
    return data, np.frombuffer(offsets, np.int32, len(values) + 1)


def pack_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of token IDs into bytes as `ID_TYPE`."""
    values = ids.values.to_numpy().astype("<i4", copy=False)
    return split_bytes(values, ids.offsets.to_numpy() * ID_TYPE.itemsize)


@cache
def _build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Unicode versions differ on what counts as a letter, so use the tokenizer library's regex engine.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    chunks = [
        chunk.tobytes().decode("utf-32-le") for chunk in np.array_split(code_points, 64)
    ]
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, exclude_pattern in (
        (_LETTER, r"\P{L}+"),
        (_DIGIT, r"\P{N}+"),
        (_BLANK, r"\S+"),
    ):
        members = "".join(
            map(normalizers.Replace(Regex(exclude_pattern), "").normalize_str, chunks)
        )
        char_classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return char_classes

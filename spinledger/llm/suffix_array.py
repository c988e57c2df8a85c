"""Per-task steps of the repeated substring search: segmenting texts and scanning a bucket.

A window is a substring of the minimum repeat length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Sentinel for the preceding byte at the start of a segment, or of a left-diverse interval (one
# whose suffixes have different preceding bytes).
DIVERSE = 256

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_WINDOW_BATCH_SIZE = 2**18


def hash_windows(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes using prefix doubling."""
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64)
    width = 1
    while width < length:
        step = min(width, length - width)
        combined = hashes[:-step] * np.uint64(_GOLDEN_RATIO * (2 * width + 1) % 2**64)
        combined += hashes[step:]
        combined ^= combined >> np.uint64(29)
        hashes, width = combined, width + step
    return hashes.view(np.int64)


def split_into_segments(
    data: bytes, window: int, anchor_length: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (start, anchor, bytes) for segments that together cover every window exactly once.

    A window's anchor (minimizer) is the minimum hash of its `anchor_length`-byte substrings, so
    equal windows have equal anchors. A segment is a run of windows with the same anchor.
    """
    hashes_per_window = window - anchor_length + 1
    for base in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        block = data[base : base + _WINDOW_BATCH_SIZE + window - 1]
        hashes = anchors = hash_windows(block, anchor_length)
        width = 1
        while width < hashes_per_window:
            step = min(width, hashes_per_window - width)
            anchors = np.minimum(anchors[:-step], anchors[step:])
            width = width + step
        starts = _find_segment_starts(hashes, anchors, hashes_per_window)
        ends = [*starts[1:], len(anchors)]
        for start, end, anchor in zip(starts, ends, anchors[starts].tolist()):
            yield base + start, anchor, block[start : end + window - 1]


def _find_segment_starts(
    hashes: np.ndarray, anchors: np.ndarray, hashes_per_window: int
) -> list[int]:
    """Split where the anchor changes, and at intervals where it moves to an identical substring.

    The latter happens in periodic text. The first such split makes the anchor count as shared,
    and another every `hashes_per_window` windows keeps segments short.
    """
    anchor_changed = anchors[1:] != anchors[:-1]
    candidates = np.flatnonzero(
        anchor_changed | (hashes[: len(anchor_changed)] == anchors[:-1])
    )
    is_boundary = anchor_changed[candidates]
    is_boundary[1:] |= is_boundary[:-1] | (
        candidates[1:] // hashes_per_window != candidates[:-1] // hashes_per_window
    )
    is_boundary[:1] = True
    return [0, *(candidates[is_boundary] + 1).tolist()]


@dataclass(frozen=True)
class EnhancedSuffixArray:
    """Sorted segment suffixes with longest common prefix (LCP) lengths and preceding bytes."""

    suffixes: Sequence[bytes]
    places: Sequence[tuple[int, int]]
    left: Sequence[int]
    common: Sequence[int]

    @classmethod
    def build(cls, segments: Sequence[bytes], segment_counts: np.ndarray, window: int):
        """Index the suffixes that can start a maximal repeat; `places` holds (segment, offset).

        A segment that occurs more than once in the corpus, per `segment_counts`, is indexed twice.
        """
        entries = sorted(
            (segments[segment][offset:], (segment, offset), left)
            for segment, offset, left in zip(
                *_find_candidate_starts(segments, segment_counts, window)
            )
        )
        suffixes, locations, left = zip(*entries) if entries else ((), (), ())
        return cls(
            suffixes,
            locations,
            left,
            [_common_prefix_length(a, b) for a, b in pairwise(suffixes)],
        )

    def maximal_repeats(self, window: int) -> Iterator[tuple[int, int, int]]:
        """Yield (length, first rank, end rank) for every maximal repeat, inner intervals first.

        Uses the bottom-up LCP interval tree traversal of Abouelhoda, Kurtz and Ohlebusch (2004).
        Every interval is right-maximal; it is a maximal repeat if the preceding bytes of its
        suffixes also differ.
        """
        stack = [[0, 0, DIVERSE]]
        for rank, (left, lcp) in enumerate(zip(self.left, [*self.common, 0])):
            first_rank = rank
            while lcp < stack[-1][0]:
                length, first_rank, interval_left = stack.pop()
                left = left if left == interval_left else DIVERSE
                if left == DIVERSE and length >= window:
                    yield length, first_rank, rank + 1
            if lcp > stack[-1][0]:
                stack.append([lcp, first_rank, left])
            elif stack[-1][2] != left:
                stack[-1][2] = DIVERSE


def _find_candidate_starts(
    segments: Sequence[bytes], segment_counts: np.ndarray, window: int
) -> list[list[int]]:
    """Return the segment indices, offsets and preceding bytes of left-diverse repeated windows.

    Windows are compared by hash. A collision can only add an unnecessary suffix.
    """
    data = b"".join(segments)
    window_counts = np.array([len(segment) - window + 1 for segment in segments])
    segment_ids = np.repeat(np.arange(len(segments)), window_counts)
    window_ids = np.arange(len(segment_ids))
    offsets = window_ids - (np.cumsum(window_counts) - window_counts)[segment_ids]
    positions = window_ids + segment_ids * (window - 1)
    left = np.frombuffer(data, np.uint8)[positions - 1].astype(np.int16)
    left[offsets == 0] = DIVERSE

    hashes = hash_windows(data, window)[positions]
    order = np.argsort(hashes)
    hashes = hashes[order]
    sorted_left = left[order]
    weights = np.minimum(segment_counts, 2)[segment_ids[order]]
    same_hash = hashes[1:] == hashes[:-1]
    group_ids = np.concatenate([[0], np.cumsum(~same_hash)])
    is_candidate = np.zeros(len(group_ids), bool)
    is_candidate[
        group_ids[1:][
            same_hash
            & ((sorted_left[1:] != sorted_left[:-1]) | (sorted_left[1:] == DIVERSE))
        ]
    ] = True
    is_candidate[group_ids[(sorted_left == DIVERSE) & (weights > 1)]] = True
    selected = np.repeat(order, weights * is_candidate[group_ids])
    return [column[selected].tolist() for column in (segment_ids, offsets, left)]


def _common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    difference = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (difference.bit_length() + 7) // 8

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spinledger.llm import queries
from spinledger.llm.repeats import remove_repeats, find_repeat_groups
from spinledger.llm.suffix_array import EnhancedSuffixArray, split_into_segments
from tests.compare import sort_rows, rows
from tests.llm.samples import (
    documents,
    edge_case_rows,
    generate_prose,
    read_stored_rows,
    with_clashing_columns,
)


def windows(data: bytes, length: int) -> list[bytes]:
    return [data[start : start + length] for start in range(len(data) - length + 1)]


def brute_force(input_rows, length):
    """Yield the expected (doc_id, n_bytes, spans, kept) rows by counting every sliding window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in input_rows]
    counts = Counter(
        hash(window) for _, data in texts for window in windows(data, length)
    )
    for doc_id, data in texts:
        covered = bytearray(len(data))
        for start, window in enumerate(windows(data, length)):
            if counts[hash(window)] > 1:
                covered[start : start + length] = b"\1" * length
        kept = b"".join(
            data[slice(*gap.span())] for gap in re.finditer(b"\0+", covered)
        )
        yield doc_id, len(data), [
            run.span() for run in re.finditer(b"\1+", covered)
        ], kept


def maximal_repeats(texts: list[bytes], min_length: int) -> dict[bytes, set]:
    """Map each maximal repeat to its (text index, start) positions by enumerating substrings."""
    occurrences = defaultdict(set)
    for index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].add((index, start))

    def is_diverse(positions, shift):
        return (
            len(
                {
                    texts[i][max(s + shift, 0) : s + shift + 1] or (i, s)
                    for i, s in positions
                }
            )
            > 1
        )

    return {
        r: p
        for r, p in occurrences.items()
        if is_diverse(p, -1) and is_diverse(p, len(r))
    }


def run_repeat_removal(spark, input_rows, *args):
    result = remove_repeats(with_clashing_columns(documents(spark, input_rows)), *args)
    return sort_rows(
        (i, n, list(map(tuple, spans)), kept) for i, n, spans, kept in result.collect()
    )


@settings(max_examples=200, deadline=None)
@given(
    st.text("ab", max_size=120).map(str.encode), st.integers(1, 12), st.integers(0, 12)
)
def test_segments_cover_each_window_once_and_repeats_share_an_anchor(
    data, anchor_length, extra
):
    length = anchor_length + extra
    segments = list(split_into_segments(data, length, anchor_length))
    pairs = [
        (window, anchor)
        for _, anchor, part in segments
        for window in windows(part, length)
    ]
    assert [window for window, _ in pairs] == windows(data, length)
    assert len(set(pairs)) == len(dict(pairs))
    anchor_counts = Counter(anchor for _, anchor, _ in segments)
    assert all(
        anchor_counts[anchor] > 1 for (_, anchor), n in Counter(pairs).items() if n > 1
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text("ab\0", min_size=3, max_size=14).map(str.encode), min_size=1, max_size=5
    )
)
def test_suffix_array_finds_all_maximal_repeats_and_occurrences(texts):
    index = EnhancedSuffixArray.build(texts, np.ones(len(texts), int), 3)
    actual = {
        index.suffixes[a][:n]: set(index.places[a:b])
        for n, a, b in index.maximal_repeats(3)
    }
    assert actual == maximal_repeats(texts, 3)


def test_handles_edge_cases_document_boundaries_and_periodic_text(spark, either_plan):
    shared = generate_prose(1, 200).encode("ascii", "ignore").decode()
    input_rows = [
        *edge_case_rows(),
        (1, f"<{shared[:200]}> <{shared[300:499]}>"),
        (2, f"[{shared[:200]}] [{shared[300:499]}]"),
        (3, shared[600:750]),
        (4, shared[750:900]),
        (5, shared[600:900]),
        (6, "a" * 200),
        (7, "b" * 201),
        (8, "xyz " * 100_000),
        (9, generate_prose(906, 45_000)[215_000:235_000]),
    ]
    assert run_repeat_removal(spark, input_rows) == sort_rows(
        brute_force(input_rows, 200)
    )


def test_splitting_skewed_anchors_preserves_all_repeats(spark):
    line = "the same line stands in every text"
    input_rows = [
        (i, f"{generate_prose(i % 70, 9)} {line} {generate_prose(i, 9)}")
        for i in range(90)
    ]
    input_rows += [(100 + i, generate_prose(0, 30)) for i in range(40)]
    assert run_repeat_removal(spark, input_rows, 40, 5) == sort_rows(
        brute_force(input_rows, 40)
    )


def test_groups_list_full_repeats_with_all_occurrences(spark):
    passage = generate_prose(2, 400).encode("ascii", "ignore").decode()[:1_500]
    input_rows = [
        (1, f"<{passage}>"),
        (2, f"[[{passage}]] ({passage})"),
        (3, f"#{passage[:250]}#"),
    ]
    groups = defaultdict(list)
    for group_id, *occurrence in rows(find_repeat_groups(documents(spark, input_rows))):
        groups[group_id].append(tuple(occurrence))
    full_matches = [(1, 1), (2, 2), (2, 1_506)]
    assert sorted(groups.values()) == [
        [(250, 4, *position) for position in [*full_matches, (3, 1)]],
        [(1_500, 3, *position) for position in full_matches],
    ]


def test_nested_groups_match_all_maximal_repeats(spark):
    passage = generate_prose(3, 200).encode("ascii", "ignore").decode()
    spans = [(0, 500), (0, 500), (0, 330), (170, 500), (40, 460), (100, 250)]
    texts = [f"{n}{passage[start:end]}{n}" for n, (start, end) in enumerate(spans)]
    groups = defaultdict(list)
    result_df = find_repeat_groups(documents(spark, enumerate(texts)), 30, nested=True)
    for group_id, *occurrence in rows(result_df):
        groups[group_id].append(tuple(occurrence))
    assert sorted(groups.values()) == sorted(
        sorted((len(repeat), len(positions), *position) for position in positions)
        for repeat, positions in maximal_repeats(
            [text.encode() for text in texts], 30
        ).items()
    )


def test_empty_input(spark, either_plan):
    assert run_repeat_removal(spark, []) == []


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = brute_force(
        read_stored_rows(data_dir, "documents", "doc_id", "text"), 200
    )
    assert rows(queries.find_repeated_passages(spark, data_dir)) == sort_rows(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept in expected
    )

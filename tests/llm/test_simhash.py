import random
import re

import numpy as np
import pytest
import xxhash

from spinledger.llm import queries, simhash
from spinledger.llm.hamming_trie import find_close_pairs
from tests.compare import sort_rows, rows
from tests.llm.samples import (
    documents,
    make_df,
    edge_case_rows,
    generate_prose,
    read_stored_rows,
    with_clashing_columns,
)


def reference_fingerprint(text) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64(" ".join(s).encode(), 42).intdigest() for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(values, max_distance) -> dict[int, set[int]]:
    """Map each value to its connected component using all-pairs Hamming distances."""
    groups = {value: {value} for value in values}
    for a in groups:
        for b in groups:
            if ((a ^ b) % 2**64).bit_count() <= max_distance and groups[
                a
            ] is not groups[b]:
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return groups


def brute_force(input_rows) -> list[tuple]:
    fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in input_rows
    ]
    groups = components([value for _, value in fingerprints], 2)
    return sort_rows(
        (
            i,
            value,
            min(
                (j for j, v in fingerprints if v in groups[value] and j is not None),
                default=None,
            ),
        )
        for i, value in fingerprints
    )


def generate_near_duplicate_hashes(seed: int, n_values: int) -> list[int]:
    """Generate signed 64-bit hashes, most within a small Hamming distance of another."""
    rng, values = random.Random(seed), [0]
    while len(values) < n_values:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 30]))
        )
        values.append(rng.choice(values) ^ flip_mask)
    return sorted({value - 2**63 for value in values})


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_trie_join_finds_each_close_pair_once(budget):
    values = sorted(
        value % 2**64 for value in generate_near_duplicate_hashes(budget, 500)
    )
    pair_batches = find_close_pairs(
        np.array(values, np.uint64), np.array([0, len(values)]), budget
    )
    assert sorted(pair for pairs in pair_batches for pair in pairs.T.tolist()) == [
        [a, b]
        for a in range(len(values))
        for b in range(a + 1, len(values))
        if (values[a] ^ values[b]).bit_count() <= budget
    ]


def test_splitting_oversized_subtries_preserves_components(spark):
    values = generate_near_duplicate_hashes(7, 600)
    fingerprints_df = make_df(spark, zip(values), fingerprint="int64")
    result_df = simhash.find_hamming_components(
        fingerprints_df, max_distance=2, max_subtrie=6
    )
    roots = {value: min(group) for value, group in components(values, 2).items()}
    assert rows(result_df) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_handles_edge_case_rows(spark):
    input_rows = [
        *edge_case_rows(),
        (1, generate_prose(906, 45_000) + " and more"),
        (2, "ONE\x0b"),
    ]
    result_df = simhash.find_near_duplicates(
        with_clashing_columns(documents(spark, input_rows))
    )
    assert sort_rows(
        (i, v % 2**64, min_id) for i, v, min_id in rows(result_df)
    ) == brute_force(input_rows)


def test_deduplication_keeps_one_row_per_group(spark):
    input_rows = [
        *edge_case_rows(),
        (5, generate_prose(907, 60).replace(" ", "\t")),
        (6, generate_prose(907, 60)),
    ]
    docs = with_clashing_columns(documents(spark, input_rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id") == list(
        zip([-906, 5, 901, 904, 905, 909, 910, 910, None])
    )


def test_empty_input(spark):
    assert rows(simhash.find_near_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force(read_stored_rows(corpus_dir, "documents", "doc_id", "text"))
    assert rows(queries.find_simhash_groups(spark, corpus_dir)) == [
        (doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected
    ]

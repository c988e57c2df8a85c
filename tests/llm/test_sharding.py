import itertools
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spinledger.llm import queries, sharding
from spinledger.llm.sharding import shard_documents, write_shards
from tests.compare import sort_rows, rows
from tests.llm.samples import (
    documents,
    edge_case_rows,
    read_stored_rows,
    with_clashing_columns,
)


def brute_force(input_rows, n_shards) -> list[tuple]:
    """Return (doc_id, size, shard, slot) rows using a linear search for the minimum capacity."""
    groups = defaultdict(list)
    for doc_id, text in sorted(input_rows):
        groups[text].append((doc_id, len(text.encode()) + 1))
    sizes = [sum(size for _, size in members) for members in groups.values()]
    for capacity in itertools.count(max(*sizes, sum(sizes) // n_shards)):
        shards, load = [[]], 0
        for members, size in zip(groups.values(), sizes):
            if load + size > capacity:
                shards, load = [*shards, []], 0
            shards[-1] += members
            load += size
        if len(shards) <= n_shards:
            slots = enumerate(map(enumerate, shards))
            return sorted(
                (*row, shard, slot) for shard, entries in slots for slot, row in entries
            )


@pytest.mark.parametrize("n_shards, halvings", [(1, 12), (3, 3), (12, 12)])
def test_shard_boundaries_minimize_capacity(spark, n_shards, halvings):
    rng = random.Random(n_shards)
    input_rows = [(i, "é" * rng.randrange(150)) for i in rng.sample(range(999), 200)]
    result_df = shard_documents(
        documents(spark, input_rows), n_shards, halvings_per_pass=halvings
    )
    assert rows(result_df) == brute_force(input_rows, n_shards)


def test_oversized_group_is_not_split_and_may_leave_shards_empty(spark):
    input_rows = [(i, "abc", None if i % 2 else f"source{i % 10}") for i in range(100)]
    result_df = shard_documents(documents(spark, input_rows), 4, group=F.col("source"))
    assert Counter(rows(result_df, "shard")) == {(0,): 10, (1,): 50, (2,): 40}


@pytest.mark.parametrize("n_copies", [40, 200])
def test_oversized_group_does_not_cause_full_scan_per_boundary(
    spark, monkeypatch, n_copies
):
    groups_between = sharding._RowLayout.groups_between
    scanned_counts = []

    def spy_groups_between(layout, low, high):
        groups = groups_between(layout, low, high)
        scanned_counts.append(groups.count())
        return groups

    monkeypatch.setattr(sharding._RowLayout, "groups_between", spy_groups_between)
    input_rows = [(2 * i, f"{i:04}") for i in range(400)]
    input_rows += [(301 + 2 * i, "copy") for i in range(n_copies)]
    assert rows(shard_documents(documents(spark, input_rows), 8)) == brute_force(
        input_rows, 8
    )
    assert sum(scanned_counts) < 4 * 400


def test_assigns_a_slot_to_every_edge_case_row(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    actual = rows(shard_documents(docs, 3, carry=[F.col("text")]))
    assert [row[:3] for row in actual] == sort_rows(
        (doc_id, text, len((text or "").encode()) + 1)
        for doc_id, text in edge_case_rows()
    )
    assert sorted(row[3:] for row in actual) == [(0, 0)] + [
        (1, slot) for slot in range(11)
    ]


def test_shards_are_written_in_slot_order(spark, tmp_path):
    input_rows = [(doc_id, "x" * (doc_id % 17)) for doc_id in range(99, 0, -1)]
    write_shards(
        with_clashing_columns(documents(spark, input_rows)), str(tmp_path / "out"), 2
    )
    stored = [
        (file.parent.name, doc_id)
        for file in sorted(tmp_path.glob("out/*/*.parquet"))
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assignments = sorted(brute_force(input_rows, 2), key=lambda row: row[2:])
    assert stored == [(f"shard={shard}", doc_id) for doc_id, _, shard, _ in assignments]


def test_empty_input(spark):
    assert rows(shard_documents(documents(spark, []), 2)) == []


def test_query_matches_brute_force(spark, corpus_dir):
    text_by_id = dict(read_stored_rows(corpus_dir, "documents", "doc_id", "text"))
    assert rows(queries.assign_balanced_shards(spark, corpus_dir)) == [
        (
            doc_id,
            size,
            zlib.crc32(text_by_id[doc_id].encode()),
            "bytes",
            shard,
            slot,
            None,
        )
        for doc_id, size, shard, slot in brute_force(text_by_id.items(), 8)
    ]

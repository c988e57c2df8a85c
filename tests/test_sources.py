"""Tests for stored tables, archives, folder readers and the catalog."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from spinledger.session import settings
from spinledger.sources.archive import Archive
from spinledger.sources.catalog import Database
from spinledger.sources.layout import PERIODS, by_key, by_time, period_label
from spinledger.sources.objects import list_objects, read_objects
from spinledger.sources.table import BatchId, Table
from tests.builders import make_df, objects, utc, write_files
from tests.compare import final_plan, rows
from tests.faults import stopped_before_commit

SCHEMA = "id bigint, at timestamp"
JANUARY = (1, utc("2024-01-31T23:59:59"))
MARCH = (2, utc("2024-03-01"))


@pytest.fixture
def table(spark, tmp_path):
    monthly_table = Table(
        spark, str(tmp_path / "a table"), SCHEMA, by_time("at", "month")
    )
    monthly_table.replace(make_df(spark, SCHEMA, [JANUARY, MARCH, (3, None)]))
    return monthly_table


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    new_table = Table(spark, str(tmp_path / "table"), SCHEMA)
    assert new_table.read().dtypes == [("id", "bigint"), ("at", "timestamp")]
    assert new_table.replace(new_table.read()) == 0
    assert rows(new_table.read()) == []


def test_append_resolves_columns_by_name_and_preserves_existing_files(spark, table):
    original_files = set(table.read().inputFiles())
    assert (
        table.append(
            make_df(spark, "at timestamp, note string, id int", [(MARCH[1], "", 4)])
        )
        == 1
    )
    assert original_files < set(table.read().inputFiles())
    assert rows(table.read(["2024-03-01"])) == [MARCH, (4, MARCH[1])]


def test_interrupted_write_leaves_existing_rows_readable(spark, table):
    with stopped_before_commit("a table"):
        table.replace(table.read().filter("id = 1"))
    assert rows(Table(spark, table.root, SCHEMA).read()) == [JANUARY, MARCH, (3, None)]
    assert len(table.unused_folders()) == 1


def test_reader_has_snapshot_isolation_during_replace(table):
    snapshot = table.read()
    table.replace(snapshot.filter("id = 1"))
    assert (snapshot.count(), table.read().count()) == (3, 1)


def test_batch_append_is_idempotent_even_after_compaction(spark, table):
    batch_df = make_df(spark, SCHEMA, [MARCH])
    assert [
        table.append(batch_df, BatchId("feed", number)) for number in (0, 0, 1)
    ] == [1, 0, 1]
    assert table.compact() == 3
    assert len(table.folders(["2024-03-01"])) == 1
    assert table.append(batch_df, BatchId("feed", 1)) == 0
    assert table.read().count() == 5


def test_merge_rewrites_only_affected_partitions(spark, table):
    january_folders = table.folders(["2024-01-01"])
    table.merge(make_df(spark, SCHEMA, [MARCH, (5, None)]), lambda df: df.distinct())
    assert table.folders(["2024-01-01"]) == january_folders
    assert rows(table.read()) == [JANUARY, MARCH, (3, None), (5, None)]


def test_concurrent_writer_cannot_overwrite_commit(spark, table, monkeypatch):
    original_write = table._write_files
    concurrent_writer = Table(spark, table.root, SCHEMA, table.layout)

    def write_after_concurrent_commit(new_rows, path):
        concurrent_writer.append(make_df(spark, SCHEMA, [(8, None)]))
        return original_write(new_rows, path)

    monkeypatch.setattr(table, "_write_files", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(make_df(spark, SCHEMA, [(9, None)]))
    assert rows(table.read(), "id") == [(1,), (2,), (3,), (8,)]


def test_layout_change_requires_full_replace(spark, table):
    daily_table = Table(spark, table.root, SCHEMA, by_time("at", "day"))
    with pytest.raises(ValueError, match="at by month"):
        daily_table.append(make_df(spark, SCHEMA, [MARCH]))
    daily_table.replace(daily_table.read())
    assert rows(daily_table.read(["2024-01-31"])) == [JANUARY]


@pytest.mark.parametrize("period", PERIODS)
def test_period_labels_match_partition_values(spark, period):
    records = [(n, utc("1969-12-20") + timedelta(hours=37 * n)) for n in range(40)]
    labelled = make_df(spark, SCHEMA, records).select(
        "at", by_time("at", period).partition
    )
    assert all(
        label == period_label(timestamp, period) for timestamp, label in rows(labelled)
    )


def test_bucket_files_are_sorted_and_null_keys_are_distributed(spark, tmp_path):
    keyed_table = Table(
        spark, str(tmp_path / "keyed"), "k string, o string", by_key("k", 4, "o")
    )
    keyed_table.replace(
        spark.range(400).selectExpr("if(id < 200, id, NULL) AS k", "id AS o")
    )
    files = [pq.ParquetFile(path) for path in Path(keyed_table.root).rglob("*.parquet")]
    assert len(files) == 4
    for file in files:
        keys = file.read()["k"]
        assert 0 < keys.null_count < 100
        assert keys.drop_null().to_pylist() == sorted(keys.drop_null().to_pylist())


def test_duplicate_rows_are_distributed_across_write_tasks(spark, table):
    duplicates = spark.range(0, 80_000, 1, 8).selectExpr(
        "1 AS id", "timestamp_seconds(0) AS at"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert table.replace(duplicates) == 80_000
    assert len(table.read().inputFiles()) >= 4


# Synthetic file names and contents with characters that need escaping in paths and JSON Lines.
EDGE_CASE_FILES = {
    "7/plays (1) 100%+é.json": '{\r\n "items": []\n}',
    "7/old/a%20b.txt": "\x00\u2028\U0001f3b5\\",
    "top.json": '{"cut short',
    "no bytes 100%+é#?.json": "",
}


def test_read_objects_returns_one_row_per_file(spark, tmp_path):
    actual = read_objects(
        spark, write_files(tmp_path / "landing zone", EDGE_CASE_FILES)
    )
    assert dict(rows(actual, "object_key", "body")) == EDGE_CASE_FILES
    assert rows(actual, "listener_id") == [(None,)] * len(EDGE_CASE_FILES)


def test_list_objects_does_not_read_file_contents(spark, tmp_path):
    listing = list_objects(spark, write_files(tmp_path / "landing", EDGE_CASE_FILES))
    assert rows(listing, "object_key") == sorted((key,) for key in EDGE_CASE_FILES)
    assert "ReadSchema: struct<path:string>" in final_plan(listing)


def test_read_objects_accepts_empty_folder_and_raises_on_missing_folder(
    spark, tmp_path
):
    assert read_objects(spark, write_files(tmp_path / "empty", {})).count() == 0
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_objects(spark, str(tmp_path / "missing"))


def test_archive_packs_objects_and_lists_keys_without_reading_bodies(spark, tmp_path):
    bodies = EDGE_CASE_FILES | {"empty.json": ""}
    archive = Archive(spark, str(tmp_path / "archive"))
    assert [archive.add_missing(objects(spark, bodies)) for _ in range(2)] == [5, 0]
    assert dict(rows(read_objects(spark, archive.root), "object_key", "body")) == bodies

    (data_file,) = Path(archive.folders()[0]).rglob("*.json")
    lines = data_file.read_bytes().splitlines()
    assert {json.loads(line)["object_key"] for line in lines} == set(bodies)
    listing = list_objects(spark, archive.root)
    assert listing.count() == 5
    assert all(path.endswith(".parquet") for path in listing.inputFiles())


def test_archive_key_lookup_joins_only_partially_matched_writes(spark, tmp_path):
    def make_keys_df(keys: str):
        return make_df(
            spark, "object_key string, landed_at timestamp, body string", zip(keys)
        )

    archive = Archive(spark, str(tmp_path / "archive"))
    for keys in ("ab", "cd", "ef"):
        archive.append(make_keys_df(keys))
    assert rows(archive.named(make_keys_df("abbcz")), "object_key") == list(zip("abc"))
    assert rows(archive.named(make_keys_df("z"))) == []
    fully_matched = archive.named(make_keys_df("cd"))
    assert rows(fully_matched, "object_key") == list(
        zip("cd")
    ) and "Join" not in final_plan(fully_matched)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert rows(archive.missing(make_keys_df("afyz")), "object_key") == list(
            zip("yz")
        )


def test_archive_supports_large_objects(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    body_expr = "repeat('x', int(25000000 + id)) AS body"
    archive.append(
        spark.range(1).selectExpr("'k' AS object_key", "now() AS landed_at", body_expr)
    )
    assert rows(archive.read().select(F.length("body"))) == [(25_000_000,)]


def test_model_can_be_republished_as_view_or_table(spark, tmp_path):
    database = Database(spark, "republished", str(tmp_path / "database"))
    model_sql = f"SELECT count(*) AS n FROM {database.qualified('numbers')}"
    database.append("numbers", spark.range(1))
    counts = []
    for materialization in ("view", "table", "table", "view"):
        database.publish(
            "size", model_sql, materialization, "It's a \\ count", {"n": "How 'many'"}
        )
        assert rows(database.describe("size")) == [
            (0, "size", None, "It's a \\ count"),
            (1, "n", "bigint", "How 'many'"),
        ]
        database.append("numbers", spark.range(1))
        counts.append(database.read("size").first().n)
    assert counts == [2, 2, 3, 5]

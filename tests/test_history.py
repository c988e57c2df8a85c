"""Tests for merging, storing and updating the play history."""

import gzip
import json
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spinledger import schemas
from spinledger.operators import skew
from spinledger.operators.history import (
    TIE_BREAK_COLUMNS,
    compare_histories,
    dedupe_and_range_partition,
    build_history_sql,
    merge_history,
    union_sources,
)
from spinledger.plans import loading, merging
from spinledger.plans.reading import read_time_range
from spinledger.queries.history import merge_late_exports
from spinledger.queries.inputs import load_candidates, play_tables
from spinledger.session import settings
from spinledger.sources import table as tables
from spinledger.streaming import ingest
from tests.builders import arrow_table, make_df, objects, utc, write_files
from tests.compare import final_plan, rows, run_statement
from tests.faults import stopped_before_commit
from tests.writes import shuffled_writes

JANUARY = utc("2024-01-05")
MARCH = utc("2024-03-01T10:00")
MAY = utc("2024-05-01")


def plays(spark, *entries):
    """Build a DataFrame of plays for listener 7 from (played_at, track_id, artist_name) tuples."""
    columns = ("played_at", "track_id", "artist_name")
    records = [
        dict(zip(columns, entry), listener_id=7, track_name="Song") for entry in entries
    ]
    return make_df(spark, schemas.EXPORTED_PLAYS, records)


def test_merge_prefers_exported_play_unless_artist_is_null(spark):
    just_after = utc("2024-03-01T10:00:00.531")
    exported_df = plays(
        spark, (MARCH, "T3", ""), (MARCH, "T2", ""), (MARCH, None, "A"), (MAY, "T1")
    )
    undated_plays = [(None, "T6"), (None, "T5")]
    polled_df = plays(
        spark, (MARCH, "T1"), (just_after, "T2"), (MAY, "T4"), *undated_plays
    )
    assert rows(
        merge_history(exported_df, polled_df), "played_at", "track_id", "source"
    ) == [
        (MARCH, "T2", "historical"),
        (just_after, "T2", "current"),
        (MAY, "T4", "current"),
        (None, "T5", "current"),
    ]


@pytest.mark.parametrize(
    "columns", [[], *([column] for column in TIE_BREAK_COLUMNS)], ids=str
)
def test_column_projection_does_not_affect_deduplication(spark, datasets, columns):
    projected_df = merge_history(*play_tables(spark, datasets["rough"]), columns)
    assert rows(projected_df) == rows(
        run_statement(datasets["rough"], "build_all_plays"), *projected_df.columns
    )


def test_history_sql_model_matches_reference(spark, datasets):
    exported_df, polled_df = play_tables(spark, datasets["rough"])
    model_df = spark.sql(
        build_history_sql("{exported}", "{polled}"),
        exported=exported_df,
        polled=polled_df,
    )
    assert rows(model_df) == rows(run_statement(datasets["rough"], "build_all_plays"))


def test_rebuild_history_sorts_newest_first_and_runs_quality_checks(
    spark, warehouse, datasets
):
    check_results = merging.rebuild_history(
        warehouse, *play_tables(spark, datasets["typical"])
    )
    assert sorted(map(tuple, check_results)) == rows(
        run_statement(datasets["typical"], "check_not_null")
    )

    files = [
        pq.ParquetFile(path)
        for path in Path(warehouse.all_plays.root).rglob("*.parquet")
    ]
    assert all(file.metadata.row_group(0).column(1).is_stats_set for file in files)
    timestamps_per_file = [
        file.read()["played_at"].drop_null().to_pylist() for file in files
    ]
    assert all(
        newer >= older
        for newer, older in pairwise(sum(sorted(timestamps_per_file, reverse=True), []))
    )


@pytest.mark.parametrize("crowded_rows, n_shuffles", [(100_000, 1), (100, 2)])
def test_dedupe_and_partitioning_share_one_shuffle_unless_timestamps_are_skewed(
    spark, warehouse, datasets, monkeypatch, crowded_rows, n_shuffles
):
    monkeypatch.setattr(skew, "CROWDED_ROWS", crowded_rows)
    candidates_df = load_candidates(spark, datasets["rough"])
    merged_df = dedupe_and_range_partition(
        candidates_df, warehouse.all_plays.layout.partition
    )
    assert final_plan(merged_df).count(") Exchange") == n_shuffles
    assert rows(merged_df) == rows(run_statement(datasets["rough"], "build_all_plays"))


def test_read_time_range_prunes_partitions(spark, warehouse):
    merging.rebuild_history(
        warehouse, plays(spark), plays(spark, (JANUARY,), (MARCH,), (MAY,), ())
    )
    result_df = read_time_range(warehouse, MARCH, utc("2024-04-20"))
    assert rows(result_df, "played_at") == [(MARCH,)]
    assert [Path(path).parent.name for path in result_df.inputFiles()] == [
        "part=2024-03-01"
    ]
    assert read_time_range(warehouse, utc("2024-02-01"), MARCH).count() == 0


def test_late_exports_update_only_affected_partitions_and_recover_from_interruption(
    spark, warehouse, tmp_path
):
    table = warehouse.all_plays
    polled_df = plays(
        spark, (JANUARY, "T1"), (MARCH, "T1"), (utc("2024-03-02"), "T1"), (MAY, "T1")
    )
    merging.rebuild_history(warehouse, plays(spark), polled_df)
    unchanged_dirs = table.folders(["2024-01-01", "2024-05-01"])
    late_records = [
        {"ts": ts, "trackId": "T9"}
        for ts in ("2024-03-01T10:00:00Z", "2024-05-02T00:00:00Z")
    ]
    uploads_dir = write_files(tmp_path / "uploads", {"1/history.json": late_records})

    with stopped_before_commit("all_plays"):
        merging.merge_late_exports(warehouse, uploads_dir)
    assert rows(table.read(), "track_id") == [("T1",)] * 4

    changes_df = merging.merge_late_exports(warehouse, uploads_dir)
    assert rows(changes_df, "played_at", "change_type") == [
        (MARCH, "replaced"),
        (utc("2024-05-02"), "inserted"),
    ]
    ordered_track_ids = [
        track_id for _, track_id in rows(table.read(), "played_at", "track_id")
    ]
    assert ordered_track_ids == ["T1", "T9", "T1", "T1", "T9"]
    dirs_after_merge = table.folders()
    assert set(unchanged_dirs) < set(dirs_after_merge)

    assert merging.merge_late_exports(warehouse, uploads_dir).count() == 0
    assert table.folders() == dirs_after_merge


@pytest.fixture
def in_bulk(monkeypatch):
    """Lower the row threshold so that small inputs use the bulk write path."""
    monkeypatch.setattr(tables, "BULK_ROWS", 1, raising=False)


def test_bulk_import_and_upsert_write_without_shuffle(spark, warehouse, in_bulk):
    polled_df = plays(spark, (MARCH, "T1"), (utc("2024-03-02"), "T2"), (None, "T3"))
    with shuffled_writes() as shuffled:
        loading.import_base_plays(
            warehouse, polled_df, make_df(spark, schemas.RECENT_PLAYS, [(7, MAY)])
        )
    table_names = (
        "adopted_polls",
        "adopted_exports",
        "recent_plays",
        "historical_plays",
    )
    assert not any(shuffled[name] for name in table_names)
    assert rows(warehouse.historical_plays.read(["2024-03-01"]), "track_id") == [
        ("T1",),
        ("T2",),
    ]

    merging.store_history(warehouse, union_sources(plays(spark), polled_df))
    late_df = union_sources(plays(spark, (MARCH, "T9", "A")), plays(spark))
    with shuffled_writes() as shuffled:
        merging.upsert_history(warehouse.all_plays, late_df)
    assert shuffled == {"all_plays": False}
    assert rows(warehouse.all_plays.read(), "track_id") == [("T2",), ("T3",), ("T9",)]


def test_upsert_without_broadcast_matches_reference(
    spark, warehouse, datasets, in_bulk, monkeypatch
):
    monkeypatch.setattr(skew, "CROWDED_ROWS", 100)
    candidates_df = load_candidates(spark, datasets["rough"])
    is_initial_load = "pmod(hash(track_id, played_at, source), 2) = 0"
    merging.store_history(warehouse, candidates_df.filter(is_initial_load))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        merging.upsert_history(
            warehouse.all_plays, candidates_df.filter(f"NOT {is_initial_load}")
        )
    assert rows(warehouse.all_plays.read()) == rows(
        run_statement(datasets["rough"], "build_all_plays")
    )


def test_compare_histories_detects_value_moved_between_columns(spark):
    before_df = make_df(spark, schemas.ALL_PLAYS, [(7, None, "Tide"), (7, MAY, "Tide")])
    after_df = make_df(
        spark,
        schemas.ALL_PLAYS,
        [(7, None, None, "Tide"), (7, MAY, "Tide"), (7, MARCH)],
    )
    tracks_df = make_df(spark, "track_id string", [("T1",)])
    assert rows(compare_histories(before_df, after_df, tracks_df)) == [
        (7, 2, 3, 1, 0, MAY)
    ]


def test_warehouse_compresses_archives(spark, warehouse):
    warehouse.export_archive.append(objects(spark, {"history.json": "[]"}))
    (archive_file,) = Path(warehouse.export_archive.root).rglob("*.json.gz")
    assert json.loads(gzip.decompress(archive_file.read_bytes()))["body"] == "[]"


def test_unchanged_plays_are_flagged_without_shuffle(spark, datasets, in_bulk):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with shuffled_writes() as shuffled:
            flagged_df = merge_late_exports(spark, datasets["rough"])
        assert "BroadcastHashJoin LeftAnti" in final_plan(flagged_df)
        assert not shuffled["history_changes"]
        assert rows(flagged_df) == rows(
            run_statement(datasets["rough"], "merge_late_exports")
        )


def test_large_micro_batch_is_shuffled_only_for_merge(warehouse, tmp_path, in_bulk):
    input_path = str(tmp_path / "plays.parquet")
    pq.write_table(
        arrow_table(schemas.RECENT_PLAYS, [(7, MARCH), (7, MARCH), (7, MAY)]),
        input_path,
    )
    stream = ingest.merge_polled_plays(
        warehouse, ingest.polled_plays(warehouse, input_path)
    )
    with shuffled_writes() as shuffled:
        assert rows(stream.catch_up(), "played_at") == [(MARCH,), (MAY,)]
    assert shuffled == {"streamed_plays": False, "all_plays": False}
    assert warehouse.streamed_plays.read().count() == 3

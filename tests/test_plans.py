"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from spinledger.operators import batches, exports
from spinledger.operators.tracks import timed_snapshots, build_track_dimension
from spinledger.queries import audits, listeners, music, polling, tracks
from spinledger.sources.dataset import Dataset
from tests.compare import final_plan


def columns_read(plan: str) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    "query",
    [
        audits.near_duplicate_plays,
        listeners.listening_sessions,
        listeners.rolling_activity,
        music.popularity_at_play_time,
        music.similar_artists,
        polling.cap_poll_by_bytes,
        tracks.track_play_counts,
    ],
)
def test_plan_has_no_single_partition_python_udf_or_cross_join(spark, datasets, query):
    plan = final_plan(query(spark, datasets["typical"]))
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|EvalPython|InPandas", plan
    )


@pytest.mark.parametrize(
    "query, unread",
    [
        (
            listeners.listening_streaks,
            {"track_id", "track_name", "album_name", "skipped"},
        ),
        (
            music.weekly_track_chart,
            {"track_name", "album_name", "skipped", "loaded_at"},
        ),
        (polling.extract_since_cursor, {"album", "duration_ms"}),
        (tracks.fetched_track_ids, {"body"}),
    ],
)
def test_scans_prune_unused_columns(spark, datasets, query, unread):
    scanned_columns = columns_read(final_plan(query(spark, datasets["typical"])))
    assert scanned_columns and not scanned_columns & unread


@pytest.mark.parametrize(
    "query", [listeners.listening_sessions, music.popularity_at_play_time]
)
def test_two_pass_queries_reuse_merged_history(spark, datasets, query):
    result = query(spark, datasets["typical"])
    result.collect()
    executed_plan = final_plan(result).split("== Initial Plan ==")[0]
    assert executed_plan.count("Scan parquet") == 2


def test_deduplication_and_rank_limit_apply_before_shuffle(spark, datasets):
    plan = final_plan(music.weekly_track_chart(spark, datasets["typical"]))
    assert re.findall(r"row_number\(\), (\d+), Partial", plan) == ["1", "40"]
    assert "IsNotNull(played_at)" in plan


@pytest.mark.parametrize(
    "table, load",
    [
        ("play_batches", lambda raw: batches.recent_plays(batches.parse_batches(raw))),
        (
            "export_files",
            lambda raw: exports.historical_plays(exports.parse_exports(raw)),
        ),
        (
            "track_documents",
            lambda raw: build_track_dimension(raw).where("track_id IS NOT NULL"),
        ),
        ("track_documents", timed_snapshots),
    ],
)
def test_filters_do_not_duplicate_json_parsing(spark, datasets, table, load):
    loaded = load(Dataset(spark, datasets["typical"]).objects(table))
    # One call parses the body; the other only checks its syntax if it does not match the schema.
    assert final_plan(loaded).count("from_json(") == 2

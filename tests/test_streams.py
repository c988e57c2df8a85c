"""Check that streams match batch results despite out-of-order input and failures before commit."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from spinledger import schemas
from spinledger.operators import history
from spinledger.operators.lookup import CatalogLookup
from spinledger.plans import loading
from spinledger.queries.tracks import read_fetched_documents
from spinledger.session import settings
from spinledger.sources.dataset import Dataset
from spinledger.sources.objects import stream_objects, stream_table
from spinledger.sources.table import Table
from spinledger.streaming import activity, ingest
from tests.builders import arrow_table, batch, make_df, utc, write_files
from tests.compare import assert_same, rows, run_statement
from tests.faults import stopped_before_commit


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing.parquet"
    folder.mkdir()
    return folder


@pytest.fixture
def fine_warehouse(warehouse):
    """Return a warehouse partitioned by day and listener bucket, as in a large deployment."""
    return replace(warehouse, period="day", listener_buckets=4)


@pytest.fixture
def plays(spark, landing):
    return stream_table(spark, str(landing), schemas.RECENT_PLAYS)


@pytest.fixture
def check(datasets, landing):
    """Stream a table in three chunks, interrupt the second batch, and verify the final table."""

    def run_and_verify(stream, table_name, stop_at, statement, result=None):
        table = pq.read_table(Path(datasets["rough"]) / f"{table_name}.parquet")
        shuffled_indices = np.random.default_rng(0).permutation(table.num_rows)
        for batch_id, row_indices in enumerate(np.array_split(shuffled_indices, 3)):
            pq.write_table(table.take(row_indices), landing / f"{batch_id}.parquet")
            if batch_id == 1:
                with stopped_before_commit(stop_at):
                    stream.catch_up()
            else:
                stream.catch_up()
        expected = run_statement(datasets["rough"], statement)
        actual = result() if result else stream.table.read()
        assert_same(actual.select(expected.column_names), expected)

    return run_and_verify


@pytest.mark.parametrize(
    "start, stop_at, statement",
    [
        (
            activity.track_play_counts,
            "ledgers/track_play_counts",
            "stream_track_play_counts",
        ),
        (
            activity.track_play_counts,
            "live/track_play_counts",
            "stream_track_play_counts",
        ),
        (activity.hourly_activity, "ledgers/hourly_activity", "stream_hourly_activity"),
        (activity.listening_sessions, "ledgers/sessions", "stream_listening_sessions"),
        (activity.latest_plays, "live/latest_plays", "stream_latest_play"),
    ],
)
def test_streaming_aggregates(fine_warehouse, plays, check, start, stop_at, statement):
    check(start(fine_warehouse, plays), "polled_plays", stop_at, statement)


def test_merge_polled_plays(spark, datasets, fine_warehouse, plays, check):
    warehouse = fine_warehouse
    exported = Dataset(spark, datasets["rough"]).table("exported_plays")
    warehouse.all_plays.replace(
        history.dedupe_by_precedence(history.build_exported_candidates(exported))
    )
    stream = ingest.merge_polled_plays(warehouse, plays)
    check(stream, "polled_plays", "all_plays", "build_all_plays")

    folders_before_restart = warehouse.all_plays.folders()
    stream.catch_up(restart=True)
    assert warehouse.all_plays.folders() == folders_before_restart


def test_enrich_new_tracks(spark, datasets, warehouse, plays, check):
    dataset = Dataset(spark, datasets["rough"])
    warehouse.track_archive.append(dataset.objects("track_documents"))
    stream = ingest.enrich_new_tracks(
        warehouse, plays, CatalogLookup(dataset.table("track_catalog"))
    )
    check(
        stream,
        "polled_plays",
        "failed_lookups",
        "stream_enrich_tracks",
        result=lambda: read_fetched_documents(warehouse),
    )


def test_ingest_exports_quarantines_rejected_records_once(
    spark, datasets, warehouse, landing, check
):
    stream = ingest.ingest_exports(warehouse, stream_objects(spark, str(landing)))
    check(stream, "export_files", "historical_plays", "stream_ingest_exports")
    rejected = loading.export_loader(warehouse).rejected.read()
    assert_same(rejected, run_statement(datasets["rough"], "rejected_export_records"))


def test_ingest_plays(spark, warehouse, landing, check):
    stream = ingest.ingest_plays(warehouse, stream_objects(spark, str(landing)))
    check(stream, "play_batches", "quarantine/play_items", "load_recent_plays")


def test_ingest_tracks(spark, warehouse, landing, check):
    stream = ingest.ingest_tracks(warehouse, stream_objects(spark, str(landing)))
    check(
        stream,
        "track_documents",
        "quarantine/track_documents",
        "stream_track_dimension",
    )


def test_json_folder_ingestion_is_idempotent_across_restarts(
    spark, warehouse, tmp_path
):
    payload = batch("2024-03-01T10:00:00Z")
    warehouse.folder_owners.replace(make_df(spark, schemas.FOLDER_OWNERS, [("8", 8)]))
    # The second file is intentionally truncated.
    folder = write_files(
        tmp_path / "in box", {"7/a (1).json": payload, "7/b.json": payload[:9]}
    )
    stream = ingest.ingest_plays(
        warehouse, stream_objects(spark, folder, files_per_batch=2)
    )
    assert stream.catch_up().count() == 1
    write_files(Path(folder), {"8/c.json": payload})
    unreadable = loading.play_loader(warehouse).unreadable
    for restart in (False, True):
        assert rows(stream.catch_up(restart), "listener_id") == [(7,), (8,)]
        assert rows(unreadable.read(), "object_key") == [("7/b.json",)]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_streamed_plays_are_attributed_to_folder_owner(
    spark, warehouse, tmp_path, broadcast_limit
):
    shared_warehouse = replace(warehouse, sole_listener=None)
    shared_warehouse.folder_owners.replace(
        make_df(spark, schemas.FOLDER_OWNERS, [("ann", 3)])
    )
    files = dict.fromkeys(
        ["ann/1.json", "nobody/1.json"], batch("2024-03-01T10:00:00Z")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        plays_stream = ingest.polled_plays(
            shared_warehouse, write_files(tmp_path / "in", files)
        )
        assert rows(
            activity.latest_plays(shared_warehouse, plays_stream).catch_up(),
            "listener_id",
        ) == [(3,)]


def test_stream_skips_files_ingested_by_full_load(spark, warehouse, tmp_path):
    folder = write_files(tmp_path / "uploads", {"7/first.json": [{"ts": "1000"}]})
    loading.reload_historical_plays(warehouse, folder)
    write_files(Path(folder), {"7/second.json": [{"ts": "1000"}]})
    loaded = ingest.ingest_exports(warehouse, stream_objects(spark, folder)).catch_up()
    assert rows(loaded, "file_path") == [("7/first.json",), ("7/second.json",)]


def test_late_play_merges_sessions_across_months_without_rewriting_others(
    warehouse, plays, landing
):
    stream = activity.listening_sessions(warehouse, plays)
    times = [
        utc(t)
        for t in ("2024-01-10", "2024-03-31T23:40", "2024-04-01T00:40", "2024-06-01")
    ]

    def ingest_batch(name, *timestamps):
        table = arrow_table(
            schemas.RECENT_PLAYS, [(1, played_at) for played_at in timestamps]
        )
        pq.write_table(table, landing / name)
        return rows(stream.catch_up(), "started_at", "ended_at", "n_plays")

    assert len(ingest_batch("early.parquet", *times)) == 4
    unaffected_folders = stream.table.folders(["2024-01-10", "2024-06-01"])
    assert ingest_batch("late.parquet", utc("2024-04-01T00:10"), times[1]) == [
        (times[0], times[0], 1),
        (times[1], times[2], 3),
        (times[3], times[3], 1),
    ]
    assert (
        len(unaffected_folders) == 2
        and stream.table.folders(["2024-01-10", "2024-06-01"]) == unaffected_folders
    )


@pytest.mark.parametrize(
    "start, n_batches",
    [(ingest.merge_polled_plays, 20), (activity.listening_sessions, 2)],
)
def test_late_play_reads_and_rewrites_only_affected_partition(
    spark, fine_warehouse, landing, monkeypatch, start, n_batches
):
    def write_batch(name, timestamps, listeners, title):
        records = [
            (listener, played_at, title)
            for played_at in timestamps
            for listener in listeners
        ]
        pq.write_table(
            arrow_table(schemas.RECENT_PLAYS, records), landing / f"{name}.parquet"
        )

    days = [utc("2024-03-01T10:00") + timedelta(n) for n in range(20)]
    for batch_id in range(n_batches):
        write_batch(batch_id, days[batch_id::n_batches], range(12), "Second")
    stream = start(
        fine_warehouse, stream_table(spark, str(landing), schemas.RECENT_PLAYS, 1)
    )
    assert (
        stream.catch_up().count() == 240 and stream.table.version().number == n_batches
    )
    original_folders = set(stream.table.folders())
    scanned_partitions = set()
    read_folders = Table.read_folders

    def read_folders_spy(table, paths):
        scanned_partitions.update(Path(path).name for path in paths)
        return read_folders(table, paths)

    monkeypatch.setattr(Table, "read_folders", read_folders_spy)
    write_batch("late", [days[3], days[3] + timedelta(minutes=5)], [5], "First")
    stream.start().awaitTermination()
    (partition,) = scanned_partitions
    assert partition.startswith("part=2024-03-04_")
    assert [
        Path(path).name for path in original_folders ^ set(stream.table.folders())
    ] == [partition, partition]


def test_late_play_merges_into_multi_day_session(fine_warehouse, plays, landing):
    stream = activity.listening_sessions(fine_warehouse, plays)
    times = [utc("2024-03-01T10:00") + timedelta(minutes=30 * n) for n in range(200)]
    for name, timestamps in (("early", times[1:]), ("late", times[:1])):
        table = arrow_table(
            schemas.RECENT_PLAYS, [(1, played_at) for played_at in timestamps]
        )
        pq.write_table(table, landing / f"{name}.parquet")
        stream.catch_up()
    assert rows(stream.table.read()) == [(1, times[0], times[-1], 200)]

"""Tests for track lookups and the enrichment job, using a fake service."""

import json
import time

import pyarrow.parquet as pq
import pytest

from spinledger import schemas
from spinledger.operators.lookup import (
    CatalogLookup,
    ServiceLookup,
    TrackNotFound,
    build_catalog_service,
)
from spinledger.plans import loading, polling, reading
from spinledger.plans.enrichment import (
    EnrichmentSummary,
    compact_track_archive,
    enrich_tracks,
)
from spinledger.plans.refresh import refresh_warehouse, update_warehouse
from spinledger.queries.tracks import resume_track_backfill
from spinledger.sources.dataset import Dataset
from spinledger.streaming import ingest
from tests.builders import arrow_table, batch, make_df, objects, track, utc, write_files
from tests.compare import rows
from tests.faults import stopped_before_commit


def make_requests_df(spark, **play_counts):
    return make_df(spark, "track_id string, play_count bigint", play_counts.items())


@pytest.fixture
def service(tmp_path):
    """Return a fake fetch function whose response depends on the track ID, and a call log reader."""
    log_path = tmp_path / "calls"
    log_path.touch()

    def fetch(track_id):
        with log_path.open("a") as log_file:
            log_file.write(f"{track_id} {time.time()}\n")
        if track_id == "unknown":
            raise TrackNotFound(track_id)
        if track_id == "broken":
            raise ConnectionError("timed out")
        return (
            None
            if track_id == "blank"
            else {"id": track_id, "name": None, "mood": "calm"}
        )

    return fetch, lambda: [line.split() for line in log_path.read_text().splitlines()]


def test_failed_lookup_is_skipped_and_retried_on_next_run(spark, warehouse, service):
    fetch, get_calls = service
    warehouse.track_archive.append(
        objects(spark, {"track_old_20240101_000000.json": "{"})
    )
    requests_df = make_requests_df(
        spark, old=9, broken=5, a_b=4, unknown=3, a=2, blank=1
    )
    lookup = ServiceLookup(fetch, pause=0, workers=1)

    summary = enrich_tracks(
        warehouse, requests_df, lookup, fetched_at=utc("2025-01-02T03:04:05")
    )
    assert summary == EnrichmentSummary(
        n_fetched_before=1, n_pending=5, n_archived=2, n_failed=3
    )
    assert rows(warehouse.failed_lookups.read(), "track_id", "outcome", "failure") == [
        ("blank", "empty", None),
        ("broken", "failed", "timed out"),
        ("unknown", "not_found", None),
    ]
    archived = dict(rows(warehouse.track_archive.read(), "object_key", "body"))
    expected_document = {"id": "a", "name": None, "mood": "calm"}
    assert json.loads(archived["track_a_20250102_030405.json"]) == expected_document
    assert [track_id for track_id, _ in get_calls()] == [
        "broken",
        "a_b",
        "unknown",
        "a",
        "blank",
    ]

    assert enrich_tracks(warehouse, requests_df, lookup).n_archived == 0
    assert [track_id for track_id, _ in get_calls()[5:]] == [
        "broken",
        "unknown",
        "blank",
    ]


def test_enrichment_archives_most_played_first_and_resumes_after_interruption(
    spark, warehouse, service
):
    fetch, get_calls = service
    requests_df = make_requests_df(spark, **{f"T{n}": n for n in range(7)})
    lookup = ServiceLookup(fetch, pause=0, workers=2)

    def fail_on_second_batch(batch_df):
        if get_calls():
            raise InterruptedError
        return lookup(batch_df)

    with pytest.raises(InterruptedError):
        enrich_tracks(warehouse, requests_df, fail_on_second_batch, wave_size=3)
    assert rows(warehouse.track_archive.names(), "requested_id") == [
        ("T4",),
        ("T5",),
        ("T6",),
    ]
    assert enrich_tracks(warehouse, requests_df, lookup, wave_size=3).n_archived == 4
    assert sorted(track_id for track_id, _ in get_calls()) == [
        f"T{n}" for n in range(7)
    ]


def test_each_document_is_archived_with_its_own_fetch_time(spark, warehouse, service):
    fetch, get_calls = service
    enrich_tracks(
        warehouse,
        make_requests_df(spark, T1=2, T2=1),
        ServiceLookup(fetch, 1.1, workers=1),
    )
    archived = rows(warehouse.track_archive.read(), "object_key", "landed_at")
    for (key, landed_at), (track_id, called_at) in zip(
        archived, get_calls(), strict=True
    ):
        assert key == f"track_{track_id}_{landed_at:%Y%m%d_%H%M%S}.json"
        assert landed_at.timestamp() == pytest.approx(float(called_at), abs=0.5)


@pytest.mark.parametrize("stop_at", ["last_wave", "raw/tracks", "failed_lookups"])
def test_failed_lookup_that_succeeds_on_replay_is_archived_once(
    spark, warehouse, tmp_path, stop_at
):
    def build_stream(*known_ids):
        catalog_df = make_df(
            spark, schemas.TRACK_CATALOG, [(i, None, track(i)) for i in known_ids]
        )
        plays_df = ingest.polled_plays(warehouse, str(tmp_path / "plays.parquet"))
        return ingest.enrich_new_tracks(warehouse, plays_df, CatalogLookup(catalog_df))

    plays_table = arrow_table(
        schemas.RECENT_PLAYS, [{"track_id": "T1"}, {"track_id": "T2"}]
    )
    pq.write_table(plays_table, tmp_path / "plays.parquet")
    with stopped_before_commit(stop_at):
        build_stream("T1").catch_up()
    assert rows(build_stream("T1", "T2").catch_up(), "requested_id") == [
        ("T1",),
        ("T2",),
    ]
    assert rows(warehouse.failed_lookups.read()) == []


def test_backfill_log_uses_fetch_time_in_keys_of_successful_lookups(spark, datasets):
    start_time = int(time.time())
    log_rows = rows(resume_track_backfill(spark, datasets["rough"]))
    for _, track_id, _, outcome, _, fetched_at, key in log_rows:
        if outcome == "ok":
            assert (
                start_time <= fetched_at.timestamp() <= time.time()
                and not fetched_at.microsecond
            )
            assert key == f"track_{track_id}_{fetched_at:%Y%m%d_%H%M%S}.json"
        else:
            assert fetched_at is key is None


def test_rate_limit_is_enforced_across_workers(spark, service):
    fetch, get_calls = service
    n_tracks, workers, pause = 24, 4, 0.05
    requests_df = make_requests_df(spark, **{f"T{n}": 1 for n in range(n_tracks)})
    assert len(rows(ServiceLookup(fetch, pause, workers)(requests_df))) == n_tracks
    call_times = [float(called_at) for _, called_at in get_calls()]
    assert max(call_times) - min(call_times) >= (n_tracks - workers) * pause


def test_catalog_join_and_service_lookup_return_same_results(spark, datasets):
    catalog_df = Dataset(spark, datasets["rough"]).table("track_catalog")
    requests_df = catalog_df.selectExpr("track_id", "1L AS play_count").union(
        make_requests_df(spark, absent=1)
    )

    def run_lookup(lookup):
        results = rows(lookup(requests_df).drop("fetched_at"))
        return [(*row[:-1], row[-1] and json.loads(row[-1])) for row in results]

    assert run_lookup(CatalogLookup(catalog_df)) == run_lookup(
        build_catalog_service(catalog_df, pause=0)
    )


def test_restart_atomically_overwrites_archive(spark, warehouse):
    warehouse.track_archive.append(
        objects(spark, {"track_T1_1.json": track(), "notes.txt": "x"})
    )
    lookup = CatalogLookup(
        make_df(spark, schemas.TRACK_CATALOG, [("T1", None, track())])
    )
    requests_df = make_requests_df(spark, T1=1)
    fetched_at = utc("2025-01-01")
    with stopped_before_commit("raw/tracks"):
        enrich_tracks(
            warehouse, requests_df, lookup, restart=True, fetched_at=fetched_at
        )
    assert warehouse.track_archive.read().count() == 2
    enrich_tracks(warehouse, requests_df, lookup, restart=True, fetched_at=fetched_at)
    assert rows(warehouse.track_archive.names()) == [
        ("track_T1_20250101_000000.json", "T1")
    ]
    assert warehouse.track_archive.read().count() == 1


def test_tracks_load_from_compacted_archive_and_are_read_by_id(
    spark, warehouse, tmp_path
):
    documents = {f"track_T{n}_20240101_000000.json": track(f"T{n}") for n in range(30)}
    assert (
        compact_track_archive(warehouse, write_files(tmp_path / "loose", documents))
        == 30
    )
    assert loading.reload_tracks(warehouse, warehouse.track_archive.root).n_loaded == 30

    filtered_df = reading.read_tracks(warehouse, make_requests_df(spark, T7=1, t7=1))
    assert rows(filtered_df, "track_id") == [("T7",)]
    assert (
        len(filtered_df.inputFiles())
        <= 2
        < len(warehouse.all_tracks.read().inputFiles())
    )
    many_ids_df = make_requests_df(
        spark, **{f"T{n}": 1 for n in range(5, reading.MAX_FILTER_IDS + 10)}
    )
    assert reading.read_tracks(warehouse, many_ids_df).columns == filtered_df.columns
    assert reading.read_tracks(warehouse, many_ids_df).count() == 25


def test_refresh_is_idempotent_after_interruption(spark, warehouse, tmp_path):
    batches_dir = write_files(
        tmp_path / "batches", {"plays_1.json": batch("2024-03-01T10:00:00Z")}
    )
    exports_dir = write_files(
        tmp_path / "exports", {"h.json": [{"ts": "5", "trackId": "T2"}]}
    )
    catalog_df = make_df(
        spark, schemas.TRACK_CATALOG, [(i, None, track(i)) for i in ("T1", "T2", "T3")]
    )
    with stopped_before_commit("all_tracks"):
        refresh_warehouse(
            warehouse, batches_dir, exports_dir, CatalogLookup(catalog_df)
        )
    summary = refresh_warehouse(
        warehouse, batches_dir, exports_dir, CatalogLookup(catalog_df)
    )

    assert summary.enrichment == EnrichmentSummary(2, 0, 0, 0)
    assert all(result.passed for result in summary.history_checks)
    assert rows(warehouse.track_archive.read(), "requested_id") == [("T1",), ("T2",)]
    for table in (warehouse.all_plays, warehouse.all_tracks):
        assert rows(table.read(), "track_id") == [("T1",), ("T2",)]


def test_update_interrupted_at_each_stage_loads_rows_exactly_once(
    spark, warehouse, tmp_path
):
    # The second batch is intentionally empty.
    batch_files = {"plays_1.json": batch("2024-03-01T10:00:00Z"), "plays_2.json": ""}
    batches_dir = write_files(tmp_path / "batches", batch_files)
    exports_dir = write_files(
        tmp_path / "exports", {"h.json": [{"ts": "5", "trackId": "T2"}]}
    )
    feed_df = make_df(
        spark, schemas.PLAY_FEED, [(1, 7, "2024-04-01T10:00:00Z", track("T3"))]
    )
    catalog_df = make_df(
        spark, schemas.TRACK_CATALOG, [(i, None, track(i)) for i in ("T1", "T2", "T3")]
    )
    polling.enrol_listeners(
        warehouse, make_df(spark, schemas.POLL_CURSORS, [(7, "0", "0")])
    )

    feed_by_failure_point = {
        "reports/play_batches": feed_df,
        "all_plays": None,
        "all_tracks": None,
    }
    for stop_at, attempt_feed_df in feed_by_failure_point.items():
        with stopped_before_commit(stop_at):
            update_warehouse(
                warehouse,
                attempt_feed_df,
                batches_dir,
                exports_dir,
                CatalogLookup(catalog_df),
            )
    summary = update_warehouse(
        warehouse, None, batches_dir, exports_dir, CatalogLookup(catalog_df)
    )

    assert all(
        result.passed and result.n_rows == 3 for result in summary.history_checks
    )
    assert rows(warehouse.recent_plays.read(), "track_id") == [("T1",), ("T3",)]
    assert rows(loading.play_loader(warehouse).unreadable.read(), "body") == [("",)]
    assert warehouse.track_archive.read().count() == 3
    for table in (warehouse.all_plays, warehouse.all_tracks):
        assert rows(table.read(), "track_id") == [("T1",), ("T2",), ("T3",)]

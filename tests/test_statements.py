"""Check that every query with an exact result matches its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spinledger.queries import (
    audits,
    history,
    listeners,
    loading,
    music,
    polling,
    streams,
    tracks,
)
from tests.compare import assert_same, run_statement

QUERIES = [
    polling.sync_recent_plays,
    polling.sync_recent_plays_restart,
    polling.advance_cursors,
    polling.page_cursors,
    polling.cap_poll_by_bytes,
    polling.extract_since_cursor,
    polling.archive_play_batches,
    polling.archive_whole_items,
    loading.load_recent_plays,
    loading.load_historical_plays,
    loading.append_new_batches,
    loading.rejected_play_items,
    loading.rejected_export_records,
    loading.load_counts,
    loading.export_key_profile,
    loading.folder_owners,
    history.build_all_plays,
    history.check_not_null,
    history.merge_late_exports,
    history.plays_by_time_range,
    history.publish_history_view,
    history.history_data_dictionary,
    tracks.track_play_counts,
    tracks.fetched_track_ids,
    tracks.pending_tracks,
    tracks.lookup_tracks_throttled,
    tracks.enrich_tracks,
    tracks.enrich_tracks_restart,
    tracks.compact_track_archive,
    tracks.build_all_tracks,
    tracks.insert_new_tracks,
    tracks.tracks_by_id,
    tracks.refresh_warehouse,
    tracks.resume_track_backfill,
    tracks.update_warehouse,
    streams.stream_ingest_plays,
    streams.stream_ingest_exports,
    streams.stream_track_dimension,
    streams.stream_merge_history,
    streams.stream_enrich_tracks,
    streams.stream_track_play_counts,
    streams.stream_hourly_activity,
    streams.stream_listening_sessions,
    streams.stream_latest_play,
    audits.source_coverage,
    audits.merge_conflicts,
    audits.near_duplicate_plays,
    audits.reconciled_history,
    audits.poll_intervals,
    audits.missed_plays,
    audits.poll_overlap,
    audits.recover_track_ids,
    audits.stale_tracks,
    audits.enrichment_coverage,
    music.enriched_plays,
    music.track_versions,
    music.popularity_at_play_time,
    music.credited_artist_plays,
    music.weekly_track_chart,
    music.artist_skip_rates,
    music.track_transitions,
    music.track_identity_groups,
    music.collaboration_distance,
    music.similar_artists,
    music.frequent_artist_sets,
    listeners.top_tracks_per_listener,
    listeners.listening_sessions,
    listeners.listening_streaks,
    listeners.listening_clock,
    listeners.monthly_discovery,
    listeners.listener_retention,
    listeners.rolling_activity,
    listeners.listening_time_rollup,
    listeners.year_in_review,
    listeners.release_decade_mix,
    listeners.album_completion,
    listeners.similar_listeners,
]

# Streaming queries that produce the same final table as a batch job and share its SQL statement.
STATEMENT_ALIASES = {
    "stream_ingest_plays": "load_recent_plays",
    "stream_merge_history": "build_all_plays",
}

# Columns that depend on wall-clock time, and JSON columns whose serialization may vary.
CLOCK_COLUMNS = {
    tracks.build_all_tracks: ["last_updated"],
    tracks.resume_track_backfill: ["fetched_at", "object_key"],
}
JSON_COLUMNS = {
    polling.archive_play_batches: ("body",),
    polling.archive_whole_items: ("item",),
}


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Run the selected test cases concurrently, since a single case leaves most cores idle."""
    cases = [
        (item.callspec.params["query"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(query, dataset):
        return (
            query(spark, datasets[dataset])
            .drop(*CLOCK_COLUMNS.get(query, []))
            .toArrow()
        )

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["typical", "rough", "empty"])
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(results, datasets, query, dataset):
    expected = run_statement(
        datasets[dataset], STATEMENT_ALIASES.get(query.__name__, query.__name__)
    )
    assert_same(results[query, dataset].result(), expected, JSON_COLUMNS.get(query, ()))
    assert dataset == "empty" or expected.num_rows > 0

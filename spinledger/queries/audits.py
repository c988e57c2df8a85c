"""Audit queries for the sources, history merge, polling and track enrichment."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.analytics import reconciliation, sketches, tracks
from spinledger.operators.batches import parse_batches
from spinledger.operators.history import PLAY_KEY
from spinledger.operators.records import filter_valid_records
from spinledger.queries.inputs import (
    load_candidates,
    load_history,
    play_tables,
    load_snapshots,
    load_track_dimension,
    load_full_history,
)
from spinledger.queries.tracks import fetched_track_ids
from spinledger.sources.dataset import Dataset


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays found in both sources, exports only or polling only, per listener and month."""
    return reconciliation.compute_source_coverage(load_candidates(spark, data_dir))


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps where deduplication drops a play of a different track."""
    return reconciliation.find_merge_conflicts(load_candidates(spark, data_dir))


def near_duplicate_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays that are double-counted because of a sub-second timestamp difference."""
    return reconciliation.find_near_duplicate_plays(
        load_history(spark, data_dir, "track_id")
    )


def reconciled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timestamped plays, deduplicating those recorded with differing timestamps."""
    return reconciliation.reconcile_history(load_full_history(spark, data_dir))


def poll_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the poll interval at which each listener's new plays fit in a single page."""
    columns = ("track_id", "track_name", "artist_name")
    return reconciliation.compute_safe_poll_intervals(
        load_history(spark, data_dir, *columns)
    )


def missed_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed plays behind the saved cursor that are missing from both the table and archive."""
    dataset = Dataset(spark, data_dir)
    archived_keys = filter_valid_records(
        parse_batches(dataset.objects("play_batches"))
    ).select(*PLAY_KEY)
    stored_keys = (
        dataset.table("polled_plays").select(*PLAY_KEY).unionByName(archived_keys)
    )
    return reconciliation.find_missed_plays(
        dataset.table("play_feed"), dataset.table("poll_cursors"), stored_keys
    )


def poll_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each archived poll into new, previously fetched and late-arriving plays."""
    parsed = parse_batches(Dataset(spark, data_dir).objects("play_batches"))
    return reconciliation.compute_poll_overlap(filter_valid_records(parsed))


def recover_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing track IDs by matching plays on artist and track name."""
    history = load_history(spark, data_dir, "track_id", "track_name", "artist_name")
    return reconciliation.recover_track_ids(history)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the track dimension's coverage of the history, with reasons for unmatched plays."""
    return tracks.compute_enrichment_coverage(
        load_history(spark, data_dir, "track_id"),
        load_track_dimension(spark, data_dir),
        fetched_track_ids(spark, data_dir),
    )


def stale_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refresh queue of tracks still being played 90 days after their last lookup."""
    history = load_history(spark, data_dir, "track_id")
    return tracks.find_stale_tracks(history, load_snapshots(spark, data_dir))


def approx_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of ingestion latency per source and month."""
    return sketches.compute_load_delay_percentiles(*play_tables(spark, data_dir))

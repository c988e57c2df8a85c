"""Analytics queries on listener behaviour."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.analytics import charts, habits, networks, tracks
from spinledger.queries.inputs import load_history, load_track_dimension
from spinledger.sources.dataset import Dataset


def top_tracks_per_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's ten most played tracks."""
    return charts.get_top_tracks_per_listener(
        load_history(spark, data_dir, "track_id", "track_name")
    )


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays, splitting on inactivity gaps of over 30 minutes."""
    history = load_history(spark, data_dir, "track_id", "artist_name", "skipped")
    return habits.sessionize_plays(history)


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's streaks of consecutive active days and the gaps between them."""
    return habits.compute_listening_streaks(load_history(spark, data_dir))


def listening_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listener's plays by weekday and hour in their local time zone."""
    time_zones = Dataset(spark, data_dir).table("poll_cursors")
    return habits.count_plays_by_weekday_and_hour(
        load_history(spark, data_dir), time_zones
    )


def monthly_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's monthly discovery rate and cumulative distinct track count."""
    return habits.compute_monthly_discovery(load_history(spark, data_dir, "track_id"))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for listener cohorts grouped by first active month."""
    return habits.compute_cohort_retention(load_history(spark, data_dir))


def rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily plays and exact active listeners over rolling 1-, 7- and 28-day windows."""
    return habits.compute_rolling_activity(load_history(spark, data_dir))


def listening_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up plays and track duration by listener, year and month, including a grand total."""
    history = load_history(spark, data_dir, "track_id")
    return habits.build_listening_time_rollup(
        history, load_track_dimension(spark, data_dir)
    )


def year_in_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listener's year: totals, favourites, busiest day and rank among listeners."""
    history = load_history(spark, data_dir, "track_id", "artist_name")
    return habits.build_year_in_review(history, load_track_dimension(spark, data_dir))


def release_decade_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listener's plays by release decade."""
    history = load_history(spark, data_dir, "track_id")
    return tracks.count_plays_by_release_decade(
        history, load_track_dimension(spark, data_dir)
    )


def album_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's progress through each album and when they completed it."""
    history = load_history(spark, data_dir, "track_id")
    return tracks.compute_album_completion(
        history, load_track_dimension(spark, data_dir)
    )


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listener pairs with a high overlap in artists played."""
    return networks.similar_listeners(load_history(spark, data_dir, "artist_name"))

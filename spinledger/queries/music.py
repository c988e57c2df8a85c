"""Analytics queries on tracks, albums and artists."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.analytics import charts, networks, sketches, tracks
from spinledger.queries.inputs import (
    load_candidates,
    load_history,
    new_warehouse,
    play_tables,
    load_snapshots,
    load_track_dimension,
)
from spinledger.session import stage
from spinledger.sources.dataset import Dataset
from spinledger.sources.layout import by_time


def enriched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every play with its track details and write a denormalized table for analysis."""
    history = load_history(spark, data_dir, "track_id", "track_name", "skipped")
    # Stage the result so that sampling for range partitioning doesn't recompute the merge and join.
    plays = stage(
        tracks.enrich_plays(
            history,
            load_track_dimension(spark, data_dir),
            load_candidates(spark, data_dir),
        )
    )
    warehouse = new_warehouse(spark)
    layout = by_time("played_at", warehouse.period)
    table = warehouse.table("enriched_plays", plays.schema.simpleString(), layout)
    table.replace(plays)
    return table.read()


def track_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity intervals (SCD Type 2) for each archived track's name and popularity."""
    return tracks.build_track_versions(load_snapshots(spark, data_dir))


def popularity_at_play_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play with its track's last known popularity as of the play timestamp."""
    history = load_history(spark, data_dir, "track_id")
    return tracks.get_popularity_at_play_time(history, load_snapshots(spark, data_dir))


def credited_artist_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per credited artist, including featured artists omitted from the flat tables."""
    history = load_history(spark, data_dir, "track_id")
    return tracks.count_credited_artist_plays(
        history, load_track_dimension(spark, data_dir)
    )


def weekly_track_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly top 40 with each track's previous-week rank and weeks on the chart."""
    return charts.build_weekly_track_chart(load_history(spark, data_dir, "track_id"))


def artist_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's skip rate over plays where `skipped` is not null."""
    return charts.compute_artist_skip_rates(
        load_history(spark, data_dir, "artist_name", "skipped")
    )


def track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute track-to-track transitions within listening sessions."""
    return charts.compute_track_transitions(load_history(spark, data_dir, "track_id"))


def track_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group track IDs that refer to the same song across reissues and renames."""
    history = load_history(spark, data_dir, "track_id", "track_name", "artist_name")
    return networks.resolve_track_identities(history)


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by PageRank over the artist transition graph."""
    return networks.compute_artist_page_rank(
        load_history(spark, data_dir, "artist_name")
    )


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of consecutively played artists as a proxy for genres."""
    return networks.detect_artist_communities(
        load_history(spark, data_dir, "artist_name")
    )


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's hop count to the most connected artist in the collaboration graph."""
    return networks.compute_collaboration_distance(
        load_track_dimension(spark, data_dir)
    )


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's ten most similar artists by audience overlap."""
    return networks.find_similar_artists(load_history(spark, data_dir, "artist_name"))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three artists played by a listener on the same day."""
    return networks.find_frequent_artist_sets(
        load_history(spark, data_dir, "artist_name")
    )


def approx_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store distinct-listener sketches per artist and month, then estimate audience sizes."""
    exported, polled = play_tables(spark, data_dir)
    plays = exported.unionByName(polled, allowMissingColumns=True)
    table = new_warehouse(spark).table(
        "audience_sketches", sketches.AUDIENCE_SKETCH_SCHEMA
    )
    table.replace(sketches.build_audience_sketches(plays))
    return sketches.estimate_audiences(table.read())


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's heavy-hitter tracks in the polled rows using bounded memory."""
    return sketches.find_heavy_hitter_tracks(
        Dataset(spark, data_dir).table("polled_plays")
    )

"""Play analytics over the track dimension: metadata, albums, credits and popularity history."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinledger.functions.names import is_known, null_if_empty
from spinledger.functions.times import to_microseconds
from spinledger.operators.history import PLAY_KEY, filter_dated_plays
from spinledger.operators.joins import as_of_join, skew_join, with_group_totals
from spinledger.operators.ordering import (
    SLICE_COLUMN,
    add_preceding_aggregates,
    add_global_row_number,
    time_slice,
)
from spinledger.operators.sessions import micros_between
from spinledger.operators.tracks import drop_null_track_ids
from spinledger.session import checkpoint

TRACK_DETAIL_COLUMNS = (
    "artist_id",
    "album_id",
    "album_release_date",
    "duration_ms",
    "explicit",
    "popularity",
)


def enrich_plays(
    history: DataFrame, tracks: DataFrame, unmerged_plays: DataFrame | None = None
) -> DataFrame:
    """Left join plays to the track dimension, flagging matches with `in_dimension`.

    If the history is not materialized, pass `unmerged_plays` to detect skewed track ids without
    recomputing the merge.
    """
    track_details = drop_null_track_ids(tracks).selectExpr(
        "track_id", "true AS in_dimension", *TRACK_DETAIL_COLUMNS
    )
    play_columns = (
        "listener_id",
        "played_at",
        "track_id",
        "track_name",
        "skipped",
        "source",
    )
    return (
        skew_join(history, track_details, ["track_id"], PLAY_KEY, like=unmerged_plays)
        .select(*play_columns, "in_dimension", *TRACK_DETAIL_COLUMNS)
        .fillna(False, ["in_dimension"])
    )


def compute_enrichment_coverage(
    history: DataFrame, tracks: DataFrame, fetched_ids: DataFrame
) -> DataFrame:
    """Count plays by source and enrichment status: 'no_id', 'described', 'stuck' or 'pending'.

    A 'stuck' track has an archived object that was never loaded into the dimension under its id.
    It counts as fetched, so enrichment will not request it again.
    """
    status = (
        F.when(F.col("track_id").isNull(), "no_id")
        .when(F.col("described"), "described")
        .when(F.col("fetched"), "stuck")
        .otherwise("pending")
    )
    source_plays = F.sum("n_plays").over(Window.partitionBy("source"))
    return (
        history.groupBy("source", null_if_empty("track_id").alias("track_id"))
        .count()
        .join(
            drop_null_track_ids(tracks).selectExpr("track_id", "true AS described"),
            "track_id",
            "left",
        )
        .join(fetched_ids.selectExpr("track_id", "true AS fetched"), "track_id", "left")
        .groupBy("source", status.alias("status"))
        .agg(F.sum("count").alias("n_plays"), F.count("track_id").alias("n_tracks"))
        .withColumn("play_share", F.col("n_plays") / source_plays)
    )


def find_stale_tracks(
    history: DataFrame, snapshots: DataFrame, max_age: timedelta = timedelta(days=90)
) -> DataFrame:
    """Return tracks played more than `max_age` after their latest snapshot.

    Enrichment fetches each track only once, so its metadata goes stale. The result is a refresh
    queue in which `priority` ranks the tracks with the most stale plays first.
    """
    latest_snapshots = snapshots.groupBy("track_id").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    stale_tracks = (
        skew_join(
            filter_dated_plays(history),
            latest_snapshots,
            ["track_id"],
            PLAY_KEY,
            "inner",
        )
        .filter(micros_between("fetched_at", "played_at") > to_microseconds(max_age))
        .groupBy("track_id", "fetched_at")
        .agg(
            F.count("*").alias("stale_plays"),
            F.max("played_at").alias("last_played_at"),
        )
    )
    return add_global_row_number(
        stale_tracks, [F.desc("stale_plays"), "track_id"], "priority"
    )


def build_track_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each track's name and popularity from `timed_snapshots`."""
    key_columns = ["track_id"]
    order_columns = ["fetched_at"]
    tracked_columns = ("name", "popularity")
    timeline = checkpoint(
        snapshots.select(
            *key_columns,
            *order_columns,
            *tracked_columns,
            time_slice("fetched_at").alias(SLICE_COLUMN)
        )
    )
    snapshot = F.struct(*order_columns, *tracked_columns)
    with_previous = add_preceding_aggregates(
        timeline, key_columns, order_columns, maxima={"previous": snapshot}
    )
    is_unchanged = F.expr(
        "previous IS NOT NULL AND name <=> previous.name AND popularity <=> previous.popularity"
    )
    with_change_flag = checkpoint(
        with_previous.withColumn("opens", (~is_unchanged).cast("int")).drop("previous")
    )
    with_change_count = add_preceding_aggregates(
        with_change_flag, key_columns, order_columns, sums={"opened": F.col("opens")}
    )

    # A snapshot that starts a version is also emitted for the previous one, to set its `valid_to`.
    snapshot_version = F.col("opened") + F.col("opens")
    is_in_version = F.col("version_no") == snapshot_version
    return (
        with_change_count.withColumn(
            "version_no", F.explode(F.sequence("opened", snapshot_version))
        )
        .filter(F.col("version_no") > 0)
        .groupBy("track_id", "version_no")
        .agg(
            F.min(snapshot).alias("first"),
            F.max(F.when(~is_in_version, F.col("fetched_at"))).alias("valid_to"),
            F.count_if(is_in_version).alias("n_snapshots"),
        )
        .select(
            "track_id",
            F.col("version_no").cast("int"),
            "first.name",
            "first.popularity",
            F.col("first.fetched_at").alias("valid_from"),
            "valid_to",
            "n_snapshots",
        )
    )


def get_popularity_at_play_time(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join plays that have a track id to the latest popularity snapshot at play time."""
    identified_plays = filter_dated_plays(history).filter(is_known("track_id"))
    plays = identified_plays.select("listener_id", "played_at", "track_id")
    popularity_snapshots = checkpoint(
        snapshots.select("track_id", "fetched_at", "popularity")
    )
    return as_of_join(
        plays, popularity_snapshots, "track_id", "played_at", "fetched_at"
    )


def compute_album_completion(history: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute the completion ratio and completion time for each listener and album."""
    declared_track_count = F.when(
        F.col("album_total_tracks") > 0, F.col("album_total_tracks")
    )
    album_tracks = tracks.dropna(subset="album_id").select(
        "track_id", "album_id", "album_total_tracks"
    )
    albums = with_group_totals(
        checkpoint(album_tracks),
        ["album_id"],
        ["track_id"],
        total_tracks=(F.max, declared_track_count),
    ).drop("album_total_tracks")
    first_plays = (
        filter_dated_plays(history)
        .groupBy("listener_id", "track_id")
        .agg(F.min("played_at").alias("heard_at"))
    )
    # Each window partition has at most one row per album track, regardless of play count.
    play_rank = F.row_number().over(
        Window.partitionBy("listener_id", "album_id").orderBy("heard_at")
    )
    total_tracks = F.col("total_tracks")
    return (
        skew_join(
            first_plays,
            drop_null_track_ids(albums),
            ["track_id"],
            ["listener_id"],
            "inner",
        )
        .withColumn(
            "completes_at", F.when(play_rank == total_tracks, F.col("heard_at"))
        )
        .groupBy("listener_id", "album_id", "total_tracks")
        .agg(
            F.count("*").alias("tracks_heard"),
            F.max("completes_at").alias("completed_at"),
        )
        .withColumn("completion", F.least("tracks_heard", total_tracks) / total_tracks)
        .select(
            "listener_id",
            "album_id",
            "tracks_heard",
            total_tracks,
            "completion",
            "completed_at",
        )
    )


def count_credited_artist_plays(history: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count plays per credited artist, split into lead and guest credits."""
    credits = (
        drop_null_track_ids(tracks)
        .select("track_id", F.posexplode("artists").alias("billing", "artist"))
        .filter(F.col("artist.id").isNotNull())
        .groupBy("track_id", F.col("artist.id").alias("artist_id"))
        .agg(
            F.min("artist.name").alias("artist_name"),
            (F.min("billing") == 0).alias("leads"),
        )
    )
    play_counts = filter_dated_plays(history).groupBy("track_id", "listener_id").count()
    n_plays, is_lead = F.col("count"), F.col("leads")
    return (
        skew_join(play_counts, credits, ["track_id"], ["listener_id"], "inner")
        .groupBy("artist_id")
        .agg(
            F.min("artist_name").alias("artist_name"),
            F.sum(F.when(is_lead, n_plays).otherwise(0)).alias("lead_plays"),
            F.sum(F.when(is_lead, 0).otherwise(n_plays)).alias("guest_plays"),
            F.count_distinct("track_id").alias("n_tracks"),
            F.count_distinct("listener_id").alias("n_listeners"),
        )
    )


def count_plays_by_release_decade(history: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count each listener's plays by album release decade, which is null if unknown."""
    year = F.regexp_extract("album_release_date", r"^(?!0000)(\d{4})", 1).try_cast(
        "int"
    )
    releases = drop_null_track_ids(tracks).select(
        "track_id", (year - year % 10).alias("release_decade"), "popularity"
    )
    listener_plays = F.sum("n_plays").over(Window.partitionBy("listener_id"))
    return (
        skew_join(filter_dated_plays(history), releases, ["track_id"], PLAY_KEY)
        .groupBy("listener_id", "release_decade")
        .agg(
            F.count("*").alias("n_plays"), F.avg("popularity").alias("mean_popularity")
        )
        .withColumn("play_share", F.col("n_plays") / listener_plays)
        .select(
            "listener_id", "release_decade", "n_plays", "play_share", "mean_popularity"
        )
    )

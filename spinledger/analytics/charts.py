"""Track rankings, track transitions and artist skip rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinledger.functions.names import is_known
from spinledger.functions.times import utc_week
from spinledger.operators.history import filter_dated_plays
from spinledger.operators.joins import with_group_totals
from spinledger.operators.ordering import top_per_group
from spinledger.operators.sessions import add_previous_play
from spinledger.operators.tracks import most_played_order, drop_null_track_ids
from spinledger.session import checkpoint, write_with_metrics


def get_top_tracks_per_listener(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each listener's most played tracks, by id and name, with first and last play times."""
    counts = (
        drop_null_track_ids(history)
        .groupBy("listener_id", "track_id", "track_name")
        .agg(
            F.count("*").alias("play_count"),
            F.min("played_at").alias("first_played_at"),
            F.max("played_at").alias("last_played_at"),
        )
    )
    top_tracks = top_per_group(counts, ["listener_id"], most_played_order(), top_n)
    return top_tracks.select("listener_id", "place", *counts.columns[1:])


def build_weekly_track_chart(history: DataFrame, top_n: int = 40) -> DataFrame:
    """Rank each week's most played tracks, with the previous week's rank and weeks on the chart."""
    counts = (
        filter_dated_plays(history)
        .filter(is_known("track_id"))
        .groupBy(utc_week("played_at").alias("week_start"), "track_id")
        .agg(
            F.count("*").alias("play_count"),
            F.count_distinct("listener_id").alias("n_listeners"),
        )
    )
    track_window = Window.partitionBy("track_id").orderBy("week_start")
    charted_last_week = F.lag("week_start").over(track_window) == F.date_sub(
        "week_start", 7
    )
    return top_per_group(
        counts, ["week_start"], [F.desc("play_count"), "track_id"], top_n
    ).select(
        "week_start",
        "place",
        "track_id",
        "play_count",
        "n_listeners",
        F.when(charted_last_week, F.lag("place").over(track_window)).alias(
            "previous_place"
        ),
        F.count("*").over(track_window).alias("weeks_on_chart"),
    )


def compute_artist_skip_rates(history: DataFrame) -> DataFrame:
    """Compute each artist's skip rate and its ratio to the overall rate, ignoring null flags."""
    counts = (
        filter_dated_plays(history)
        .filter(is_known("artist_name"))
        .groupBy("artist_name")
        .agg(
            F.count("*").alias("n_plays"),
            F.count("skipped").alias("n_rated"),
            F.count_if("skipped").alias("n_skipped"),
        )
    )
    counts, metrics = write_with_metrics(
        checkpoint, counts, rate=F.try_divide(F.sum("n_skipped"), F.sum("n_rated"))
    )
    skip_rate = F.try_divide("n_skipped", "n_rated")
    relative_rate = F.try_divide(skip_rate, F.lit(metrics["rate"]).cast("double"))
    return counts.withColumns({"skip_rate": skip_rate, "relative_rate": relative_rate})


def compute_track_transitions(history: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities between consecutive tracks in a session."""
    counts = (
        add_previous_play(filter_dated_plays(history), ["track_id"])
        .filter(is_known("previous.track_id") & is_known("track_id"))
        .groupBy(
            F.col("previous.track_id").alias("from_track_id"),
            F.col("track_id").alias("to_track_id"),
        )
        .agg(
            F.count("*").alias("n_transitions"),
            F.count_distinct("listener_id").alias("n_listeners"),
        )
    )
    counts_with_totals = with_group_totals(
        checkpoint(counts),
        ["from_track_id"],
        ["to_track_id"],
        departures=(F.sum, "n_transitions"),
    )
    probability = F.col("n_transitions") / F.col("departures")
    return counts_with_totals.select(*counts.columns, probability.alias("probability"))

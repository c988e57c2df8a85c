"""Source reconciliation: coverage, merge conflicts, and missing or duplicate plays."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spinledger.functions.names import is_known, null_if_empty
from spinledger.functions.times import to_microseconds, parse_cursor, utc_month
from spinledger.operators.history import (
    CURRENT,
    HISTORICAL,
    PLAY_KEY,
    filter_dated_plays,
)
from spinledger.operators.joins import skew_join
from spinledger.operators.ordering import (
    add_preceding_aggregates,
    assign_balanced_slices,
    first_per_group,
    add_group_position,
)
from spinledger.operators.polling import PAGE_SIZE, parse_feed
from spinledger.operators.sessions import micros_between, add_bounded_window_columns
from spinledger.session import checkpoint


def compute_source_coverage(candidates: DataFrame) -> DataFrame:
    """Count play timestamps in one or both sources, with polling recall, per listener and month."""
    exported = F.col("exported")
    polled = F.col("polled")
    n_exported = F.col("n_both") + F.col("n_export_only")
    return (
        filter_dated_plays(candidates)
        .groupBy(*PLAY_KEY)
        .agg(
            F.bool_or(F.col("source") == HISTORICAL).alias("exported"),
            F.bool_or(F.col("source") == CURRENT).alias("polled"),
        )
        .groupBy("listener_id", utc_month("played_at").alias("month_start"))
        .agg(
            F.count_if(exported & polled).alias("n_both"),
            F.count_if(~polled).alias("n_export_only"),
            F.count_if(~exported).alias("n_poll_only"),
        )
        .withColumn("poll_recall", F.try_divide("n_both", n_exported))
    )


def find_merge_conflicts(candidates: DataFrame) -> DataFrame:
    """Find play keys where the merge discards a different track rather than a duplicate."""
    only_polled = F.bool_and(F.col("source") == CURRENT).alias("only_polled")
    precedence = F.struct("only_polled", F.isnull("track_id"), "track_id")
    return (
        filter_dated_plays(candidates)
        .groupBy(*PLAY_KEY, "track_id")
        .agg(F.count("*").alias("n_rows"), only_polled)
        .groupBy(*PLAY_KEY)
        .agg(
            F.count(null_if_empty("track_id")).alias("n_track_ids"),
            F.sum("n_rows").alias("n_candidates"),
            F.min(precedence).alias("kept"),
        )
        .filter(F.col("n_track_ids") > 1)
        .select(
            "listener_id",
            "played_at",
            "n_track_ids",
            "n_candidates",
            F.col("kept.track_id").alias("kept_track_id"),
            F.when(F.col("kept.only_polled"), CURRENT)
            .otherwise(HISTORICAL)
            .alias("kept_source"),
        )
    )


def find_near_duplicate_plays(
    history: DataFrame, tolerance: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Find polled plays with an exported play of the same track less than `tolerance` away.

    Exports truncate timestamps to the second and polls do not, so the merge keeps both.
    """
    matched = _with_nearest_export_time(
        filter_dated_plays(history).filter(is_known("track_id")), tolerance
    )
    return matched.dropna(subset="exported_at").select(
        "listener_id",
        F.col("played_at").alias("polled_at"),
        "exported_at",
        "track_id",
        micros_between("exported_at", "played_at").alias("gap_us"),
    )


def reconcile_history(
    history: DataFrame, tolerance: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Deduplicate the dated history to one row per actual play.

    Rows with the same listener and track are duplicates if they are less than `tolerance` apart.
    Exports take precedence, and within a source the earlier row is kept. Tracks are matched by id
    and then by artist and title, because a listener's own audio files have different or missing
    ids across sources.
    """
    deduped_by_id = _drop_near_duplicate_plays(
        filter_dated_plays(history), ["track_id"], tolerance
    )
    return _drop_near_duplicate_plays(
        deduped_by_id, ["artist_name", "track_name"], tolerance
    )


def compute_safe_poll_intervals(
    history: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Compute the shortest interval in which each listener's plays have overflowed one page.

    Polling more often than this never needs a second request, and loses no plays if the service
    retains only one page. `overflow_ms` is null for listeners with at most one page of plays, and
    `burst_from` is the start of the shortest interval. Plays are deduplicated with
    `reconcile_history`, since the service lists each play only once.
    """
    plays = checkpoint(reconcile_history(history).select(*PLAY_KEY))
    numbered = add_group_position(plays, ["listener_id"], ["played_at"])
    burst_starts = numbered.selectExpr(
        "listener_id", f"position + {page_size} AS position", "played_at AS burst_from"
    )
    overflow_ms = (F.unix_millis("played_at") - F.unix_millis("burst_from")).alias(
        "overflow_ms"
    )
    fastest_burst = F.min(
        F.when(F.isnotnull("burst_from"), F.struct(overflow_ms, "burst_from"))
    )
    return (
        numbered.join(burst_starts, ["listener_id", "position"], "left")
        .groupBy("listener_id")
        .agg(F.count("*").alias("n_plays"), fastest_burst.alias("fastest"))
        .select("listener_id", "n_plays", "fastest.*")
    )


def find_missed_plays(
    feed: DataFrame, cursors: DataFrame, stored_plays: DataFrame
) -> DataFrame:
    """Find loadable feed plays between a listener's cursors that are missing from `stored_plays`.

    Regular polling is not guaranteed to backfill them, so the affected listeners need a restart.
    """
    cursor_ranges = cursors.select(
        "listener_id",
        parse_cursor("starting_ms").alias("start_ms"),
        parse_cursor("current_ms").alias("cursor_ms"),
    )
    plays_in_range = skew_join(
        parse_feed(feed), cursor_ranges.dropna(), ["listener_id"], ["feed_id"], "inner"
    ).filter("n_artists > 0 AND played_ms > start_ms AND played_ms <= cursor_ms")
    behind_ms = (F.col("cursor_ms") - F.col("played_ms")).alias("behind_ms")
    return (
        first_per_group(plays_in_range, PLAY_KEY, ["feed_id"])
        .join(stored_plays.select(*PLAY_KEY).distinct(), list(PLAY_KEY), "left_anti")
        .select("listener_id", "played_at", "feed_id", "track_id", behind_ms)
    )


def compute_poll_overlap(plays: DataFrame) -> DataFrame:
    """Count rows and distinct, new and late-arriving plays for each archived poll.

    `plays` holds the valid rows from `parse_batches`. A late-arriving play is a new play that is
    older than the high-water mark of the listener's earlier polls.
    """
    arrival_order = ("landed_at", "object_key")
    poll_plays = checkpoint(
        plays.groupBy(*PLAY_KEY, *arrival_order).agg(F.count("*").alias("n_rows"))
    )
    polls = poll_plays.groupBy("listener_id", *arrival_order).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_plays"),
        F.max("played_at").alias("newest"),
    )
    polls = add_preceding_aggregates(
        assign_balanced_slices(polls, ["listener_id", *arrival_order]),
        ["listener_id"],
        arrival_order,
        maxima={"high_water": F.col("newest")},
    )
    first_seen = first_per_group(poll_plays, PLAY_KEY, arrival_order).select(
        "object_key", "played_at"
    )
    return (
        polls.join(first_seen, "object_key", "left")
        .groupBy("object_key", "listener_id", "n_rows", "n_plays")
        .agg(
            F.count("played_at").alias("n_new"),
            F.count_if(F.col("played_at") < F.col("high_water")).alias("n_late"),
        )
    )


def recover_track_ids(history: DataFrame) -> DataFrame:
    """Infer missing track ids from the most played id with the same known artist and title."""
    name_cols = ["artist_name", "track_name"]
    # In one pass, aggregate plays that have an id and keep a separate row for each that does not.
    unidentified_play = F.when(~is_known("track_id"), F.struct(*PLAY_KEY)).alias("play")
    play_counts = checkpoint(
        filter_dated_plays(history)
        .filter(is_known("artist_name") & is_known("track_name"))
        .groupBy(
            *name_cols, null_if_empty("track_id").alias("track_id"), unidentified_play
        )
        .count()
    )
    id_lookup = (
        play_counts.dropna(subset="track_id")
        .groupBy(*name_cols)
        .agg(
            F.count("*").alias("n_candidates"),
            F.min(F.struct(-F.col("count"), "track_id"))["track_id"].alias(
                "recovered_track_id"
            ),
        )
    )
    plays_without_id = play_counts.filter("track_id IS NULL").select(
        "play.*", *name_cols
    )
    return (
        skew_join(plays_without_id, id_lookup, name_cols, PLAY_KEY)
        .select(
            "listener_id", "played_at", *name_cols, "n_candidates", "recovered_track_id"
        )
        .fillna(0, ["n_candidates"])
    )


def _drop_near_duplicate_plays(
    plays: DataFrame, track_key: Sequence[str], tolerance: timedelta
) -> DataFrame:
    """Drop near-duplicate plays by `track_key`, keeping any row with an unknown key column."""
    max_gap_us = to_microseconds(tolerance) - 1
    is_export = F.col("source") == HISTORICAL

    def flag_duplicates(window: WindowSpec) -> dict[str, Column]:
        by_time = window.orderBy("_micros")
        preceding = by_time.rangeBetween(-max_gap_us, -1)
        surrounding = by_time.rangeBetween(-max_gap_us, max_gap_us)
        is_duplicate_poll = (F.count("*").over(preceding) > 0) | (
            F.count_if(is_export).over(surrounding) > 0
        )
        is_duplicate_export = F.count_if(is_export).over(preceding) > 0
        return {
            "_repeats": F.when(is_export, is_duplicate_export).otherwise(
                is_duplicate_poll
            )
        }

    with_micros = plays.withColumn("_micros", F.unix_micros("played_at"))
    flagged = add_bounded_window_columns(
        with_micros, ["listener_id", *track_key], flag_duplicates, tolerance, tolerance
    )
    is_duplicate = reduce(and_, map(is_known, track_key), F.col("_repeats"))
    return flagged.filter(~is_duplicate).select(plays.columns)


def _with_nearest_export_time(plays: DataFrame, tolerance: timedelta) -> DataFrame:
    """Add each polled play's nearest export time for its track, if less than `tolerance` away."""
    exported_at = F.when(F.col("source") == HISTORICAL, F.col("played_at"))

    def find_adjacent_exports(window: WindowSpec) -> dict[str, Column]:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            "before": F.max(exported_at).over(cumulative_window.orderBy("played_at")),
            "after": F.min(exported_at).over(
                cumulative_window.orderBy(F.desc("played_at"))
            ),
        }

    later_is_nearer = micros_between("played_at", "after") < micros_between(
        "before", "played_at"
    )
    nearest = F.when(later_is_nearer, F.col("after")).otherwise(
        F.coalesce("before", "after")
    )
    is_near_duplicate = (
        (F.col("source") == CURRENT)
        & is_known("track_id")
        & (F.abs(micros_between(nearest, "played_at")) < to_microseconds(tolerance))
    )
    with_exports = add_bounded_window_columns(
        plays, ["listener_id", "track_id"], find_adjacent_exports, tolerance, tolerance
    )
    return with_exports.withColumn("exported_at", F.when(is_near_duplicate, nearest))

"""Sessionization and adjacent-play lookups, partitioned by time slice.

One account can hold a large share of all plays, so no window here spans all of a listener's plays.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spinledger.functions.times import to_microseconds
from spinledger.operators.ordering import (
    SLICE_COLUMN,
    add_preceding_aggregates,
    preceding_window,
    time_slice,
)

SESSION_GAP = timedelta(minutes=30)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from `start` to `end` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_bounded_window_columns(
    plays: DataFrame,
    keys: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    back: timedelta,
    ahead: timedelta = timedelta(0),
) -> DataFrame:
    """Add window columns with a lookback of `back` and a lookahead of `ahead` on `played_at`.

    `build_columns` receives an unordered window partitioned by `keys` and time slice. Plays near
    a slice boundary are replicated to the adjacent slice, so no row within range is missed.
    """
    target_slices = F.sequence(
        time_slice("played_at", -ahead), time_slice("played_at", back)
    )
    return (
        plays.withColumn(SLICE_COLUMN, F.explode(target_slices))
        .withColumns(build_columns(Window.partitionBy(*keys, SLICE_COLUMN)))
        .filter(F.col(SLICE_COLUMN) == time_slice("played_at"))
    )


def add_previous_play(
    plays: DataFrame, columns: Sequence[str] = (), gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Add `previous`: the time and `columns` of the listener's previous play, if within `gap`."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        play = F.struct("played_at", *columns)
        return {"previous": F.lag(play).over(window.orderBy("played_at"))}

    in_session = micros_between("previous.played_at", "played_at") <= to_microseconds(
        gap
    )
    lagged = add_bounded_window_columns(
        plays, ["listener_id"], build_lag_columns, back=gap
    )
    return lagged.withColumn("previous", F.when(in_session, F.col("previous")))


def number_sessions(plays: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add a 1-based `session_no` per listener and an `opens_session` flag for session starts."""
    flagged = add_previous_play(plays, gap=gap).withColumn(
        "opens_session", F.col("previous").isNull()
    )
    start_flag = F.col("opens_session").cast("bigint")
    with_counts = add_preceding_aggregates(
        flagged, ["listener_id"], ["played_at"], sums={"_opened": start_flag}
    )
    return with_counts.select(
        *plays.columns,
        "opens_session",
        (F.col("_opened") + start_flag).alias("session_no")
    )


def merge_sessions(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each listener's spans (`started_at`, `ended_at`, `n_plays`) at most `gap` apart.

    Spans are first merged within each time slice. The results are more than `gap` apart, which
    bounds the rows per listener in the second pass: 48 per day by default.
    """
    merged_per_slice = _merge_spans(
        spans.withColumn(SLICE_COLUMN, time_slice("started_at")),
        ["listener_id", SLICE_COLUMN],
        gap,
    )
    return _merge_spans(merged_per_slice, ["listener_id"], gap)


def _merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    idle_micros = micros_between(
        F.max("ended_at").over(preceding_window(keys, ["started_at"])), "started_at"
    )
    running_window = Window.partitionBy(*keys).orderBy("started_at")
    return (
        spans.withColumn("_opens", idle_micros > to_microseconds(gap))
        .withColumn("_session", F.count_if("_opens").over(running_window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_plays").alias("n_plays"),
        )
        .drop("_session")
    )

"""Skew-safe row numbering and running totals.

A window partitioned by listener or track sends all rows of a hot key to one task, and an
unpartitioned window sends all rows to one task. These operators split each group into ordered
slices, process the slices in parallel, and combine them using one aggregate row per slice.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spinledger.functions.times import to_microseconds
from spinledger.session import checkpoint

SLICE_COLUMN = "_slice"
SEQUENCE_COLUMN = "_serial"

# The history has one row per listener and timestamp, at millisecond precision, so a slice holds
# at most 11 million plays for any listener.
TIME_SLICE = timedelta(hours=3)

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Order,
    k: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1.

    For `k` up to 1000, Spark also applies the limit before the shuffle, so each map task
    shuffles at most `k` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[Column | str], order_by: Order
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def preceding_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def time_slice(timestamp: Column | str, offset: timedelta = timedelta(0)) -> Column:
    """Return the index of the `TIME_SLICE` that contains `timestamp + offset`.

    The result is non-nullable. Otherwise, joining on it would push a null filter into one of two
    identical scans and prevent Spark from reusing their work.
    """
    index = F.floor(
        (F.unix_micros(timestamp) + to_microseconds(offset))
        / to_microseconds(TIME_SLICE)
    )
    return F.coalesce(index, F.lit(0))


def long_array(values: Sequence[int]) -> Column:
    """Build a single bigint array literal. `lit` would create one expression per element."""
    return F.from_json(F.lit(str(list(values))), "array<bigint>")


def range_index(value: Column, lower_bounds: Sequence[int]) -> Column:
    """Binary search sorted `lower_bounds` for the index of the last bound <= `value`, or 0."""
    bounds = long_array(lower_bounds)
    return F.aggregate(
        F.lit(
            [1 << power for power in reversed(range(len(lower_bounds).bit_length()))]
        ),
        F.lit(0),
        lambda idx, step: F.when(
            F.get(bounds, idx + step) <= value, idx + step
        ).otherwise(idx),
    )


def assign_balanced_slices(df: DataFrame, order_by: Order) -> DataFrame:
    """Range partition by `order_by` into similarly sized slices, numbered in `SLICE_COLUMN`.

    Each row also gets a unique `SEQUENCE_COLUMN`. Both columns increase with the sort order, and
    tied rows share a slice. Spark picks the range boundaries from a random sample, so the result
    is checkpointed to keep the slices stable across later uses.
    """
    ids = {
        SLICE_COLUMN: F.spark_partition_id(),
        SEQUENCE_COLUMN: F.monotonically_increasing_id(),
    }
    return checkpoint(df.orderBy(*order_by).withColumns(ids))


def add_global_row_number(
    df: DataFrame, order_by: Order, output_column: str
) -> DataFrame:
    """Add a global 1-based row number using one shuffle. `order_by` must be unique."""
    sliced = assign_balanced_slices(df, order_by)
    slice_stats = sorted(
        sliced.groupBy(SLICE_COLUMN).agg(F.min(SEQUENCE_COLUMN), F.count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1][SLICE_COLUMN] + 1 if slice_stats else 1)
    next_row_number = 1
    for slice_id, min_sequence, n_rows in slice_stats:
        offsets[slice_id] = next_row_number - min_sequence
        next_row_number += n_rows
    row_number = F.col(SEQUENCE_COLUMN) + long_array(offsets)[F.col(SLICE_COLUMN)]
    return sliced.withColumn(output_column, row_number).drop(
        SLICE_COLUMN, SEQUENCE_COLUMN
    )


def add_group_position(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Add each row's 0-based `position` within its group, and the `group_size`.

    The keys must not be null, and `order_by` must be unique within a group.
    """
    sliced = assign_balanced_slices(df, [*keys, *order_by])
    rows_before = F.coalesce(
        F.sum("size").over(preceding_window(keys, [SLICE_COLUMN])), F.lit(0)
    )
    offsets = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(F.min(SEQUENCE_COLUMN).alias("first_serial"), F.count("*").alias("size"))
        .select(
            *keys,
            SLICE_COLUMN,
            (rows_before - F.col("first_serial")).alias("_shift"),
            F.sum("size").over(Window.partitionBy(*keys)).alias("group_size"),
        )
    )
    return (
        sliced.join(offsets, [*keys, SLICE_COLUMN])
        .withColumn("position", F.col(SEQUENCE_COLUMN) + F.col("_shift"))
        .drop(SLICE_COLUMN, SEQUENCE_COLUMN, "_shift")
    )


def add_preceding_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums (0 if empty) and maxima (null if empty) over each group's preceding rows.

    `sliced` must have non-null keys and a `SLICE_COLUMN` that is non-decreasing in `order_by`.
    To emulate `lag`, take the maximum of a struct whose leading fields are the sort keys.
    """
    sums, maxima = sums or {}, maxima or {}
    measures = [(name, F.sum, value) for name, value in sums.items()]
    measures += [(name, F.max, value) for name, value in maxima.items()]
    slice_window = preceding_window(keys, [SLICE_COLUMN])
    row_window = preceding_window([*keys, SLICE_COLUMN], order_by)

    prefix_aggregates = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(*(agg_fn(value).alias(name) for name, agg_fn, value in measures))
        .withColumns(
            {name: agg_fn(name).over(slice_window) for name, agg_fn, _ in measures}
        )
    )
    running_sums = {
        name: F.zeroifnull(name) + F.zeroifnull(F.sum(value).over(row_window))
        for name, value in sums.items()
    }
    running_maxima = {
        name: F.greatest(name, F.max(value).over(row_window))
        for name, value in maxima.items()
    }
    return sliced.join(prefix_aggregates, [*keys, SLICE_COLUMN]).withColumns(
        running_sums | running_maxima
    )

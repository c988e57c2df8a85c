"""Warehouse readers that skip data through partition pruning and predicate pushdown."""

from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.times import timestamp_literal, period_number, utc_date
from spinledger.operators.joins import prepare_join_side
from spinledger.plans.warehouse import Warehouse
from spinledger.session import write_with_count
from spinledger.sources.layout import period_label, strip_bucket_suffix
from spinledger.sources.table import Table

# Maximum number of ids and time ranges to push down to the Parquet reader.
MAX_FILTER_IDS = 500
MAX_FILTER_RANGES = 32


def read_time_range(warehouse: Warehouse, start: datetime, end: datetime) -> DataFrame:
    """Read the history from `start` (inclusive) to `end` (exclusive).

    Partitions outside the range are pruned before file listing. In the first and last periods,
    the statistics of the sorted files let the reader skip out-of-range data.
    """
    table = warehouse.all_plays
    first_period = period_label(start, warehouse.period)
    last_period = period_label(end, warehouse.period)
    partitions = [
        label
        for label in table.partitions()
        if first_period <= strip_bucket_suffix(label) <= last_period
    ]
    played_at = F.col("played_at")
    return table.read(partitions).filter(
        (played_at >= timestamp_literal(start)) & (played_at < timestamp_literal(end))
    )


def read_matching_hours(
    table: Table, df: DataFrame, time_col: str = "played_at"
) -> tuple[DataFrame, int]:
    """Read a superset of the table rows that share a partition and an hour with any row of `df`.

    The hours are pushed down to the Parquet reader as ranges, so the cost scales with `df` rather
    than with partition size. Also returns the row count of `df`, or 0 if the table is empty.
    """
    if not table.partitions():
        return table.read(), 0
    event_time = F.col(time_col)
    hour = period_number(time_col, timedelta(hours=1))
    daily_stats = (
        df.groupBy(table.layout.partition.alias("label"), utc_date(time_col))
        .agg(
            F.min(hour).alias("first"),
            F.max(hour).alias("last"),
            F.count("*").alias("n_rows"),
        )
        .collect()
    )
    hours = {
        n
        for day in daily_stats
        if day.first is not None
        for n in range(day.first, day.last + 1)
    }
    range_filters = (
        (event_time >= F.timestamp_seconds(F.lit(start * 3600)))
        & (event_time < F.timestamp_seconds(F.lit(end * 3600)))
        for start, end in _covering_ranges(sorted(hours))
    )
    matching_rows = table.read({day.label for day in daily_stats}).filter(
        reduce(or_, range_filters, event_time.isNull())
    )
    return matching_rows, sum(day.n_rows for day in daily_stats)


def read_tracks(warehouse: Warehouse, requested_ids: DataFrame) -> DataFrame:
    """Read the tracks whose `track_id` is in `requested_ids`.

    Only matching buckets are read, regardless of the number of ids. Small id sets are also pushed
    down to the reader, which skips row groups using statistics and Bloom filters.
    """
    table = warehouse.all_tracks
    ids, n_ids = write_with_count(requested_ids.select("track_id").dropna().distinct())
    tracks = table.read(
        table.partitions_of(ids.withColumn("object_key", F.col("track_id")))
    )
    if n_ids <= MAX_FILTER_IDS:
        return tracks.filter(
            F.col("track_id").isin([row.track_id for row in ids.collect()])
        )
    return tracks.join(prepare_join_side(ids), "track_id", "left_semi").select(
        table.schema.names
    )


def _covering_ranges(hours: list[int]) -> list[tuple[int, int]]:
    """Cover sorted hours with up to `MAX_FILTER_RANGES` half-open ranges, skipping the widest gaps."""
    gaps = [
        (prev_hour + 1, next_hour)
        for prev_hour, next_hour in pairwise(hours)
        if next_hour > prev_hour + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_FILTER_RANGES - 1]
    )
    bounds = (
        [hours[0], *(bound for gap in widest_gaps for bound in gap), hours[-1] + 1]
        if hours
        else []
    )
    return list(zip(bounds[::2], bounds[1::2]))

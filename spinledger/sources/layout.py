"""Partitioning and sort order of Parquet tables, designed for data skipping.

Parquet has no secondary indexes. Reads rely instead on partition pruning, Bloom filters and
sorted files whose min/max statistics allow row groups and pages to be skipped.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.times import as_utc, utc_date, utc_month, utc_week

PARTITION_COLUMN = "part"
UNDATED_PARTITION = "undated"
PERIODS = {"day": utc_date, "week": utc_week, "month": utc_month}

_BUCKET_SEPARATOR = "_"


@dataclass(frozen=True, eq=False)
class Layout:
    """A partition expression and the sort order across each partition's files."""

    name: str
    partition: Column
    order: Sequence[Column]
    options: Mapping[str, str] = field(default_factory=dict)
    shuffles: bool = True

    def distribute(self, df: DataFrame) -> DataFrame:
        """Add the partition column and, if `shuffles` is set, repartition into even ranges.

        The source partition ID breaks ties in the sort order, so even heavily skewed keys are
        spread across several write tasks. Unlike a random salt, the ID is stable across task
        retries.
        """
        labeled_df = df.withColumn(PARTITION_COLUMN, self.partition)
        if not self.shuffles:
            return labeled_df
        salted_df = labeled_df.withColumn("_origin", F.spark_partition_id())
        return salted_df.repartitionByRange(
            F.desc(PARTITION_COLUMN), *self.order, "_origin"
        ).drop("_origin")

    def by_listener(self, n_buckets: int) -> "Layout":
        """Return this layout with each partition split into hash buckets of `listener_id`."""
        if n_buckets == 1:
            return self
        bucket = F.pmod(F.xxhash64(F.col("listener_id").cast("bigint")), n_buckets)
        partition_expr = F.concat_ws(_BUCKET_SEPARATOR, self.partition, bucket)
        return replace(
            self,
            name=f"{self.name} and {n_buckets} listener buckets",
            partition=partition_expr,
        )


def by_time(column: str, period: str) -> Layout:
    """Build a layout partitioned by UTC day, week or month of `column`, sorted newest first.

    Each partition is labeled with the start date of its period.
    """
    partition_expr = F.coalesce(
        PERIODS[period](column).cast("string"), F.lit(UNDATED_PARTITION)
    )
    return Layout(f"{column} by {period}", partition_expr, [F.desc(column)])


def by_key(column: str, n_buckets: int, if_null: str | None = None) -> Layout:
    """Build a layout hash-bucketed and sorted by `column`, with a Bloom filter on it.

    Rows with a null key are bucketed by the `if_null` column to avoid skew.
    """
    bucket_key = F.coalesce(column, if_null) if if_null else F.col(column)
    options = {
        f"parquet.bloom.filter.enabled#{column}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    partition_expr = F.pmod(F.xxhash64(bucket_key), n_buckets).cast("string")
    return Layout(
        f"{column} in {n_buckets} buckets",
        partition_expr,
        [F.asc(column)],
        options=options,
    )


def strip_bucket_suffix(label: str) -> str:
    """Remove the listener bucket suffix from a partition label."""
    return label.partition(_BUCKET_SEPARATOR)[0]


def period_label(timestamp: datetime, period: str) -> str:
    """Return the partition label that `by_time` assigns to `timestamp`."""
    day = as_utc(timestamp).date()
    days_into_period = {"day": 0, "week": day.weekday(), "month": day.day - 1}[period]
    return (day - timedelta(days=days_into_period)).isoformat()

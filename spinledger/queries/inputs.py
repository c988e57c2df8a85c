"""Shared input helpers for the queries."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.operators.history import TIE_BREAK_COLUMNS, merge_history, union_sources
from spinledger.operators.tracks import timed_snapshots, build_track_dimension
from spinledger.plans.warehouse import Warehouse
from spinledger.session import scratch_folder
from spinledger.sources.dataset import Dataset

# `Warehouse` options for the named queries, set in the session config as `spinledger.<name>`.
LAYOUT_OPTIONS = {"period": str, "buckets": int, "listener_buckets": int}


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared folder using the session's `LAYOUT_OPTIONS`."""
    conf_values = {
        name: spark.conf.get(f"spinledger.{name}", None) for name in LAYOUT_OPTIONS
    }
    layout = {
        name: LAYOUT_OPTIONS[name](value)
        for name, value in conf_values.items()
        if value
    }
    return Warehouse(spark, scratch_folder(spark, "warehouse"), **layout)


def play_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the `exported_plays` and `polled_plays` tables."""
    dataset = Dataset(spark, data_dir)
    return dataset.table("exported_plays"), dataset.table("polled_plays")


def load_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of exported and polled plays, before deduplication into the history."""
    return union_sources(*play_tables(spark, data_dir))


def load_history(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the merged history with only its key, source and the requested `columns`."""
    return merge_history(*play_tables(spark, data_dir), columns)


def load_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the merged history with all columns."""
    return load_history(spark, data_dir, *TIE_BREAK_COLUMNS)


def load_track_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the track dimension from the archived documents."""
    return build_track_dimension(Dataset(spark, data_dir).objects("track_documents"))


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived track snapshots with their fetch timestamps."""
    return timed_snapshots(Dataset(spark, data_dir).objects("track_documents"))

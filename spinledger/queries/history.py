"""Queries that build, validate, store and publish the merged history."""

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.functions.times import timestamp_literal
from spinledger.operators import quality
from spinledger.operators.history import HISTORY_COLUMNS, PLAY_KEY
from spinledger.operators.joins import sparse_join
from spinledger.plans import merging
from spinledger.plans.loading import export_loader
from spinledger.plans.reading import read_time_range
from spinledger.queries.inputs import (
    load_candidates,
    load_history,
    new_warehouse,
    play_tables,
)
from spinledger.session import run_concurrently, scratch_folder
from spinledger.sources.catalog import Database
from spinledger.sources.dataset import Dataset

RANGE_START = datetime(2024, 3, 10, tzinfo=timezone.utc)
RANGE_END = datetime(2024, 5, 20, tzinfo=timezone.utc)
PUBLISHED_AT = datetime(2024, 7, 1, tzinfo=timezone.utc)


def build_all_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge exported and polled plays into a validated history table; exports take precedence."""
    warehouse = new_warehouse(spark)
    merging.rebuild_history(warehouse, *play_tables(spark, data_dir))
    return warehouse.all_plays.read()


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run not-null checks on the history's timestamp, track name and artist name."""
    return quality.check_not_null(
        load_history(spark, data_dir, "track_name", "artist_name")
    )


def merge_late_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history, upsert late-arriving exports and label each row with its change type."""
    warehouse = new_warehouse(spark)
    exports_path = Dataset(spark, data_dir).location("export_files")
    run_concurrently(
        spark,
        lambda: merging.store_history(warehouse, load_candidates(spark, data_dir)),
        lambda: export_loader(warehouse).append(exports_path),
    )
    changes = merging.merge_late_exports(warehouse).select(*PLAY_KEY, "change_type")
    return (
        sparse_join(warehouse.all_plays.read(), changes, PLAY_KEY, "left")
        .select(*HISTORY_COLUMNS, "change_type")
        .fillna("unchanged", ["change_type"])
    )


def plays_by_time_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Write the full history partitioned by time and read the plays from `start` up to `end`."""
    warehouse = new_warehouse(spark)
    merging.store_history(warehouse, load_candidates(spark, data_dir))
    return read_time_range(warehouse, start, end)


def publish_history_view(
    spark: SparkSession, data_dir: str, published_at: datetime = PUBLISHED_AT
) -> DataFrame:
    """Publish the history as of `published_at` as a view and a table, then load remaining plays.

    The per-source summary shows that the view reflects later loads while the table does not.
    """
    database = _new_database(spark)
    exported, polled = play_tables(spark, data_dir)
    loaded_before_publish = F.col("loaded_at") < timestamp_literal(published_at)

    def append_plays(condition: Column) -> None:
        run_concurrently(
            spark,
            lambda: database.append("historical_plays", exported.filter(condition)),
            lambda: database.append("recent_plays", polled.filter(condition)),
        )

    append_plays(loaded_before_publish)
    merging.publish_history(database, "history_view")
    merging.publish_history(database, "history_table", kind="table")
    append_plays(~loaded_before_publish)

    view, table = (
        database.read(f"history_{kind}").withColumn("kind", F.lit(kind))
        for kind in ("view", "table")
    )
    return (
        view.unionByName(table)
        .groupBy("kind", "source")
        .agg(
            F.count("*").alias("n_plays"),
            F.count_distinct("listener_id").alias("n_listeners"),
            F.max("played_at").alias("newest_play"),
        )
    )


def history_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history and return its column descriptions, types, tests and non-null counts."""
    database = _new_database(spark)
    dataset = Dataset(spark, data_dir)
    for name in ("exported_plays", "polled_plays"):
        database.register(name, dataset.location(name), dataset.table(name).schema)
    merging.publish_history(
        database, "all_plays", "table", "exported_plays", "polled_plays"
    )
    return quality.build_data_dictionary(
        database.describe("all_plays"), database.read("all_plays")
    )


def _new_database(spark: SparkSession) -> Database:
    return Database(
        spark, f"listening_{uuid.uuid4().hex}", scratch_folder(spark, "database")
    )

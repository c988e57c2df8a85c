"""Queries that poll the recent plays feed."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger import schemas
from spinledger.functions.documents import decode_json
from spinledger.functions.names import batch_name
from spinledger.operators import batches, polling
from spinledger.plans import archiving
from spinledger.plans import polling as jobs
from spinledger.plans.warehouse import Warehouse
from spinledger.queries.inputs import new_warehouse
from spinledger.session import run_concurrently
from spinledger.sources.dataset import Dataset

PAGE_FROM = datetime(2024, 12, 25, tzinfo=timezone.utc)


def sync_recent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll back to the saved cursors, archive the plays and return the reloaded recent plays."""
    warehouse = _build_synced_warehouse(spark, data_dir, restart=False)
    return warehouse.recent_plays.read().select(*batches.PLAY_COLUMNS)


def sync_recent_plays_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart polling from the initial cursors, keeping the archive, and report per listener."""
    warehouse = _build_synced_warehouse(spark, data_dir, restart=True)
    row_counts = warehouse.recent_plays.read().groupBy("listener_id").count()
    batch_name_col = F.when(
        F.col("n_fetched") > 0, batch_name(F.timestamp_millis("polled_from_ms"))
    )
    return (
        warehouse.cursors.read()
        .join(row_counts, "listener_id", "left")
        .select(
            "listener_id",
            F.col("polled_from_ms").alias("start_ms"),
            "n_fetched",
            batch_name_col.alias("batch_name"),
            "saved_ms",
            F.zeroifnull("count").alias("n_table_rows"),
        )
    )


def advance_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the cursors after a poll with the oldest fetched timestamp and the high-water mark."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    jobs.enrol_listeners(warehouse, dataset.table("poll_cursors"))
    jobs.fast_forward_cursors(warehouse, dataset.table("play_feed"))
    return warehouse.cursors.read().selectExpr(
        "listener_id",
        "polled_from_ms AS old_ms",
        "n_fetched",
        "saved_ms",
        "high_water_ms",
    )


def page_cursors(
    spark: SparkSession, data_dir: str, before: datetime = PAGE_FROM
) -> DataFrame:
    """Paginate backwards through each listener's feed and report the oldest play per page."""
    return polling.get_page_cursors(Dataset(spark, data_dir).table("play_feed"), before)


def cap_poll_by_bytes(
    spark: SparkSession, data_dir: str, max_bytes: int = 32_768
) -> DataFrame:
    """Limit each listener's poll to `max_bytes`, keeping the page that crosses the limit."""
    return polling.get_capped_pages(
        Dataset(spark, data_dir).table("play_feed"), max_bytes
    )


def extract_since_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract feed plays newer than each listener's saved cursor."""
    dataset = Dataset(spark, data_dir)
    return polling.extract_since(
        dataset.table("play_feed"), dataset.table("poll_cursors")
    )


def archive_play_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive from the full feed, one batch per page, and read the batches back."""
    warehouse = new_warehouse(spark)
    jobs.backfill_archive(warehouse, Dataset(spark, data_dir).whole_feed())
    key_parts = F.split("object_key", "/")
    items = F.col("items")
    n_credits = F.aggregate(
        items["track"]["artists"],
        F.lit(0).cast("bigint"),
        lambda acc, artists: acc + F.zeroifnull(F.array_size(artists)),
    )
    return (
        warehouse.play_archive.read()
        .withColumn("items", decode_json(F.col("body"), schemas.PLAY_BATCH)["items"])
        .select(
            "listener_id",
            F.element_at(key_parts, -2).cast("bigint").alias("page"),
            F.element_at(key_parts, -1).alias("batch_name"),
            F.size(items).cast("bigint").alias("n_items"),
            n_credits.alias("n_credits"),
            "body",
        )
    )


def archive_whole_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each poll response item's full payload and read back fields not in any table."""
    warehouse = new_warehouse(spark)
    archiving.archive_response_folder(
        warehouse, Dataset(spark, data_dir).location("play_batches")
    )
    fields = decode_json(
        F.col("item"), "struct<played_at string, context struct<type string>>"
    )
    return (
        archiving.read_archived_items(warehouse)
        .withColumn("fields", fields)
        .selectExpr(
            "listener_id",
            "item_no",
            "fields.played_at AS raw_played_at",
            "fields.context.type AS context_type",
            "item",
        )
    )


def _build_synced_warehouse(
    spark: SparkSession, data_dir: str, restart: bool
) -> Warehouse:
    dataset = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    run_concurrently(
        spark,
        lambda: warehouse.play_archive.append(dataset.objects("play_batches")),
        lambda: jobs.enrol_listeners(warehouse, dataset.table("poll_cursors")),
    )
    jobs.sync_recent_plays(warehouse, dataset.whole_feed(), restart)
    return warehouse

"""Jobs that preserve data the loaders omit: unmapped JSON fields and plays in truncated files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.documents import decode_json
from spinledger.functions.names import JSON_SUFFIX, is_play_batch
from spinledger.operators import records
from spinledger.operators.elements import as_body, with_elements
from spinledger.operators.joins import prepare_join_side
from spinledger.operators.ordering import (
    add_preceding_aggregates,
    assign_balanced_slices,
)
from spinledger.operators.polling import PAGE_SIZE
from spinledger.plans.loading import Loader, export_loader, play_loader
from spinledger.plans.warehouse import Warehouse
from spinledger.session import stage
from spinledger.sources.archive import exclude_known_objects
from spinledger.sources.objects import read_objects, repartition_small_scan

_ITEMS = "items"

# The first batch of a response keeps the original object key. Later batches append this marker,
# the offset of their first item and the JSON suffix.
_CONTINUATION_MARKER = "#items-from-"


def archive_response_folder(warehouse: Warehouse, folder: str) -> int:
    """Run `archive_responses` on the objects in `folder`."""
    return archive_responses(warehouse, read_objects(warehouse.spark, folder))


def archive_responses(
    warehouse: Warehouse, responses: DataFrame, max_items: int = PAGE_SIZE
) -> int:
    """Archive all items of the raw poll responses unmodified, in batches of up to `max_items`.

    Unreadable responses are quarantined and also archived, so that a reload still reports them.
    Previously archived responses are skipped. Returns the number of objects added.
    """
    archive = warehouse.play_archive
    quarantine = play_loader(warehouse).unreadable
    flagged = stage(_flag_readable_batches(warehouse.owned(archive.missing(responses))))
    unreadable = flagged.filter("NOT is_readable")
    reason = {"reason": F.lit(records.UNREADABLE)}
    quarantine.append(
        exclude_known_objects(unreadable, quarantine.read()).withColumns(reason)
    )

    offset = F.col("first")
    n_items = F.size("elements")
    offsets = F.sequence(F.lit(0), F.greatest(n_items - 1, F.lit(0)), F.lit(max_items))
    key_suffix = F.when(
        offset > 0, F.format_string(f"{_CONTINUATION_MARKER}%d{JSON_SUFFIX}", offset)
    )
    batches = (
        with_elements(flagged.filter("is_readable"), _ITEMS)
        .withColumn("first", F.explode(offsets))
        .withColumn("object_key", F.concat_ws("", "object_key", key_suffix))
        .withColumn("body", as_body(F.slice("elements", offset + 1, max_items), _ITEMS))
    )
    return archive.append(
        stage(archive.conform(batches)).union(archive.conform(unreadable))
    )


def read_archived_items(warehouse: Warehouse) -> DataFrame:
    """Return each archived `item` as JSON text, with `item_no` in arrival order per listener."""
    readable = _flag_readable_batches(warehouse.play_archive.read()).filter(
        "is_readable"
    )
    batches = stage(with_elements(readable, _ITEMS))
    suffix_pattern = rf"{_CONTINUATION_MARKER}(\d+)\{JSON_SUFFIX}\z"
    batch_sizes = batches.select(
        "object_key",
        F.struct("listener_id").alias("listener"),
        "landed_at",
        F.regexp_replace("object_key", suffix_pattern, "").alias("response"),
        F.regexp_extract("object_key", suffix_pattern, 1)
        .try_cast("bigint")
        .alias("first"),
        F.size("elements").alias("n_items"),
    )
    order_cols = ["landed_at", "response", "first"]
    offsets = add_preceding_aggregates(
        assign_balanced_slices(batch_sizes, ["listener", *order_cols]),
        ["listener"],
        order_cols,
        sums={"n_before": F.col("n_items")},
    )
    return (
        batches.join(
            prepare_join_side(offsets.select("object_key", "n_before")), "object_key"
        )
        .select(
            "listener_id",
            "n_before",
            F.posexplode("elements").alias("position", "item"),
        )
        .selectExpr("listener_id", "n_before + position AS item_no", "item")
    )


def salvage_truncated_files(
    warehouse: Warehouse, batches: DataFrame, exports: DataFrame
) -> int:
    """Overwrite `salvaged_plays` with the complete, valid records of truncated objects.

    The source objects are not modified. Partial records are skipped, never repaired.
    """
    batch_plays = _parse_truncated_objects(
        play_loader(warehouse), batches, _ITEMS, "play_batches"
    )
    export_plays = _parse_truncated_objects(
        export_loader(warehouse), exports, None, "export_files"
    )
    plays = batch_plays.unionByName(export_plays, allowMissingColumns=True)
    return warehouse.salvaged_plays.replace(plays)


def _parse_truncated_objects(
    loader: Loader, objects: DataFrame, array_key: str | None, source_table: str
) -> DataFrame:
    """Close each JSON array after its last complete element and reparse it with the loader."""
    unreadable = records.unreadable_objects(loader.parse(loader.owned(objects)))
    repaired = with_elements(unreadable, array_key, cut_short=True).withColumn(
        "body", as_body(F.col("elements"), array_key)
    )
    column_renames = {"object_key": "file_key", "position": "record_index"}
    plays = records.filter_valid_records(loader.parse(stage(repaired.drop("elements"))))
    return plays.withColumnsRenamed(column_renames).withColumn(
        "source_table", F.lit(source_table)
    )


def _flag_readable_batches(objects: DataFrame) -> DataFrame:
    """Filter to poll batches and add `is_readable`, true if the body has a parsable item array."""
    items = decode_json(F.col("body"), f"struct<{_ITEMS} array<string>>")[_ITEMS]
    batches = repartition_small_scan(objects.filter(is_play_batch(F.col("object_key"))))
    return batches.withColumn("is_readable", items.isNotNull())

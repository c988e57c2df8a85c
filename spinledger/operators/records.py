"""Record parsing and per-object load reporting shared by the three JSON loaders.

A *parsed* DataFrame has one row per record, with its `position` in the source object, and one row
with a null `position` for each object that has no records. A single pass over the JSON therefore
yields the loaded rows, the rejected records, the unreadable objects and the load report.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.documents import decode_json
from spinledger.sources.objects import repartition_small_scan

OBJECT_COLUMNS = (
    "object_key",
    "listener_id",
    "landed_at",
    "n_bytes",
    "status",
    "body",
    "position",
)

# Statuses for which the entire object is quarantined.
UNREADABLE, UNOWNED = "unreadable", "unowned"


def explode_records(
    objects: DataFrame,
    key_filter: Callable[[Column], Column],
    schema: str,
    extract_records: Callable[[Column], Column],
    needs_owner: bool = False,
) -> DataFrame:
    """Decode the objects that match `key_filter` into `OBJECT_COLUMNS` and `record`.

    `extract_records` maps a decoded body to its array of records, or to null if the body has an
    unexpected structure. `status` is 'ignored', `UNREADABLE`, `UNOWNED` (`needs_owner` is set and
    the object has no listener), 'empty' or 'read'. Only quarantined objects keep their `body`.
    """
    is_accepted = key_filter(F.col("object_key"))
    records = F.col("records")
    is_unowned = F.col("listener_id").isNull() if needs_owner else F.lit(False)
    status = (
        F.when(~is_accepted, "ignored")
        .when(records.isNull(), UNREADABLE)
        .when(is_unowned, UNOWNED)
        .when(F.size(records) == 0, "empty")
        .otherwise("read")
    )
    return (
        repartition_small_scan(objects)
        .withColumn("decoded", F.when(is_accepted, decode_json(F.col("body"), schema)))
        .withColumn("records", extract_records(F.col("decoded")))
        .withColumns(
            {
                "n_bytes": F.octet_length("body").cast("bigint"),
                "status": status,
                "body": F.when(
                    is_accepted & (records.isNull() | is_unowned), F.col("body")
                ),
                "records": F.when(~is_unowned, records),
            }
        )
        .select(
            *OBJECT_COLUMNS[:-1],
            F.posexplode_outer(records).alias("position", "record")
        )
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the records with no rejection `reason`."""
    return parsed.filter(_is_valid_record())


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the records that failed validation."""
    return parsed.filter(F.col("position").isNotNull() & F.col("reason").isNotNull())


def unreadable_objects(parsed: DataFrame) -> DataFrame:
    """Return the quarantined (unreadable or unowned) objects with their `body` and `reason`."""
    quarantined = parsed.filter(F.col("status").isin(UNREADABLE, UNOWNED))
    return quarantined.selectExpr(
        "object_key", "listener_id", "landed_at", "body", "status AS reason"
    )


def load_report(parsed: DataFrame) -> DataFrame:
    """Return each object's size, status, and total and valid record counts."""
    return parsed.groupBy(
        F.col("object_key").alias("file_key"), "n_bytes", "status"
    ).agg(
        F.count("position").alias("n_records"),
        F.count_if(_is_valid_record()).alias("n_loaded"),
    )


def _is_valid_record() -> Column:
    return F.col("position").isNotNull() & F.col("reason").isNull()

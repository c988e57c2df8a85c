"""Parse account exports into plays. Exports are JSON arrays of flat records in two formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger import schemas
from spinledger.functions.documents import get_first_present, parse_json_boolean
from spinledger.functions.names import id_from_uri, is_export_file
from spinledger.functions.times import parse_export_time
from spinledger.operators.records import (
    OBJECT_COLUMNS,
    explode_records,
    rejected,
    filter_valid_records,
)
from spinledger.session import checkpoint, write_with_metrics

PLAY_COLUMNS = (
    "listener_id",
    "played_at",
    "track_name",
    "artist_name",
    "album_name",
    "track_id",
    "skipped",
)


def parse_exports(objects: DataFrame, uri_key: str = schemas.URI_KEY) -> DataFrame:
    """Normalize records to one schema, with a rejection reason for missing or invalid timestamps.

    Missing keys and null values are handled differently: only a missing key falls back to the
    other format's key, and then to an empty string.
    """
    keys_by_column = schemas.EXPORT_KEYS | {
        "track_id": (schemas.EXPORT_KEYS["track_id"][0], uri_key)
    }
    schema = schemas.export_file_schema(keys_by_column)
    records = explode_records(
        objects, is_export_file, schema, _null_unless_all_objects, needs_owner=True
    )
    record = F.col("record")
    text_columns = {
        column: get_first_present(record, keys)
        for column, keys in keys_by_column.items()
    }
    reason = F.when(record["ts"].isNull(), "missing_ts").when(
        F.col("played_at").isNull(), "bad_ts"
    )
    return records.withColumns(
        {"played_at": parse_export_time(record["ts"]), **text_columns}
    ).select(
        *OBJECT_COLUMNS,
        reason.alias("reason"),
        record["ts"].alias("raw_ts"),
        "played_at",
        "track_name",
        "artist_name",
        "album_name",
        id_from_uri(F.col("track_id")).alias("track_id"),
        parse_json_boolean(record["skipped"]).alias("skipped"),
    )


def historical_plays(parsed: DataFrame) -> DataFrame:
    """Return records with a valid timestamp, including duplicates, with their lineage columns."""
    return filter_valid_records(parsed).select(
        *_lineage_columns(), *PLAY_COLUMNS, F.col("landed_at").alias("loaded_at")
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return records with a missing or invalid timestamp, with their lineage and track name."""
    return rejected(parsed).select(
        *_lineage_columns(), "listener_id", "reason", "raw_ts", "track_name"
    )


def profile_record_keys(objects: DataFrame) -> DataFrame:
    """Count the export records in which each JSON key is present, null, empty or absent.

    A new or missing key in this profile is the first sign of schema drift in the exports.
    """
    records = explode_records(
        objects, is_export_file, "array<map<string,string>>", _null_unless_all_objects
    )
    # Append a null sentinel key to every record, so its group holds the total record count.
    keys = F.array_append(
        F.array_distinct(F.map_keys("record")), F.lit(None).cast("string")
    )
    value = F.col("record")[F.col("field_name")]
    profile = (
        records.withColumn("field_name", F.explode(keys))
        .groupBy("field_name")
        .agg(
            F.count_distinct("object_key").alias("n_files"),
            F.count("*").alias("n_present"),
            F.count_if(value.isNull()).alias("n_null"),
            F.count_if(value == "").alias("n_empty"),
        )
    )
    profile, metrics = write_with_metrics(
        checkpoint, profile, n_records=F.zeroifnull(F.max("n_present"))
    )
    field_stats = profile.filter(F.col("field_name").isNotNull())
    return field_stats.withColumn("n_absent", metrics["n_records"] - F.col("n_present"))


def _null_unless_all_objects(records: Column) -> Column:
    return F.when(F.forall(records, F.isnotnull), records)


def _lineage_columns() -> list[Column]:
    return [
        F.col("object_key").alias("file_path"),
        F.col("position").alias("record_index"),
    ]

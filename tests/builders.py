"""Test data builders. All names, ids and documents here are synthetic."""

import json
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinledger import schemas


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def iso(timestamp: datetime, timespec: str = "milliseconds") -> str:
    """Format a timestamp in the feed's ISO 8601 format."""
    return timestamp.replace(tzinfo=None).isoformat(timespec=timespec) + "Z"


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples in schema order. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from rows in any format that `arrow_table` accepts."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def track(track_id: str | None = "T1", name: str | None = "Low Tide", **fields) -> dict:
    """Build a track payload as it appears in a play or a document."""
    return {
        "id": track_id,
        "name": name,
        "duration_ms": 201_000,
        "artists": [{"id": "A1", "name": "Harbour"}, {"id": "A2", "name": "Guest"}],
        "album": {"id": "L1", "name": "Coastline"},
    } | fields


def batch(*timestamps: str) -> str:
    """Build the JSON body of a poll batch with one play per timestamp."""
    return json.dumps(
        {"items": [{"played_at": ts, "track": track()} for ts in timestamps]}
    )


def objects(spark: SparkSession, bodies: dict[str, object]) -> DataFrame:
    """Build a DataFrame of raw objects for listener 1. Non-string bodies are serialized as JSON."""
    metadata = {"listener_id": 1, "landed_at": utc("2024-06-01")}
    rows = [
        {"object_key": key, "body": _serialize_body(body)} | metadata
        for key, body in bodies.items()
    ]
    return make_df(spark, schemas.RAW_OBJECTS, rows)


def write_files(folder: Path, bodies: dict[str, object]) -> str:
    """Write one file per body under `folder`."""
    folder.mkdir(parents=True, exist_ok=True)
    for key, body in bodies.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(_serialize_body(body).encode())
    return str(folder)


def _serialize_body(body: object) -> str:
    return body if isinstance(body, str) else json.dumps(body)

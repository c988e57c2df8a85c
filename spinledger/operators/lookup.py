"""Look up track documents in a catalog table or through a caller-supplied function.

A `Lookup` takes one row per requested track (`track_id`, `play_count`) and returns
`schemas.LOOKUP_OUTCOMES`. The outcome is 'ok' with the document as JSON in `body`, 'not_found',
'empty', or 'failed' with the error message in `failure`. `fetched_at` is the response timestamp.
"""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger import schemas
from spinledger.functions.documents import encode_json
from spinledger.functions.names import document_name
from spinledger.session import checkpoint, ship_package

Lookup = Callable[[DataFrame], DataFrame]
Fetch = Callable[..., dict[str, Any] | None]

OUTCOME_OK = "ok"

# Default delay after each successful fetch, which rate-limits a job to ten documents per second.
PAUSE_SECONDS = 0.1

# Maximum lookups lost if a job is interrupted. A batch takes about 15 minutes at the default pause.
LOOKUP_BATCH_SIZE = 10_000

_THROTTLED_WORKERS = 4
_RESPONSE_FIELDS = {
    "outcome": pa.string(),
    "failure": pa.string(),
    "body": pa.string(),
    "fetched_at": pa.timestamp("us", "UTC"),
}


class TrackNotFound(Exception):
    """Raised by a fetch function when the service has no track with the given ID."""


@dataclass(frozen=True)
class CatalogLookup:
    """Looks up tracks by joining to a `schemas.TRACK_CATALOG` table, so batches can be large."""

    catalog: DataFrame
    wave_size: int = 50_000_000

    def __call__(self, requests: DataFrame) -> DataFrame:
        entry = F.col("entry")
        outcome = (
            F.when(entry.isNull(), "not_found")
            .when(entry["failure"].isNotNull(), "failed")
            .when(entry["document"].isNull(), "empty")
            .otherwise(OUTCOME_OK)
        )
        return requests.join(
            _select_catalog_entries(self.catalog), "track_id", "left"
        ).select(
            "track_id",
            "play_count",
            outcome.alias("outcome"),
            entry["failure"].alias("failure"),
            F.when(outcome == OUTCOME_OK, encode_json(entry["document"])).alias("body"),
            F.current_timestamp().alias("fetched_at"),
        )


@dataclass(frozen=True)
class ServiceLookup:
    """Calls `fetch(track_id)` once per track on the executors, most played first.

    `fetch` returns the document as a dict, or None. An exception fails only that track. The job
    is rate-limited to one success per `pause` seconds: each of its `workers` tasks sleeps for
    `pause * workers` seconds after a success. `context` is an optional table with one row per
    `track_id`, whose other columns are passed to `fetch` as keyword arguments.

    The calls run eagerly and are checkpointed, so reading the outcomes does not repeat them.
    """

    fetch: Fetch
    pause: float = PAUSE_SECONDS
    workers: int | None = None
    context: DataFrame | None = None

    def __call__(self, requests: DataFrame) -> DataFrame:
        spark = requests.sparkSession
        ship_package(spark)
        cores = spark.sparkContext.defaultParallelism
        workers = self.workers or (_THROTTLED_WORKERS if self.pause else cores)
        pending = requests.select("track_id", "play_count")
        if self.context is not None:
            pending = pending.join(self.context, "track_id", "left")
        fetch_partition = partial(
            _fetch_batches, fetch=self.fetch, pause=self.pause * workers
        )
        return checkpoint(
            pending.repartition(workers, "track_id")
            .sortWithinPartitions(F.desc("play_count"), "track_id")
            .mapInArrow(fetch_partition, schemas.LOOKUP_OUTCOMES)
        )


def build_catalog_service(
    catalog: DataFrame, pause: float = PAUSE_SECONDS
) -> ServiceLookup:
    """Wrap a catalog table in a `ServiceLookup`. Each call receives only its own catalog entry."""
    return ServiceLookup(_fetch_entry, pause, context=_select_catalog_entries(catalog))


def build_lookup_requests(plays: DataFrame) -> DataFrame:
    """Build one request per non-null track ID, even if it was played under several names."""
    plays_with_id = plays.filter(F.col("track_id").isNotNull())
    return plays_with_id.groupBy("track_id").agg(F.count("*").alias("play_count"))


def to_track_documents(outcomes: DataFrame) -> DataFrame:
    """Convert successful lookups to raw objects for the track archive."""
    return outcomes.filter(F.col("outcome") == OUTCOME_OK).select(
        document_name(F.col("track_id"), F.col("fetched_at")).alias("object_key"),
        F.col("track_id").alias("requested_id"),
        F.col("fetched_at").alias("landed_at"),
        "body",
    )


def _select_catalog_entries(catalog: DataFrame) -> DataFrame:
    return catalog.select("track_id", F.struct("failure", "document").alias("entry"))


def _fetch_entry(track_id: str, entry: dict[str, Any] | None) -> dict[str, Any] | None:
    if entry is None:
        raise TrackNotFound(track_id)
    if entry["failure"] is not None:
        raise RuntimeError(entry["failure"])
    return entry["document"]


def _fetch_batches(
    batches: Iterator[pa.RecordBatch], fetch: Fetch, pause: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        responses = []
        for request in batch.drop_columns("play_count").to_pylist():
            response = _fetch_track(fetch, request.pop("track_id"), request)
            responses.append(response | {"fetched_at": datetime.now(timezone.utc)})
            if pause and response["outcome"] == OUTCOME_OK:
                time.sleep(pause)
        outcomes = batch.select(["track_id", "play_count"])
        for name, arrow_type in _RESPONSE_FIELDS.items():
            values = pa.array(
                [response.get(name) for response in responses], arrow_type
            )
            outcomes = outcomes.append_column(name, values)
        yield outcomes


def _fetch_track(
    fetch: Fetch, track_id: str, context: dict[str, Any]
) -> dict[str, str]:
    try:
        document = fetch(track_id, **context)
        return (
            {"outcome": OUTCOME_OK, "body": json.dumps(document)}
            if document
            else {"outcome": "empty"}
        )
    except TrackNotFound:
        return {"outcome": "not_found"}
    except Exception as error:
        return {"outcome": "failed", "failure": str(error)}

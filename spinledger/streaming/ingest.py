"""Streaming versions of the warehouse's load, merge and enrichment jobs."""

from pyspark.sql import DataFrame

from spinledger import schemas
from spinledger.operators import batches, history
from spinledger.operators.lookup import Lookup, build_lookup_requests
from spinledger.plans.enrichment import enrich_micro_batch
from spinledger.plans.loading import Loader, export_loader, play_loader, track_loader
from spinledger.plans.merging import upsert_history
from spinledger.plans.warehouse import Warehouse
from spinledger.session import cached, run_concurrently
from spinledger.sources.objects import is_table, stream_objects, stream_table
from spinledger.sources.table import BatchId
from spinledger.streaming.runner import TableStream


def polled_plays(
    warehouse: Warehouse, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream flattened plays from a Parquet table or a landing directory of poll batches.

    Batches that `ingest_plays` would quarantine produce no plays. Directory ownership is resolved
    from the warehouse when the stream is created.
    """
    if is_table(location):
        return stream_table(
            warehouse.spark, location, schemas.RECENT_PLAYS, files_per_batch
        )
    objects = warehouse.owned(
        stream_objects(warehouse.spark, location, files_per_batch)
    )
    return batches.recent_plays(batches.parse_batches(objects))


def ingest_plays(warehouse: Warehouse, objects: DataFrame) -> TableStream:
    """Archive each incoming poll batch and append it to the recent plays table exactly once."""
    return _ingest(play_loader(warehouse), objects)


def ingest_exports(warehouse: Warehouse, objects: DataFrame) -> TableStream:
    """Archive each uploaded export and append it to the historical plays table exactly once."""
    return _ingest(export_loader(warehouse), objects)


def ingest_tracks(warehouse: Warehouse, objects: DataFrame) -> TableStream:
    """Keep each track's earliest snapshot in the dimension, even if it arrives out of order."""
    return _ingest(track_loader(warehouse), objects)


def merge_polled_plays(warehouse: Warehouse, plays: DataFrame) -> TableStream:
    """Upsert polled plays into the history table, handling late and duplicate rows.

    They are also appended to `streamed_plays`, so that a rebuild of the history includes them.
    """

    def upsert_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with cached(history.build_polled_candidates(batch_df)) as candidates:
            streamed_table = warehouse.streamed_plays.suited_to(candidates)
            run_concurrently(
                batch_df.sparkSession,
                lambda: streamed_table.append(batch_df, batch),
                lambda: upsert_history(warehouse.all_plays, candidates),
            )

    return TableStream(
        "merge", plays, upsert_batch, warehouse.all_plays, owns_rows=False
    )


def enrich_new_tracks(
    warehouse: Warehouse, plays: DataFrame, lookup: Lookup
) -> TableStream:
    """Look up and archive each track on its first play, in chunks that persist across restarts.

    A failed lookup is retried on the track's next play.
    """

    def enrich_batch(batch_df: DataFrame, _: BatchId) -> None:
        enrich_micro_batch(warehouse, build_lookup_requests(batch_df), lookup)

    return TableStream(
        "enrich", plays, enrich_batch, warehouse.track_archive, owns_rows=False
    )


def _ingest(loader: Loader, objects: DataFrame) -> TableStream:
    tables = loader.table, loader.side_tables()
    return TableStream(
        "ingest", objects, loader.append_batch, *tables, refill=loader.reload
    )

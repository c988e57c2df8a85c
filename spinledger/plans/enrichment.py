"""Jobs that populate the track archive with a document for every played track.

Lookups run in batches ("waves"). Each batch's outcomes are first staged in a single write, and the
archive, failure table and log are then updated from that copy. A run starts by finishing any
interrupted updates, so an interruption repeats at most one batch and loses no stored documents.
"""

import logging
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.names import is_track_document
from spinledger.functions.times import timestamp_literal
from spinledger.operators import tracks
from spinledger.operators.joins import sparse_join
from spinledger.operators.lookup import (
    OUTCOME_OK,
    LOOKUP_BATCH_SIZE,
    Lookup,
    to_track_documents,
)
from spinledger.operators.ordering import add_global_row_number
from spinledger.plans.warehouse import Warehouse
from spinledger.session import checkpoint, write_with_count, run_concurrently, stage
from spinledger.sources.objects import read_objects
from spinledger.sources.table import BatchId

log = logging.getLogger(__name__)

# Writer ids for batches that append to the archive and batches that overwrite it.
_ADDING, _REPLACING = "wave", "restart"


@dataclass(frozen=True)
class EnrichmentSummary:
    """Counts of previously fetched, pending, newly archived and failed track ids."""

    n_fetched_before: int
    n_pending: int
    n_archived: int
    n_failed: int


def enrich_tracks(
    warehouse: Warehouse,
    requests: DataFrame,
    lookup: Lookup,
    restart: bool = False,
    fetched_at: datetime | None = None,
    wave_size: int | None = None,
    max_waves: int | None = None,
) -> EnrichmentSummary:
    """Look up each unarchived track from `build_lookup_requests` once and archive its document.

    Tracks are processed by descending play count, in batches of `wave_size` (default: the
    lookup's own batch size). Tracks left after `max_waves` batches are deferred to the next run.
    Each document is archived under its lookup time unless `fetched_at` overrides it. With
    `restart`, every played track is looked up and the first batch overwrites the entire archive.
    """
    _apply_last_lookup_batch(warehouse)
    archived_keys = warehouse.track_archive.names()
    fetched_ids, n_fetched = write_with_count(
        tracks.get_fetched_ids(archived_keys).select("track_id")
    )
    pending, n_pending = write_with_count(
        requests if restart else tracks.get_pending_requests(requests, fetched_ids)
    )
    log.info(
        "%d track ids are archived already and %d are pending", n_fetched, n_pending
    )
    if not n_pending and not restart:
        return EnrichmentSummary(n_fetched, 0, 0, 0)
    batches = islice(
        _iter_lookup_batches(
            pending, n_pending, wave_size or _get_lookup_batch_size(lookup)
        ),
        max_waves,
    )
    counts = _run_lookup_batches(warehouse, batches, lookup, restart, fetched_at)
    return EnrichmentSummary(n_fetched, n_pending, *counts)


def enrich_micro_batch(
    warehouse: Warehouse, requests: DataFrame, lookup: Lookup
) -> None:
    """Enrich a micro-batch like `enrich_tracks`, without counting or shuffling the archive keys."""
    _apply_last_lookup_batch(warehouse)
    requests = checkpoint(requests)
    fetched_ids = tracks.get_fetched_ids(warehouse.track_archive.names())
    matched_ids = sparse_join(
        fetched_ids, requests.select("track_id"), ["track_id"], "left_semi"
    )
    pending, n_pending = write_with_count(
        tracks.get_pending_requests(requests, matched_ids)
    )
    if n_pending:
        _run_lookup_batches(
            warehouse,
            _iter_lookup_batches(pending, n_pending, _get_lookup_batch_size(lookup)),
            lookup,
        )


def compact_track_archive(warehouse: Warehouse, folder: str) -> int:
    """Compact the track documents in `folder` into the archive, skipping any already archived."""
    documents = read_objects(warehouse.spark, folder).filter(
        is_track_document(F.col("object_key"))
    )
    return warehouse.track_archive.add_missing(documents)


def _run_lookup_batches(
    warehouse: Warehouse,
    batches: Iterator[DataFrame],
    lookup: Lookup,
    restart: bool = False,
    fetched_at: datetime | None = None,
) -> tuple[int, int]:
    """Run and persist lookup batches sequentially; return the archived and failed track counts."""
    metadata_cols = {"run_no": F.lit(_get_last_run_no(warehouse) + 1)}
    if fetched_at:
        metadata_cols["fetched_at"] = timestamp_literal(fetched_at)
    n_requested = n_archived = 0
    for batch_no, requests in enumerate(batches, 1):
        writer = _REPLACING if restart and batch_no == 1 else _ADDING
        batch_id = BatchId(writer, warehouse.last_wave.version().number)
        outcomes = lookup(requests).withColumns(
            metadata_cols | {"wave": F.lit(batch_no)}
        )
        n_requested += warehouse.last_wave.replace(outcomes, batch_id)
        n_archived += _apply_last_lookup_batch(warehouse)
    if n_failed := n_requested - n_archived:
        log.warning(
            "%d lookups failed; see %s", n_failed, warehouse.failed_lookups.root
        )
    return n_archived, n_failed


def _apply_last_lookup_batch(warehouse: Warehouse) -> int:
    """Idempotently apply the staged lookup batch and return the number of documents archived."""
    batch_ids = [
        BatchId(*entry) for entry in warehouse.last_wave.version().applied.items()
    ]
    batch_id = max(batch_ids, key=lambda entry: entry.number, default=None)
    if batch_id is None or warehouse.lookup_log.version().includes(batch_id):
        return 0

    archive = warehouse.track_archive
    failure_table = warehouse.failed_lookups
    outcomes = warehouse.last_wave.read()
    failures = failure_table.conform(outcomes.filter(F.col("outcome") != OUTCOME_OK))
    if batch_id.writer == _ADDING:
        failures = failures.unionByName(
            failure_table.read().join(outcomes, "track_id", "left_anti")
        )
    write_documents = archive.append if batch_id.writer == _ADDING else archive.replace
    # The log is written concurrently but commits last, which marks the batch as complete.
    with ExitStack() as commit_stack:
        n_archived, *_ = run_concurrently(
            warehouse.spark,
            lambda: write_documents(to_track_documents(outcomes), batch_id),
            lambda: failure_table.replace(failures, batch_id),
            lambda: commit_stack.enter_context(
                warehouse.lookup_log.writing(outcomes, (), batch_id)
            ),
        )
    return n_archived


def _get_last_run_no(warehouse: Warehouse) -> int:
    table = warehouse.lookup_log
    latest_folders = table.folders()[-1:]
    return (
        table.read_folders(latest_folders).agg(F.max("run_no")).first()[0]
        if latest_folders
        else 0
    )


def _get_lookup_batch_size(lookup: Lookup) -> int:
    return getattr(lookup, "wave_size", LOOKUP_BATCH_SIZE)


def _iter_lookup_batches(
    requests: DataFrame, n_requests: int, batch_size: int
) -> Iterator[DataFrame]:
    if n_requests <= batch_size:
        yield requests
        return
    # Stage the requests in priority order so that each batch reads only its own range.
    ranked = stage(
        add_global_row_number(requests, [F.desc("play_count"), "track_id"], "priority")
    )
    for offset in range(0, n_requests, batch_size):
        yield ranked.filter(
            F.col("priority").between(offset + 1, offset + batch_size)
        ).drop("priority")

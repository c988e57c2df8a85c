"""End-to-end pipelines from raw files to the merged history and the track dimension."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row

from spinledger.operators.lookup import Lookup, build_lookup_requests
from spinledger.plans import loading, merging, polling
from spinledger.plans.enrichment import EnrichmentSummary, enrich_tracks
from spinledger.plans.warehouse import Warehouse
from spinledger.session import run_concurrently


@dataclass(frozen=True)
class RefreshSummary:
    """Results of each pipeline stage."""

    recent: loading.LoadSummary
    historical: loading.LoadSummary
    history_checks: list[Row]
    enrichment: EnrichmentSummary
    tracks: loading.LoadSummary


def refresh_warehouse(
    warehouse: Warehouse,
    batch_folder: str | None,
    export_folder: str | None,
    lookup: Lookup,
    fetched_at: datetime | None = None,
) -> RefreshSummary:
    """Reload both play tables, merge them, enrich the new tracks and rebuild the dimension.

    Each stage either overwrites a table or inserts only missing data, so the job is safe to rerun
    after an interruption.
    """
    recent_summary, historical_summary = run_concurrently(
        warehouse.spark,
        lambda: loading.reload_recent_plays(warehouse, batch_folder),
        lambda: loading.reload_historical_plays(warehouse, export_folder),
    )
    check_results = merging.merge_stored_plays(warehouse)
    requests = build_lookup_requests(warehouse.all_plays.read())
    enrichment_summary = enrich_tracks(
        warehouse, requests, lookup, fetched_at=fetched_at
    )
    return RefreshSummary(
        recent_summary,
        historical_summary,
        check_results,
        enrichment_summary,
        loading.reload_tracks(warehouse),
    )


def update_warehouse(
    warehouse: Warehouse,
    feed: DataFrame | None,
    batch_folder: str | None,
    export_folder: str | None,
    lookup: Lookup,
    fetched_at: datetime | None = None,
) -> RefreshSummary:
    """Run the scheduled update: ingest files, poll, upsert the history, enrich and load tracks.

    Each stage is incremental and derives its pending work from stored state, so an interrupted
    job can be rerun without losing plays or loading a file or track twice.
    """
    play_loader = loading.play_loader(warehouse)
    export_loader = loading.export_loader(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: play_loader.take_in(batch_folder),
        lambda: export_loader.take_in(export_folder),
    )
    if feed is not None:
        polling.save_cursors(warehouse, polling.archive_poll(warehouse, feed))
    recent_summary, historical_summary = run_concurrently(
        warehouse.spark, play_loader.catch_up, export_loader.catch_up
    )

    merging.merge_new_plays(warehouse)
    requests = build_lookup_requests(warehouse.all_plays.read())
    check_results, enrichment_summary = run_concurrently(
        warehouse.spark,
        lambda: merging.check_history(warehouse),
        lambda: enrich_tracks(warehouse, requests, lookup, fetched_at=fetched_at),
    )
    track_summary = loading.track_loader(warehouse).catch_up()
    return RefreshSummary(
        recent_summary,
        historical_summary,
        check_results,
        enrichment_summary,
        track_summary,
    )

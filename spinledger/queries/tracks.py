"""Queries for track play counts, track lookups and the track dimension."""

import math
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger import schemas
from spinledger.functions.documents import decode_json
from spinledger.functions.names import fetch_time_from_object_name, id_from_object_name
from spinledger.functions.times import timestamp_literal
from spinledger.operators import tracks
from spinledger.operators.history import HISTORICAL, compare_histories
from spinledger.operators.joins import skew_join
from spinledger.operators.lookup import (
    OUTCOME_OK,
    CatalogLookup,
    build_catalog_service,
    build_lookup_requests,
)
from spinledger.plans import enrichment, loading, merging, polling, refresh
from spinledger.plans.reading import read_tracks
from spinledger.plans.warehouse import Warehouse
from spinledger.queries.inputs import (
    load_history,
    new_warehouse,
    play_tables,
    load_track_dimension,
)
from spinledger.session import checkpoint, run_concurrently
from spinledger.sources.dataset import Dataset

FETCHED_AT = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
SECOND_RUN_FROM = datetime(2024, 7, 1, tzinfo=timezone.utc)


def track_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per track ID and name, ranked by descending play count."""
    return tracks.prioritize(_play_counts(spark, data_dir))


def fetched_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived track IDs using only object names."""
    return tracks.get_fetched_ids(
        Dataset(spark, data_dir).object_names("track_documents")
    )


def pending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup queue of played tracks that are not yet archived, most played first."""
    return tracks.build_lookup_queue(
        _play_counts(spark, data_dir), fetched_track_ids(spark, data_dir)
    )


def lookup_tracks_throttled(
    spark: SparkSession, data_dir: str, pause: float = 0.0
) -> DataFrame:
    """Call the lookup service once per pending track and store every outcome."""
    requests = build_lookup_requests(load_history(spark, data_dir, "track_id"))
    service = build_catalog_service(
        Dataset(spark, data_dir).table("track_catalog"), pause
    )
    outcomes = new_warehouse(spark).table("lookup_outcomes", schemas.LOOKUP_OUTCOMES)
    outcomes.replace(
        service(
            tracks.get_pending_requests(requests, fetched_track_ids(spark, data_dir))
        )
    )
    return _select_document_fields(
        outcomes.read(), "track_id", "outcome", "failure"
    ).drop("popularity")


def enrich_tracks(
    spark: SparkSession, data_dir: str, at: datetime = FETCHED_AT
) -> DataFrame:
    """Fetch and archive missing documents for played tracks, and return the new documents."""
    warehouse, requests = _build_enriched_warehouse(spark, data_dir, at, restart=False)
    new_documents = read_fetched_documents(warehouse)
    return new_documents.join(requests, "track_id").select(
        "track_id", "play_count", *new_documents.columns[1:]
    )


def enrich_tracks_restart(
    spark: SparkSession, data_dir: str, at: datetime = FETCHED_AT
) -> DataFrame:
    """Overwrite the archive with a newly fetched document per played track and return them all."""
    warehouse, _ = _build_enriched_warehouse(spark, data_dir, at, restart=True)
    requested_id = F.col("requested_id").alias("track_id")
    return _select_document_fields(
        warehouse.track_archive.read(), requested_id, "object_key"
    )


def compact_track_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the per-track objects into a few large files and read every object back."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    enrichment.compact_track_archive(warehouse, dataset.location("track_documents"))
    object_key = F.col("object_key")
    return warehouse.track_archive.read().select(
        object_key,
        id_from_object_name(object_key).alias("track_id"),
        fetch_time_from_object_name(object_key).alias("fetched_at"),
        F.octet_length("body").cast("bigint").alias("n_bytes"),
        "body",
    )


def build_all_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the track dimension from the first archived document of each track."""
    warehouse = new_warehouse(spark)
    loading.reload_tracks(
        warehouse, Dataset(spark, data_dir).location("track_documents")
    )
    return warehouse.all_tracks.read().select(*tracks.TRACK_COLUMNS, "last_updated")


def insert_new_tracks(
    spark: SparkSession, data_dir: str, second_run_from: datetime = SECOND_RUN_FROM
) -> DataFrame:
    """Load the track dimension in two insert-only runs, split by arrival time."""
    warehouse = new_warehouse(spark)
    documents = Dataset(spark, data_dir).objects("track_documents")
    in_first_run = F.col("landed_at") < timestamp_literal(second_run_from)
    loading.insert_new_tracks(warehouse, documents.filter(in_first_run), run=1)
    loading.insert_new_tracks(warehouse, documents.filter(~in_first_run), run=2)
    return warehouse.all_tracks.read().select(
        "object_key", "load_run", *tracks.TRACK_COLUMNS
    )


def tracks_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension keyed by ID and look up tracks from the latest day of polled plays."""
    warehouse = new_warehouse(spark)
    polled = Dataset(spark, data_dir).table("polled_plays")
    max_epoch_s = F.unix_seconds(F.max("played_at"))
    latest_day_start = polled.agg(
        F.timestamp_seconds(max_epoch_s - F.pmod(max_epoch_s, 86400))
    ).scalar()
    warehouse.all_tracks.replace(
        tracks.add_load_metadata(load_track_dimension(spark, data_dir))
    )
    return read_tracks(
        warehouse, polled.filter(F.col("played_at") >= latest_day_start)
    ).select(
        "track_id",
        "name",
        "artist_name",
        "album_name",
        "duration_ms",
        "popularity",
        "track_url",
    )


def refresh_warehouse(
    spark: SparkSession, data_dir: str, at: datetime = FETCHED_AT
) -> DataFrame:
    """Run a full refresh from the raw files and return play counts with track details."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    warehouse.track_archive.append(dataset.objects("track_documents"))
    refresh.refresh_warehouse(
        warehouse,
        dataset.location("play_batches"),
        dataset.location("export_files"),
        CatalogLookup(dataset.table("track_catalog")),
        fetched_at=at,
    )
    n_historical = F.count_if(F.col("source") == HISTORICAL).alias("n_historical")
    track_details = tracks.drop_null_track_ids(warehouse.all_tracks.read()).selectExpr(
        "track_id", "true AS in_dimension", "artist_id", "duration_ms", "popularity"
    )
    play_counts = tracks.play_counts(warehouse.all_plays.read(), n_historical)
    return skew_join(play_counts, track_details, ["track_id"], ["track_name"]).fillna(
        False, ["in_dimension"]
    )


def resume_track_backfill(
    spark: SparkSession, data_dir: str, n_waves: int = 4
) -> DataFrame:
    """Backfill pending tracks in batches, stop halfway, resume, and return the lookup log."""
    dataset = Dataset(spark, data_dir)
    warehouse, requests = _prepare_archive_and_requests(spark, data_dir)
    fetched_ids = tracks.get_fetched_ids(warehouse.track_archive.names())
    wave_size = math.ceil(
        tracks.get_pending_requests(requests, fetched_ids).count() / n_waves
    )
    service = build_catalog_service(dataset.table("track_catalog"), pause=0.0)
    for max_waves in (n_waves // 2, None):
        enrichment.enrich_tracks(
            warehouse, requests, service, wave_size=wave_size, max_waves=max_waves
        )
    documents = _select_document_fields(
        warehouse.track_archive.read().dropna(subset="requested_id"),
        F.col("requested_id").alias("track_id"),
        F.lit(OUTCOME_OK).alias("outcome"),
        F.timestamp_seconds(F.unix_seconds("landed_at")).alias("fetched_at"),
        "object_key",
    )
    lookup_log = warehouse.lookup_log.read().drop("fetched_at")
    return lookup_log.join(documents, ["track_id", "outcome"], "left").select(
        "run_no",
        "track_id",
        "wave",
        "outcome",
        "document_id",
        "fetched_at",
        "object_key",
    )


def update_warehouse(
    spark: SparkSession, data_dir: str, at: datetime = FETCHED_AT
) -> DataFrame:
    """Seed a warehouse from stored tables, run a scheduled update, report per-listener changes."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)

    def seed_history() -> None:
        loading.import_base_plays(warehouse, *play_tables(spark, data_dir))
        merging.merge_stored_plays(warehouse)

    def seed_tracks() -> None:
        warehouse.track_archive.append(dataset.objects("track_documents"))
        loading.reload_tracks(warehouse)

    cursors = dataset.table("poll_cursors")
    run_concurrently(
        spark,
        seed_history,
        seed_tracks,
        lambda: polling.enrol_listeners(warehouse, cursors),
    )
    previous_history = warehouse.all_plays.read()
    landing_paths = map(dataset.location, ("play_batches", "export_files"))
    lookup = CatalogLookup(dataset.table("track_catalog"))
    refresh.update_warehouse(
        warehouse, dataset.whole_feed(), *landing_paths, lookup, at
    )
    return compare_histories(
        previous_history, warehouse.all_plays.read(), warehouse.all_tracks.read()
    )


def read_fetched_documents(warehouse: Warehouse) -> DataFrame:
    """Read the documents added to the archive by lookups, keyed by requested track ID."""
    new_documents = warehouse.track_archive.read().dropna(subset="requested_id")
    return _select_document_fields(
        new_documents, F.col("requested_id").alias("track_id"), "object_key"
    )


def _play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.play_counts(load_history(spark, data_dir, "track_id", "track_name"))


def _prepare_archive_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame]:
    dataset = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    _, requests = run_concurrently(
        spark,
        lambda: warehouse.track_archive.append(dataset.objects("track_documents")),
        lambda: checkpoint(
            build_lookup_requests(load_history(spark, data_dir, "track_id"))
        ),
    )
    return warehouse, requests


def _build_enriched_warehouse(
    spark: SparkSession, data_dir: str, at: datetime, restart: bool
) -> tuple[Warehouse, DataFrame]:
    warehouse, requests = _prepare_archive_and_requests(spark, data_dir)
    lookup = CatalogLookup(Dataset(spark, data_dir).table("track_catalog"))
    enrichment.enrich_tracks(warehouse, requests, lookup, restart, fetched_at=at)
    return warehouse, requests


def _select_document_fields(df: DataFrame, *columns: Column | str) -> DataFrame:
    decoded = df.withColumn(
        "document", decode_json(F.col("body"), schemas.TRACK_DOCUMENT)
    )
    return decoded.select(
        *columns,
        F.col("document.id").alias("document_id"),
        "document.name",
        "document.popularity"
    )

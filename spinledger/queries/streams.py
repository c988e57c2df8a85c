"""Streaming queries. Each processes all available input and returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from spinledger import schemas
from spinledger.operators import batches, exports, history, tracks
from spinledger.operators.lookup import CatalogLookup
from spinledger.plans.merging import store_history
from spinledger.queries.inputs import new_warehouse
from spinledger.queries.tracks import read_fetched_documents
from spinledger.sources.dataset import Dataset
from spinledger.sources.objects import stream_objects, stream_table
from spinledger.streaming import activity, ingest


def stream_ingest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest poll batches into `recent_plays` as they arrive."""
    stream = ingest.ingest_plays(
        new_warehouse(spark), _stream_landing_objects(spark, data_dir, "play_batches")
    )
    return stream.catch_up().select(*batches.PLAY_COLUMNS)


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest account exports as they are uploaded, keeping each record's file path and index."""
    stream = ingest.ingest_exports(
        new_warehouse(spark), _stream_landing_objects(spark, data_dir, "export_files")
    )
    return stream.catch_up().select("file_path", "record_index", *exports.PLAY_COLUMNS)


def stream_track_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first snapshot of each track, regardless of document arrival order."""
    documents = _stream_landing_objects(spark, data_dir, "track_documents")
    stream = ingest.ingest_tracks(new_warehouse(spark), documents)
    return stream.catch_up().select("object_key", *tracks.TRACK_COLUMNS)


def stream_merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the history table with exported plays, then merge polled plays as they arrive."""
    warehouse = new_warehouse(spark)
    exported = history.build_exported_candidates(
        Dataset(spark, data_dir).table("exported_plays")
    )
    store_history(warehouse, exported)
    return ingest.merge_polled_plays(
        warehouse, _stream_polled_plays(spark, data_dir)
    ).catch_up()


def stream_enrich_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up and archive each unknown track on its first play, and return the new documents."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    warehouse.track_archive.append(dataset.objects("track_documents"))
    lookup = CatalogLookup(dataset.table("track_catalog"))
    ingest.enrich_new_tracks(
        warehouse, _stream_polled_plays(spark, data_dir), lookup
    ).catch_up()
    return read_fetched_documents(warehouse).drop("object_key")


def stream_track_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running play counts per track, deduplicating plays across polls."""
    return activity.track_play_counts(
        new_warehouse(spark), _stream_polled_plays(spark, data_dir)
    ).catch_up()


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact counts of rows, plays, listeners and late arrivals per event-time hour."""
    return activity.hourly_activity(
        new_warehouse(spark), _stream_polled_plays(spark, data_dir)
    ).catch_up()


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each listener's sessions; late-arriving plays may extend or merge them."""
    return activity.listening_sessions(
        new_warehouse(spark), _stream_polled_plays(spark, data_dir)
    ).catch_up()


def stream_latest_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each listener's latest play and high-water mark."""
    return activity.latest_plays(
        new_warehouse(spark), _stream_polled_plays(spark, data_dir)
    ).catch_up()


def _stream_landing_objects(
    spark: SparkSession, data_dir: str, source_name: str
) -> DataFrame:
    return stream_objects(spark, Dataset(spark, data_dir).location(source_name))


def _stream_polled_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    location = Dataset(spark, data_dir).location("polled_plays")
    return stream_table(spark, location, schemas.RECENT_PLAYS)

"""Queries that load raw poll batches and account exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.operators import batches, exports, records, tracks
from spinledger.plans import archiving, loading
from spinledger.queries.inputs import new_warehouse
from spinledger.session import checkpoint
from spinledger.sources.dataset import Dataset


def load_recent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the flattened `recent_plays` table from all archived poll batches."""
    warehouse = new_warehouse(spark)
    loading.reload_recent_plays(
        warehouse, Dataset(spark, data_dir).location("play_batches")
    )
    return warehouse.recent_plays.read().select(*batches.PLAY_COLUMNS)


def load_historical_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the `historical_plays` table from all uploaded account exports."""
    warehouse = new_warehouse(spark)
    loading.reload_historical_plays(
        warehouse, Dataset(spark, data_dir).location("export_files")
    )
    return warehouse.historical_plays.read().select(*exports.PLAY_COLUMNS)


def append_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly landed poll batches to a copy of the `polled_plays` table."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    warehouse.recent_plays.replace(dataset.table("polled_plays"))
    loading.append_recent_plays(warehouse, dataset.location("play_batches"))
    return warehouse.recent_plays.read()


def rejected_play_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid archived plays with their source location and rejection reason."""
    objects = Dataset(spark, data_dir).objects("play_batches")
    return _quarantine(loading.play_loader(new_warehouse(spark)), objects)


def rejected_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine export records lacking a valid timestamp, with source location and track name."""
    objects = Dataset(spark, data_dir).objects("export_files")
    return _quarantine(loading.export_loader(new_warehouse(spark)), objects)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status of every raw file: ignored, unreadable or loaded."""
    dataset = Dataset(spark, data_dir)
    documents = tracks.parse_documents(dataset.objects("track_documents"))
    audit_columns = (
        "object_key",
        "n_bytes",
        "status",
        "position",
        "reason",
        "track_id",
    )
    reports = {
        "play_batches": records.load_report(
            batches.parse_batches(dataset.objects("play_batches"))
        ),
        "export_files": records.load_report(
            exports.parse_exports(dataset.objects("export_files"))
        ),
        "track_documents": tracks.load_report(
            checkpoint(documents.select(*audit_columns))
        ),
    }
    batch_report, export_report, track_report = (
        report.select(F.lit(name).alias("source_table"), "*")
        for name, report in reports.items()
    )
    return batch_report.unionByName(export_report).unionByName(track_report)


def export_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each JSON key in the export records is present, null, empty or absent."""
    return exports.profile_record_keys(Dataset(spark, data_dir).objects("export_files"))


def folder_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and store the folder-to-listener mapping for raw files without a listener ID."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    loading.infer_folder_owners(
        warehouse, dataset.objects("play_batches"), dataset.objects("export_files")
    )
    return warehouse.folder_owners.read()


def salvage_cut_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover and store complete play records from truncated poll batches and exports."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    archiving.salvage_truncated_files(
        warehouse, *map(dataset.objects, ("play_batches", "export_files"))
    )
    return warehouse.salvaged_plays.read()


def _quarantine(loader: loading.Loader, objects: DataFrame) -> DataFrame:
    loader.rejected.replace(loader.rejects(loader.parse(objects)))
    return loader.rejected.read()

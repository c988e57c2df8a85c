"""Readers for raw objects: poll batches, account exports and track documents.

Every reader returns `schemas.RAW_OBJECTS`, one row per object. A location is one of:

- a directory with one file per object, keyed by relative path. These objects have no listener
  ID (see `Warehouse.owned`). Marker files starting with `_` or `.` are ignored;
- an `Archive`, which stores many objects in each JSON Lines file;
- a Parquet table (a path ending in `.parquet`) with one row per object.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from spinledger import schemas
from spinledger.sources.archive import NAME_COLUMNS, Archive, to_raw_objects
from spinledger.sources.folder import Folder
from spinledger.sources.table import VERSIONS_DIR

# Limit micro-batch size so a stream interrupted while processing a backlog loses little progress.
BATCH_BYTES_PER_CORE = 2**30

# Tables of uploaded files store the object key in `file_path`.
_OBJECT_TABLE_SCHEMA = f"{schemas.RAW_OBJECTS}, file_path string"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_objects(spark: SparkSession, location: str) -> DataFrame:
    """Read all objects at `location`. A missing location raises; an empty one returns no rows."""
    if is_table(location):
        return _from_table(spark.read.schema(_OBJECT_TABLE_SCHEMA).parquet(location))
    if _is_archive(spark, location):
        return Archive(spark, location).read()
    files_df = spark.read.load(
        location, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return _from_files(files_df.unionByName(_list_empty_files(files_df)), location)


def list_objects(spark: SparkSession, location: str) -> DataFrame:
    """List the object keys and requested IDs at `location` without reading object bodies."""
    if not is_table(location) and _is_archive(spark, location):
        return Archive(spark, location).names()
    return read_objects(spark, location).select(*NAME_COLUMNS)


def stream_objects(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream objects from a directory or Parquet table.

    Each file path is read once. Zero-byte files are left for the next batch job to report.
    """
    if is_table(location):
        return _from_table(
            stream_table(spark, location, _OBJECT_TABLE_SCHEMA, files_per_batch)
        )
    if _is_archive(spark, location):
        raise ValueError(
            f"{location} is a packed archive; stream the folder where files land."
        )
    reader = _stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch)
    return _from_files(
        reader.load(location, "binaryFile", recursiveFileLookup=True), location
    )


def stream_table(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from a Parquet file or a landing directory of Parquet files."""
    # The file source treats a plain path as a directory, but a glob can also match a file.
    glob_pattern = re.sub(r"([^/]+)/?$", r"{\1}", location)
    return _stream_reader(spark, schema, files_per_batch).parquet(glob_pattern)


def repartition_small_scan(objects_df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before parsing its JSON.

    Parsing costs far more than reading, and a few compressed row groups give little
    parallelism. A scan with more tasks than cores is unchanged, so large inputs are never shuffled.
    """
    parallelism = objects_df.sparkSession.sparkContext.defaultParallelism
    if objects_df.isStreaming or objects_df.rdd.getNumPartitions() > parallelism:
        return objects_df
    return objects_df.repartition(parallelism, "object_key")


def is_table(location: str) -> bool:
    """Return whether `location` is a Parquet table rather than a directory of raw objects."""
    return location.rstrip("/").endswith(".parquet")


def _is_archive(spark: SparkSession, location: str) -> bool:
    return Folder(spark, location).has(VERSIONS_DIR)


def _stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        parallelism = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", parallelism * BATCH_BYTES_PER_CORE)
    # By default, Spark ignores files more than a week older than the newest one seen.
    return reader.option("maxFileAge", "36500d")


def _from_table(df: DataFrame) -> DataFrame:
    return to_raw_objects(
        df.withColumn("object_key", F.coalesce("object_key", "file_path"))
    )


def _list_empty_files(files_df: DataFrame) -> DataFrame:
    """Return the zero-byte files that Spark lists but skips during a scan.

    The listing goes from Spark's file index straight into a DataFrame, without leaving the JVM.
    """
    spark = files_df.sparkSession
    jvm = spark._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    # The index holds URIs, like `file:///a%20b`, whereas the scan reports `file:/a b`.
    uri = F.regexp_replace(
        F.replace("value", F.lit("+"), F.lit("%2B")), r"^([^/]*)///", "$1/"
    )
    return (
        DataFrame(paths_ds.toDF(), spark)
        .select(F.url_decode(uri).alias("path"))
        .join(files_df.select("path"), "path", "left_anti")
        .selectExpr(
            "path", "now() AS modificationTime", "0L AS length", "X'' AS content"
        )
    )


def _from_files(files_df: DataFrame, location: str) -> DataFrame:
    object_key = _relative_path(
        Folder(files_df.sparkSession, location).qualified_path()
    )
    return to_raw_objects(
        files_df.select(
            object_key.alias("object_key"),
            F.col("modificationTime").alias("landed_at"),
            F.col("content").cast("string").alias("body"),
        )
    )


def _relative_path(root: str) -> Column:
    return F.substr("path", F.lit(len(root.rstrip("/")) + 2))

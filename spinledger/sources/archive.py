"""The raw archive: unmodified JSON objects, compacted into larger files.

An object store with one small file per poll or lookup cannot be listed or read at scale. The
archive stores each object as one JSON Lines record containing its key and original text. Keys
are also written to a Parquet index so they can be listed without reading the object bodies.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger import schemas
from spinledger.operators.joins import prepare_join_side, sparse_join
from spinledger.session import write_with_count, run_concurrently
from spinledger.sources.table import Table, empty_dataframe

NAME_COLUMNS = ("object_key", "requested_id")

_JSON_LINES_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "mode": "FAILFAST",
    # Each object body is a single JSON string, which can exceed the reader's 20 MB default limit.
    "maxStringLen": 2**31 - 1,
}


class Archive(Table):
    """A table of raw objects that supports atomic appends and overwrites.

    `compression` sets the codec for new files. Existing files are read regardless of codec.
    """

    def __init__(self, spark: SparkSession, root: str, compression: str = "none"):
        super().__init__(spark, root, schemas.RAW_OBJECTS)
        self.compression = compression

    def names(self) -> DataFrame:
        """Return each object's key, along with its requested ID if it came from a lookup."""
        return self._index().select(*NAME_COLUMNS)

    def named(self, keys_df: DataFrame) -> DataFrame:
        """Return the objects whose `object_key` is in `keys_df`.

        Write batches with no matching keys are skipped, and fully matched ones need no join.
        """
        if not self.folders():
            return self.read()
        keys_df = prepare_join_side(
            keys_df.select("object_key", F.lit(True).alias("is_named"))
        )
        batch_id = F.element_at(F.split("_metadata.file_path", "/"), -3).alias("write")
        index_df = (
            self._index()
            .select("object_key", batch_id)
            .join(keys_df, "object_key", "left")
        )
        is_full_match = dict(
            index_df.groupBy("write")
            .agg(F.count("is_named").alias("n_named"), F.count("*").alias("n_objects"))
            .filter("n_named > 0")
            .selectExpr("write", "n_named = n_objects")
            .collect()
        )

        def read(whole: bool) -> DataFrame:
            paths = [
                f
                for f in self.folders()
                if is_full_match.get(f.rpartition("/")[2]) is whole
            ]
            return self.read_folders(paths)

        return read(whole=True).union(
            read(whole=False).join(keys_df, "object_key", "left_semi")
        )

    def missing(self, objects_df: DataFrame) -> DataFrame:
        """Return the objects whose keys are not yet in the archive."""
        return (
            exclude_known_objects(objects_df, self.names())
            if self.folders()
            else objects_df
        )

    def add_missing(self, objects_df: DataFrame) -> int:
        """Append the objects whose keys are not yet in the archive and return the count."""
        return self.append(self.missing(objects_df))

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the raw object schema, filling missing optional columns with nulls."""
        return super().conform(to_raw_objects(df))

    def read_folders(self, paths: list[str]) -> DataFrame:
        """Read the objects in `paths`, a subset of the archive's `folders`."""
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).options(**_JSON_LINES_OPTIONS)
        return reader.json([f"{path}/objects" for path in paths])

    def _index(self) -> DataFrame:
        return super().read_folders([f"{folder}/names" for folder in self.folders()])

    def _write_files(self, df: DataFrame, path: str) -> int:
        def write_objects(compacted_df: DataFrame) -> None:
            compacted_df.write.options(**_JSON_LINES_OPTIONS).json(
                f"{path}/objects", compression=self.compression
            )

        (_, n_objects), _ = run_concurrently(
            df.sparkSession,
            lambda: write_with_count(self._packed(df), write_objects),
            lambda: self._packed(df.select(*NAME_COLUMNS)).write.parquet(
                f"{path}/names"
            ),
        )
        return n_objects


def exclude_known_objects(objects_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return the objects whose `object_key` is not in `known_df`.

    Keys are matched first, so the anti join uses only the few duplicate keys and avoids
    shuffling the object bodies.
    """
    key = ["object_key"]
    duplicate_keys_df = sparse_join(
        known_df.select(key), objects_df.select(key), key, "left_semi"
    )
    return objects_df.join(prepare_join_side(duplicate_keys_df), key, "left_anti")


def to_raw_objects(df: DataFrame) -> DataFrame:
    """Select the raw object columns, filling missing optional columns with nulls.

    `df` must contain `object_key`, `landed_at` and `body`.
    """
    optional = {"listener_id": "bigint", "requested_id": "string"}
    missing = {
        c: F.lit(None).cast(dtype)
        for c, dtype in optional.items()
        if c not in df.columns
    }
    return df.withColumns(missing).select("object_key", *optional, "landed_at", "body")

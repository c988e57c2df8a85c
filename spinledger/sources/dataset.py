"""Read input tables stored as `<name>.parquet` under a common directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spinledger import schemas
from spinledger.sources.objects import list_objects, read_objects

TABLE_SCHEMAS = {
    "polled_plays": schemas.RECENT_PLAYS,
    "exported_plays": schemas.EXPORTED_PLAYS,
    "play_feed": schemas.PLAY_FEED,
    "poll_cursors": schemas.POLL_CURSORS,
    "track_catalog": schemas.TRACK_CATALOG,
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the typed tables in `TABLE_SCHEMAS` and three raw object tables.

    `play_batches`, `export_files` and `track_documents` each represent a directory of raw files.
    """

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        """Return the path of a table."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.location(name))

    def whole_feed(self) -> DataFrame:
        """Read the play feed with schema merging, including undeclared fields."""
        return self.spark.read.parquet(self.location("play_feed"), mergeSchema=True)

    def objects(self, name: str) -> DataFrame:
        """Read a raw object table."""
        return read_objects(self.spark, self.location(name))

    def object_names(self, name: str) -> DataFrame:
        """List the object keys and requested IDs in a raw object table."""
        return list_objects(self.spark, self.location(name))

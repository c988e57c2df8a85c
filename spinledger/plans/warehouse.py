"""Locations, schemas and partition layouts of the warehouse's archives and tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spinledger import schemas
from spinledger.operators.owners import fill_missing_owners
from spinledger.sources.archive import Archive
from spinledger.sources.layout import Layout, by_key, by_time
from spinledger.sources.table import Table


@dataclass(frozen=True)
class Warehouse:
    """Tables and archives under `root`, which may be any path accessible to all executors.

    `period` ('day', 'week' or 'month') partitions the play tables, and `listener_buckets`
    subpartitions those that are updated in place. `buckets` is the bucket count for tables with
    one row per track or listener. Updates rewrite entire partitions, so a large warehouse should
    use daily partitions and hundreds of buckets. `uri_key` and `url_key` are the two raw JSON keys
    that vary by music service. `sole_listener` is the default owner for files without one.
    `archive_compression` is the codec for the archives' JSON Lines files; 'none' disables it.
    """

    spark: SparkSession
    root: str
    period: str = "month"
    buckets: int = 8
    uri_key: str = schemas.URI_KEY
    url_key: str = schemas.URL_KEY
    listener_buckets: int = 1
    sole_listener: int | None = None
    archive_compression: str = "gzip"

    def path(self, name: str) -> str:
        """Return the path of `name` under the warehouse root."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str, schema: str, layout: Layout | None = None) -> Table:
        """Return the table at `name` under the warehouse root."""
        return Table(self.spark, self.path(name), schema, layout)

    def own_tables(self) -> list[Table]:
        """Return all tables defined on this class."""
        members = vars(Warehouse).items()
        return [
            getattr(self, name)
            for name, member in members
            if isinstance(member, cached_property)
        ]

    def owned(self, objects: DataFrame) -> DataFrame:
        """Fill null listener ids from the folder owner, falling back to `sole_listener`."""
        if self.folder_owners.partitions():
            objects = fill_missing_owners(objects, self.folder_owners.read())
        if self.sole_listener is None:
            return objects
        return objects.fillna({"listener_id": self.sole_listener})

    @cached_property
    def folder_owners(self) -> Table:
        """Mapping from each folder to the listener who owns its files."""
        return self.table("folder_owners", schemas.FOLDER_OWNERS)

    @cached_property
    def play_archive(self) -> Archive:
        """Raw archive of all fetched poll batches."""
        return Archive(self.spark, self.path("raw/plays"), self.archive_compression)

    @cached_property
    def export_archive(self) -> Archive:
        """Raw archive of all ingested account exports."""
        return Archive(self.spark, self.path("raw/exports"), self.archive_compression)

    @cached_property
    def adopted_polls(self) -> Table:
        """Polled plays without source files, included in every reload of `recent_plays`."""
        return self.table("raw/adopted_polls", schemas.RECENT_PLAYS)

    @cached_property
    def adopted_exports(self) -> Table:
        """Exported plays without source files, included in every reload of `historical_plays`."""
        return self.table("raw/adopted_exports", schemas.HISTORICAL_PLAYS)

    @cached_property
    def track_archive(self) -> Archive:
        """Raw archive of all fetched track documents."""
        return Archive(self.spark, self.path("raw/tracks"), self.archive_compression)

    @cached_property
    def cursors(self) -> Table:
        """The poller's state, one row per listener."""
        return self.table("poll_cursors", schemas.POLL_STATE)

    @cached_property
    def recent_plays(self) -> Table:
        """One row per play per poll that returned it."""
        return self.table(
            "recent_plays", schemas.RECENT_PLAYS, by_time("played_at", self.period)
        )

    @cached_property
    def streamed_plays(self) -> Table:
        """Polled plays that a streaming query merged directly into the history."""
        return self.table("raw/streamed_plays", schemas.RECENT_PLAYS)

    @cached_property
    def historical_plays(self) -> Table:
        """One row per exported record."""
        layout = by_time("played_at", self.period)
        return self.table("historical_plays", schemas.HISTORICAL_PLAYS, layout)

    @cached_property
    def all_plays(self) -> Table:
        """The merged history, newest first."""
        layout = by_time("played_at", self.period).by_listener(self.listener_buckets)
        return self.table("all_plays", schemas.ALL_PLAYS, layout)

    @cached_property
    def all_tracks(self) -> Table:
        """The track dimension."""
        layout = by_key("track_id", self.buckets, if_null="object_key")
        return self.table("all_tracks", schemas.ALL_TRACKS, layout)

    @cached_property
    def history_checks(self) -> Table:
        """Results of the latest data quality checks on the history."""
        return self.table("reports/history_checks", schemas.NOT_NULL_RESULTS)

    @cached_property
    def history_changes(self) -> Table:
        """Rows inserted or replaced by the last merge of late exports."""
        return self.table(
            "reports/history_changes", f"{schemas.ALL_PLAYS}, change_type string"
        )

    @cached_property
    def failed_lookups(self) -> Table:
        """Tracks whose last lookup returned no document. The next enrichment run retries them."""
        return self.table("reports/failed_lookups", schemas.LOOKUP_OUTCOMES)

    @cached_property
    def lookup_log(self) -> Table:
        """Log of all lookups, by run and batch (`wave`)."""
        return self.table("reports/lookups", schemas.LOOKUP_LOG)

    @cached_property
    def last_wave(self) -> Table:
        """Staging table with the full outcomes of the latest lookup batch."""
        return self.table(
            "progress/last_wave", f"run_no int, wave int, {schemas.LOOKUP_OUTCOMES}"
        )

    @cached_property
    def merged_folders(self) -> Table:
        """Folders of the play tables that have already been merged into the history."""
        return self.table("progress/merged_folders", "folder string")

    @cached_property
    def salvaged_plays(self) -> Table:
        """Complete play records recovered from truncated files."""
        return self.table("salvaged_plays", schemas.SALVAGED_PLAYS)

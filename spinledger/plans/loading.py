"""Jobs that load raw JSON objects into the play and track tables.

A `Loader` never drops data silently: unreadable objects and invalid records go to quarantine
tables, and a report table records the status of every object. Appended data is archived first,
and a reload also reads the archive, so no job discards data loaded by another.
"""

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass
from datetime import datetime
from functools import partial
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger import schemas
from spinledger.operators import batches, exports, owners, records, tracks
from spinledger.operators.joins import prepare_join_side, sparse_join
from spinledger.plans.warehouse import Warehouse
from spinledger.session import cached, run_concurrently
from spinledger.sources.archive import Archive
from spinledger.sources.objects import is_table, read_objects
from spinledger.sources.table import BatchId, Table

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

_CATCH_UP_WRITER = "catch-up"


class UnreadableObjectError(ValueError):
    """Raised by a strict load when an object has invalid JSON, the wrong schema or no owner."""


@dataclass(frozen=True)
class LoadSummary:
    """Object and record counts for a single load."""

    n_objects: int
    n_unreadable: int
    n_loaded: int
    n_rejected: int


@dataclass(frozen=True)
class Loader:
    """Loads one type of raw object into `table` and its report and quarantine tables.

    `rows`, `account` and `rejects` transform the output of `parse` into rows for `table`, `report`
    and `rejected`, respectively. `combine` resolves conflicts between existing and new rows.
    `archive` stores the raw objects, `claimed` the keys of those being loaded from it, and
    `adopted` the imported rows that have no source object. `owned` assigns listeners to objects.
    """

    parse: Transform
    table: Table
    rows: Transform
    report: Table
    account: Transform
    unreadable: Table
    archive: Archive
    claimed: Table
    owned: Transform = lambda objects: objects
    adopted: Table | None = None
    rejected: Table | None = None
    rejects: Transform | None = None
    combine: Transform | None = None

    def reload(self, folder: str | None = None, strict: bool = False) -> LoadSummary:
        """Rebuild all tables from the objects in `folder` and the archive, deduplicated by key.

        With `strict`, the load fails if any object would be quarantined.
        """
        if folder in (None, self.archive.root):
            objects = self.archive.read()
        else:
            objects = read_objects(self.table.spark, folder)
            archive_only_keys = self.archive.names().join(
                objects, "object_key", "left_anti"
            )
            objects = objects.unionByName(self.archive.named(archive_only_keys))

        def overwrite_table(df: DataFrame) -> int:
            if not (self.adopted and self.adopted.partitions()):
                return self.table.replace(df)
            combined = df.unionByName(self.adopted.read())
            return self.table.suited_to(combined).replace(combined)

        with cached(self.parse(self.owned(objects))) as parsed:
            if strict:
                _require_readable(parsed)
            return self._store(parsed, overwrite_table, rebuild=True)

    def take_in(self, folder: str | None) -> None:
        """Archive the objects in `folder`, if given, skipping keys that are already archived."""
        if folder:
            # A table's files are already compacted, with many objects per file.
            archive = self.archive.prearranged() if is_table(folder) else self.archive
            archive.add_missing(self.owned(read_objects(self.table.spark, folder)))

    def append(self, folder: str) -> LoadSummary:
        """Archive the new objects in `folder`, then load all pending archived objects."""
        self.take_in(folder)
        return self.catch_up()

    def append_batch(self, objects: DataFrame, batch: BatchId) -> LoadSummary:
        """Archive and load a micro-batch. A replayed batch must contain the same objects."""
        objects = self.owned(objects)
        self.archive.add_missing(objects)
        return self._add(objects, batch)

    def catch_up(self) -> LoadSummary:
        """Load pending archived objects exactly once, even across interrupted runs.

        Their keys are first recorded under a batch id. An interrupted batch is completed with
        its original objects before any newer objects are claimed.
        """
        batch = BatchId(
            _CATCH_UP_WRITER,
            self.report.version().applied.get(_CATCH_UP_WRITER, -1) + 1,
        )
        was_interrupted = self.claimed.version().includes(batch)
        processed = self._reported().filter(F.col("status") != records.UNOWNED)
        pending_keys = self.archive.names().join(processed, "object_key", "left_anti")
        self.claimed.replace(pending_keys, batch)
        summary = self._add(self.owned(self.archive.named(self.claimed.read())), batch)
        if was_interrupted:
            return LoadSummary(*map(add, astuple(summary), astuple(self.catch_up())))
        return summary

    def side_tables(self) -> list[Table]:
        """Return the report and quarantine tables."""
        return [
            table for table in (self.report, self.unreadable, self.rejected) if table
        ]

    def _reported(self) -> DataFrame:
        return self.report.read().selectExpr("file_key AS object_key", "status")

    def _add(self, objects: DataFrame, batch: BatchId) -> LoadSummary:
        """Load objects that are not in the report yet, or were unowned and now have an owner."""
        if self.report.partitions():
            reported = sparse_join(
                self._reported(), objects.drop("body"), ["object_key"]
            )
            to_skip = reported.filter(
                (F.col("status") != records.UNOWNED) | F.isnull("listener_id")
            )
            objects = objects.join(
                prepare_join_side(to_skip.select("object_key")),
                "object_key",
                "left_anti",
            )

        def write_rows(df: DataFrame) -> int:
            if self.combine:
                return self.table.merge(df, self.combine, batch)
            return self.table.suited_to(df).append(df, batch)

        with cached(self.parse(objects)) as parsed:
            return self._store(parsed, write_rows, batch=batch)

    def _store(
        self,
        parsed: DataFrame,
        write_rows: Callable[[DataFrame], int],
        rebuild: bool = False,
        batch: BatchId | None = None,
    ) -> LoadSummary:
        def get_stale_partitions(table: Table) -> list[str]:
            return table.partitions() if rebuild else []

        def write_quarantine(table: Table | None, transform: Transform | None) -> int:
            return (
                table.replace_partitions(
                    transform(parsed), get_stale_partitions(table), batch
                )
                if table
                else 0
            )

        # Write the report first to populate the cache for the other writes, but commit it
        # last so that it never lists an object whose rows are missing.
        with self.report.writing(
            self.account(parsed), get_stale_partitions(self.report), batch
        ) as n_objects:
            counts = run_concurrently(
                parsed.sparkSession,
                lambda: write_quarantine(self.unreadable, records.unreadable_objects),
                lambda: write_rows(self.rows(parsed)),
                lambda: write_quarantine(self.rejected, self.rejects),
            )
        summary = LoadSummary(n_objects, *counts)
        level = (
            logging.WARNING
            if summary.n_unreadable or summary.n_rejected
            else logging.INFO
        )
        log.log(
            level, "Loaded %s: %s; see %s", self.table.root, summary, self.report.root
        )
        return summary


def play_loader(warehouse: Warehouse) -> Loader:
    """Build the loader for poll batches."""
    return Loader(
        parse=batches.parse_batches,
        table=warehouse.recent_plays,
        rows=batches.recent_plays,
        report=warehouse.table("reports/play_batches", schemas.LOAD_REPORT),
        account=records.load_report,
        unreadable=warehouse.table(
            "quarantine/play_batches", schemas.UNREADABLE_OBJECTS
        ),
        archive=warehouse.play_archive,
        claimed=warehouse.table("progress/play_batches", "object_key string"),
        owned=warehouse.owned,
        adopted=warehouse.adopted_polls,
        rejected=warehouse.table("quarantine/play_items", schemas.REJECTED_PLAY_ITEMS),
        rejects=batches.rejected_items,
    )


def export_loader(warehouse: Warehouse) -> Loader:
    """Build the loader for account exports."""
    return Loader(
        parse=partial(exports.parse_exports, uri_key=warehouse.uri_key),
        table=warehouse.historical_plays,
        rows=exports.historical_plays,
        report=warehouse.table("reports/export_files", schemas.LOAD_REPORT),
        account=records.load_report,
        unreadable=warehouse.table(
            "quarantine/export_files", schemas.UNREADABLE_OBJECTS
        ),
        archive=warehouse.export_archive,
        claimed=warehouse.table("progress/export_files", "object_key string"),
        owned=warehouse.owned,
        adopted=warehouse.adopted_exports,
        rejected=warehouse.table(
            "quarantine/export_records", schemas.REJECTED_EXPORT_RECORDS
        ),
        rejects=exports.rejected_records,
    )


def track_loader(
    warehouse: Warehouse, run: int = 1, at: datetime | None = None
) -> Loader:
    """Build the track loader, which keeps each track's first snapshot and adds load metadata."""

    def build_track_rows(parsed: DataFrame) -> DataFrame:
        return tracks.add_load_metadata(
            tracks.first_snapshots(tracks.extract_snapshots(parsed)), run, at
        )

    return Loader(
        parse=partial(tracks.parse_documents, url_key=warehouse.url_key),
        table=warehouse.all_tracks,
        rows=build_track_rows,
        report=warehouse.table("reports/track_documents", schemas.LOAD_REPORT),
        account=tracks.load_report,
        unreadable=warehouse.table(
            "quarantine/track_documents", schemas.UNREADABLE_OBJECTS
        ),
        archive=warehouse.track_archive,
        claimed=warehouse.table("progress/track_documents", "object_key string"),
        combine=tracks.first_snapshots,
    )


def reload_recent_plays(
    warehouse: Warehouse, folder: str | None = None, strict: bool = False
) -> LoadSummary:
    """Rebuild `recent_plays` from the poll batches in `folder` and the archive."""
    return play_loader(warehouse).reload(folder, strict)


def reload_historical_plays(
    warehouse: Warehouse, folder: str | None = None, strict: bool = False
) -> LoadSummary:
    """Rebuild `historical_plays` from the exports in `folder` and the archive."""
    return export_loader(warehouse).reload(folder, strict)


def reload_tracks(
    warehouse: Warehouse,
    folder: str | None = None,
    strict: bool = False,
    at: datetime | None = None,
) -> LoadSummary:
    """Rebuild the track dimension from each track's first document in `folder` and the archive."""
    return track_loader(warehouse, at=at).reload(folder, strict)


def append_recent_plays(warehouse: Warehouse, folder: str) -> LoadSummary:
    """Incrementally load the new poll batches in `folder` into `recent_plays`."""
    return play_loader(warehouse).append(folder)


def import_base_plays(
    warehouse: Warehouse, exported: DataFrame, polled: DataFrame
) -> None:
    """Import flat plays that have no source files as the permanent baseline of both play tables."""
    base_exports = exported.withColumns(
        dict.fromkeys(("file_path", "record_index"), F.lit(None))
    )

    def import_and_reload(loader: Loader, plays: DataFrame) -> None:
        loader.adopted.prearranged().replace(plays)
        loader.reload()

    run_concurrently(
        warehouse.spark,
        partial(import_and_reload, export_loader(warehouse), base_exports),
        partial(import_and_reload, play_loader(warehouse), polled),
    )


def infer_folder_owners(
    warehouse: Warehouse, known_batches: DataFrame, known_exports: DataFrame
) -> int:
    """Infer and save folder owners from objects with a known listener; return the folder count."""
    return warehouse.folder_owners.replace(
        owners.folder_owners(known_batches, known_exports)
    )


def insert_new_tracks(warehouse: Warehouse, documents: DataFrame, run: int) -> int:
    """Insert new tracks into the dimension and return their count. Existing rows never change."""
    loader = track_loader(warehouse, run)
    table = warehouse.all_tracks
    candidates = loader.rows(loader.parse(documents))
    n_inserted = table.append(tracks.find_new_tracks(candidates, table.read()))
    log.info("Run %d inserted %d tracks into %s", run, n_inserted, table.root)
    return n_inserted


def _require_readable(parsed: DataFrame) -> None:
    failure = (
        records.unreadable_objects(parsed).drop("body").orderBy("object_key").first()
    )
    if failure:
        raise UnreadableObjectError(
            f"{failure.object_key} is {failure.reason}; nothing was loaded."
        )

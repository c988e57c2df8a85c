"""Jobs that build, update and publish the merged history."""

import logging
import re
from contextlib import ExitStack
from typing import Literal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spinledger import schemas
from spinledger.operators import history, quality
from spinledger.operators.joins import prefilter_with_bloom_fallback, anti_join
from spinledger.plans.loading import export_loader
from spinledger.plans.reading import read_matching_hours
from spinledger.plans.warehouse import Warehouse
from spinledger.session import cached, write_with_metrics, run_concurrently
from spinledger.sources.catalog import Database
from spinledger.sources.layout import PARTITION_COLUMN
from spinledger.sources.table import Table, literal_dataframe

log = logging.getLogger(__name__)


def rebuild_history(
    warehouse: Warehouse, exported: DataFrame, polled: DataFrame
) -> list[Row]:
    """Rebuild the history and return the three not-null check results. Failing rows are kept."""
    results = store_history(warehouse, history.union_sources(exported, polled))
    return _report_test_results(warehouse, results)


def store_history(warehouse: Warehouse, candidates: DataFrame) -> list[Row]:
    """Overwrite the history with deduplicated `candidates` and return the not-null check results.

    Deduplication and partitioning share one shuffle, and the checks are computed during the write.
    """
    table = warehouse.all_plays
    deduplicated = history.dedupe_and_range_partition(
        candidates, table.layout.partition
    )
    n_rows, metrics = write_with_metrics(
        table.prearranged().replace, deduplicated, results=quality.null_counts()
    )
    log.info("Wrote %d plays to %s", n_rows, table.root)
    return metrics["results"]


def merge_stored_plays(warehouse: Warehouse) -> list[Row]:
    """Rebuild the history from the warehouse's play tables and return the check results."""
    candidates, folders = _read_stored_candidates(warehouse, set())
    results = store_history(warehouse, candidates)
    run_concurrently(
        warehouse.spark,
        lambda: _mark_merged(warehouse, folders),
        lambda: _report_test_results(warehouse, results),
    )
    return results


def merge_new_plays(warehouse: Warehouse, change_log: Table | None = None) -> None:
    """Upsert the rows added to the play tables since the last merge into the history.

    Data files are immutable, so all new rows are in folders that have not been merged yet.
    """
    merged_folders = {row.folder for row in warehouse.merged_folders.read().collect()}
    candidates, folders = _read_stored_candidates(warehouse, merged_folders)
    upsert_history(warehouse.all_plays, candidates, change_log)
    _mark_merged(warehouse, folders)


def check_history(warehouse: Warehouse) -> list[Row]:
    """Run the three not-null checks on the stored history, then save and return the results."""
    return _report_test_results(
        warehouse, quality.check_not_null(warehouse.all_plays.read()).collect()
    )


def upsert_history(
    table: Table, candidates: DataFrame, change_log: Table | None = None
) -> None:
    """Idempotently upsert candidate rows into a history table, however late they arrive.

    Only the hours and partitions covered by the candidates are read. Only partitions with replaced
    rows are rewritten; insert-only partitions get a new file. The candidates are scanned several
    times but shuffled once, along with only the existing rows that may share their keys.
    """
    overlapping, n_candidates = read_matching_hours(table, candidates)
    possible_matches = prefilter_with_bloom_fallback(
        overlapping, candidates, history.PLAY_KEY, n_candidates
    )
    with cached(
        history.history_changes(possible_matches, candidates, table.layout.partition)
    ) as changes:
        replacements = changes.filter(F.col("change_type") == "replaced")
        partitions_to_rewrite = table.partitions_of(replacements)
        existing = table.read(partitions_to_rewrite)
        unchanged = anti_join(
            existing, replacements, history.PLAY_KEY, partitions_to_rewrite.total()
        )
        updated = unchanged.unionByName(changes.drop("change_type"))
        target = (
            table.suited_to(existing) if partitions_to_rewrite else table.prearranged()
        )
        # Commit the history last, because a rerun cannot log changes that are already applied.
        with ExitStack() as commit_stack:
            run_concurrently(
                table.spark,
                lambda: commit_stack.enter_context(
                    target.writing(updated, partitions_to_rewrite)
                ),
                lambda: change_log and change_log.prearranged().replace(changes),
            )


def merge_late_exports(warehouse: Warehouse, folder: str | None = None) -> DataFrame:
    """Ingest the new exports in `folder`, update the history and return the changed rows.

    The files are archived and loaded as usual, so a later reload or merge preserves them.
    Without a folder, only previously loaded data is merged.
    """
    if folder:
        export_loader(warehouse).append(folder)
    merge_new_plays(warehouse, warehouse.history_changes)
    return warehouse.history_changes.read()


def publish_history(
    database: Database,
    name: str = "all_plays",
    kind: Literal["view", "table"] = "view",
    exported_table: str = "historical_plays",
    polled_table: str = "recent_plays",
) -> None:
    """Publish the merged history of two `database` tables as a view or table, with descriptions."""
    query = history.build_history_sql(
        database.qualified(exported_table), database.qualified(polled_table)
    )
    database.publish(
        name,
        query,
        kind,
        schemas.HISTORY_DESCRIPTION,
        schemas.HISTORY_COLUMN_DESCRIPTIONS,
    )


def _read_stored_candidates(
    warehouse: Warehouse, excluded_folders: set[str]
) -> tuple[DataFrame, list[str]]:
    """Return the plays outside `excluded_folders`, and all write folders of the play tables."""

    def get_write_folder(folder: str) -> str:
        return re.sub(f"/{PARTITION_COLUMN}=[^/]*$", "", folder)

    tables = (
        warehouse.historical_plays,
        warehouse.recent_plays,
        warehouse.streamed_plays,
    )
    folders_per_table = [table.folders() for table in tables]
    exported, polled, streamed = (
        table.read_folders(
            [
                folder
                for folder in folders
                if get_write_folder(folder) not in excluded_folders
            ]
        )
        for table, folders in zip(tables, folders_per_table)
    )
    write_folders = sorted(
        {
            get_write_folder(folder)
            for folders in folders_per_table
            for folder in folders
        }
    )
    return history.union_sources(exported, polled.unionByName(streamed)), write_folders


def _report_test_results(warehouse: Warehouse, results: list[Row]) -> list[Row]:
    table = warehouse.history_checks
    table.replace(literal_dataframe(warehouse.spark, results, table.schema))
    for column, _, n_failures, passed in results:
        if not passed:
            log.warning("%s is null in %d plays of the history", column, n_failures)
    return results


def _mark_merged(warehouse: Warehouse, folders: list[str]) -> None:
    table = warehouse.merged_folders
    table.replace(literal_dataframe(warehouse.spark, zip(folders), table.schema))

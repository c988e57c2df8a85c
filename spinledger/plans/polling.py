"""Jobs that poll the feed, archive the fetched plays and maintain the cursors."""

import logging
import uuid

from pyspark.sql import DataFrame

from spinledger.operators import polling
from spinledger.plans.loading import LoadSummary, reload_recent_plays
from spinledger.plans.warehouse import Warehouse
from spinledger.session import run_concurrently
from spinledger.sources.objects import read_objects

log = logging.getLogger(__name__)


def enrol_listeners(warehouse: Warehouse, cursors: DataFrame) -> int:
    """Insert cursors for listeners who do not have one yet, and return the number inserted."""
    new_cursors = cursors.join(warehouse.cursors.read(), "listener_id", "left_anti")
    return warehouse.cursors.append(polling.build_initial_state(new_cursors))


def sync_recent_plays(
    warehouse: Warehouse,
    feed: DataFrame,
    restart: bool = False,
    max_bytes: int = polling.MAX_POLL_BYTES,
) -> LoadSummary:
    """Poll every listener, archive the plays, save the cursors and reload the recent plays.

    With `restart`, polling starts from the initial cursors; the archive is kept either way. Plays
    are archived before the cursors advance, so an interruption can duplicate plays but not lose
    them (at-least-once delivery).
    """
    state = archive_poll(warehouse, feed, restart, max_bytes)
    _, summary = run_concurrently(
        warehouse.spark,
        lambda: save_cursors(warehouse, state),
        lambda: reload_recent_plays(warehouse),
    )
    return summary


def archive_poll(
    warehouse: Warehouse,
    feed: DataFrame,
    restart: bool = False,
    max_bytes: int = polling.MAX_POLL_BYTES,
) -> DataFrame:
    """Poll every listener, archive each item in full and return the cursors for `save_cursors`."""
    state = warehouse.cursors.read()
    pages = polling.poll_feed(feed, state, restart, max_bytes)
    n_batches = warehouse.play_archive.append(
        polling.to_batch_objects(pages, "cursor_ms", _new_run_id())
    )
    log.info("Archived %d batches in %s", n_batches, warehouse.play_archive.root)
    return polling.advance_cursors(state, pages, restart)


def fast_forward_cursors(warehouse: Warehouse, feed: DataFrame) -> None:
    """Advance the cursors as if `feed` had been polled, e.g. after a backfill has archived it."""
    state = warehouse.cursors.read()
    pages = polling.poll_feed(feed, state, with_bodies=False)
    save_cursors(warehouse, polling.advance_cursors(state, pages))


def backfill_archive(warehouse: Warehouse, feed: DataFrame) -> int:
    """Archive the entire feed, naming each page by its oldest play time; return the page count."""
    pages = polling.pack_pages(feed, polling.assign_pages(polling.parse_feed(feed), []))
    return warehouse.play_archive.append(
        polling.to_batch_objects(pages, "oldest_ms", _new_run_id())
    )


def compact_play_archive(warehouse: Warehouse, folder: str) -> int:
    """Compact the poll batches in `folder` into the archive, skipping any already archived."""
    return warehouse.play_archive.add_missing(read_objects(warehouse.spark, folder))


def save_cursors(warehouse: Warehouse, state: DataFrame) -> None:
    """Overwrite the poller state, and warn if the payload size limit truncated any poll."""
    warehouse.cursors.replace(state)
    if not warehouse.cursors.read().filter("cut_short").isEmpty():
        log.warning(
            "The cap cut polls short (see %s); restart with more",
            warehouse.cursors.root,
        )


def _new_run_id() -> str:
    return uuid.uuid4().hex[:12]

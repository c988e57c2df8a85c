"""Tests for pagination, cursors and the polling job."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from spinledger import schemas
from spinledger.operators import polling
from spinledger.plans import polling as jobs
from spinledger.plans.loading import reload_recent_plays
from tests.builders import make_df, iso, track, utc
from tests.compare import rows
from tests.faults import stopped_before_commit

NEWEST = utc("2024-11-05T12:00")


def nth_newest_ms(n: int) -> int:
    return int(NEWEST.timestamp() * 1000) - (n - 1) * 60_000


@pytest.fixture
def feed(spark):
    """Return 120 plays for listener 1 at one-minute intervals."""
    plays = [(n, 1, iso(NEWEST - timedelta(minutes=n)), track()) for n in range(120)]
    return make_df(spark, schemas.PLAY_FEED, plays)


def cursors(spark, saved_at: int):
    """Build cursors for listener 1 (at the `saved_at`-th newest play) and listener 2 (no plays)."""
    active_cursor = (1, str(nth_newest_ms(500)), f"{nth_newest_ms(saved_at)}\n")
    return make_df(spark, schemas.POLL_CURSORS, [active_cursor, (2, "5", " 6 ")])


@pytest.mark.parametrize(
    "saved_at, fetched", [(-5, 50), (50, 50), (51, 100), (500, 120)]
)
def test_poll_stops_after_page_that_reaches_cursor(spark, feed, saved_at, fetched):
    pages = rows(
        polling.poll_feed(feed, cursors(spark, saved_at)), "n_plays", "cut_short"
    )
    assert sum(n_plays for n_plays, _ in pages) == fetched
    assert not any(is_truncated for _, is_truncated in pages)


def test_page_that_reaches_byte_limit_is_kept_and_flagged(spark, feed):
    page_bytes = polling.get_capped_pages(feed).filter("page = 0").first().page_bytes
    for max_bytes, expected in [
        (page_bytes, [(0, True)]),
        (page_bytes + 1, [(0, False), (1, True)]),
    ]:
        pages = polling.poll_feed(feed, cursors(spark, 500), max_bytes=max_bytes)
        assert rows(pages, "page", "cut_short") == expected


def test_sync_saves_oldest_timestamp_and_restart_preserves_archive(
    spark, warehouse, feed
):
    assert [jobs.enrol_listeners(warehouse, cursors(spark, n)) for n in (60, 1)] == [
        2,
        0,
    ]
    assert jobs.sync_recent_plays(warehouse, feed).n_loaded == 100
    cursor_columns = ("listener_id", "starting_ms", "current_ms", "high_water_ms")
    assert rows(warehouse.cursors.read(), *cursor_columns) == [
        (1, str(nth_newest_ms(500)), str(nth_newest_ms(100)), nth_newest_ms(1)),
        (2, "5", " 6 ", 6),
    ]
    keys = [key for key, _ in rows(warehouse.play_archive.names())]
    assert {key.split("/")[-1] for key in keys} == {"plays_20241105_110100.json"}

    assert jobs.sync_recent_plays(warehouse, feed, restart=True).n_loaded == 220
    cursor_after_restart = rows(warehouse.cursors.read(), *cursor_columns)[0]
    assert cursor_after_restart[1:3] == (
        str(nth_newest_ms(500)),
        str(nth_newest_ms(120)),
    )


def test_cursor_does_not_advance_until_plays_are_archived(spark, warehouse, feed):
    jobs.enrol_listeners(warehouse, cursors(spark, 10))
    initial_cursors = rows(warehouse.cursors.read())
    for stop_at in ("raw/plays", "poll_cursors"):
        with stopped_before_commit(stop_at):
            jobs.sync_recent_plays(warehouse, feed)
        assert rows(warehouse.cursors.read()) == initial_cursors
    jobs.sync_recent_plays(warehouse, feed)
    assert len(set(rows(warehouse.recent_plays.read(), "played_at"))) == 50


def test_backfilled_pages_with_colliding_names_are_all_loaded(spark, warehouse):
    simultaneous_plays = [(n, 1, iso(NEWEST), track(f"T{n}")) for n in range(101)]
    assert (
        jobs.backfill_archive(
            warehouse, make_df(spark, schemas.PLAY_FEED, simultaneous_plays)
        )
        == 3
    )
    summary = reload_recent_plays(warehouse, warehouse.play_archive.root)
    assert (summary.n_objects, summary.n_loaded) == (3, 101)


def test_archive_preserves_fields_not_in_schema(spark, warehouse, feed):
    extended_feed = feed.filter("feed_id = 0").withColumns(
        {
            "track": F.col("track").withField("isrc", F.lit("X1")),
            "device": F.lit(None).cast("int"),
        }
    )
    jobs.enrol_listeners(warehouse, cursors(spark, 5))
    assert jobs.sync_recent_plays(warehouse, extended_feed).n_loaded == 1
    ((body,),) = rows(warehouse.play_archive.read(), "body")
    item = {"played_at": iso(NEWEST), "track": track(isrc="X1"), "device": None}
    assert json.loads(body) == {"items": [item]}

"""Poll the feed of recent plays for all listeners at once.

The service returns a listener's plays in pages, newest first. A poll fetches pages until one
reaches the listener's cursor or the payload reaches its size limit, and keeps that last page in
full. The feed is a table here, so pagination uses row numbers and the limit uses a running total.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinledger.functions.documents import encode_json
from spinledger.functions.names import batch_name
from spinledger.functions.times import timestamp_literal, parse_cursor, parse_play_time
from spinledger.operators.joins import skew_join, sparse_join
from spinledger.operators.ordering import (
    SLICE_COLUMN,
    add_preceding_aggregates,
    add_group_position,
    top_per_group,
)
from spinledger.session import checkpoint, write_with_metrics

# Number of plays the service returns per request, and the default payload size limit per poll.
PAGE_SIZE = 50
MAX_POLL_BYTES = 2**30

_PAGES_PER_SLICE = 256


def parse_feed(feed: DataFrame) -> DataFrame:
    """Flatten the feed and drop rows without a valid timestamp.

    `item` holds the original service record: every field except `feed_id` and `listener_id`.
    """
    flattened = feed.select(
        "feed_id", "listener_id", "played_at", "track", _item_struct()
    ).selectExpr(
        "feed_id",
        "listener_id",
        "played_at",
        "track.id AS track_id",
        "track.name AS track_name",
        "get(track.artists, 0).name AS artist_name",
        "zeroifnull(array_size(track.artists)) AS n_artists",
        "item",
    )
    return (
        flattened.withColumn("played_at", parse_play_time(F.col("played_at")))
        .dropna(subset="played_at")
        .withColumn("played_ms", F.unix_millis("played_at"))
    )


def assign_pages(
    plays: DataFrame, columns: Sequence[str], page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate plays per listener, keeping `columns` and adding `position`, `page`, `last_page`."""
    projected = plays.select("listener_id", "played_at", "feed_id", *columns)
    return add_group_position(projected, ["listener_id"], _newest_first()).selectExpr(
        "*",
        f"position DIV {page_size} AS page",
        f"(group_size - 1) DIV {page_size} AS last_page",
    )


def get_page_cursors(
    feed: DataFrame, before: datetime, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate backwards from `before` and return each page's oldest play (the next cursor)."""
    plays = parse_feed(feed).filter(F.col("played_at") < timestamp_literal(before))
    name_columns = ("track_name", "artist_name")
    return (
        assign_pages(plays, name_columns, page_size)
        .groupBy("listener_id", "page")
        .agg(
            *_page_aggregates(),
            F.max_by(F.struct(*name_columns), "position").alias("oldest"),
        )
        .withColumn("oldest_track", F.col("oldest.track_name"))
        .withColumn("oldest_artist", F.col("oldest.artist_name"))
        .drop("oldest")
    )


def get_capped_pages(
    feed: DataFrame, max_bytes: int = MAX_POLL_BYTES, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each listener's page sizes up to the size limit, with a truncation flag."""
    sized_plays = parse_feed(feed).withColumn(
        "n_bytes", F.octet_length(encode_json(F.col("item")))
    )
    pages = (
        assign_pages(sized_plays, ["n_bytes"], page_size)
        .groupBy("listener_id", "page", "last_page")
        .agg(F.count("*").alias("n_plays"), F.sum("n_bytes").alias("page_bytes"))
    )
    # The size limit bounds the number of pages in each window partition.
    last_fetched_page = F.max("page").over(Window.partitionBy("listener_id"))
    is_truncated = (last_fetched_page < F.col("last_page")).alias("cut_short")
    return cap_by_bytes(pages, max_bytes).select(
        "listener_id", "page", "n_plays", "page_bytes", "total_bytes", is_truncated
    )


def cap_by_bytes(pages: DataFrame, max_bytes: int) -> DataFrame:
    """Keep each listener's pages up to and including the first with `total_bytes >= max_bytes`."""
    sliced = pages.selectExpr("*", f"page DIV {_PAGES_PER_SLICE} AS {SLICE_COLUMN}")
    page_bytes = F.col("page_bytes")
    bytes_before = F.col("bytes_before")
    return (
        add_preceding_aggregates(
            sliced, ["listener_id"], ["page"], sums={"bytes_before": page_bytes}
        )
        .filter((bytes_before < max_bytes) | (F.col("page") == 0))
        .select(*pages.columns, (bytes_before + page_bytes).alias("total_bytes"))
    )


def pack_pages(
    feed: DataFrame, paginated: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Serialize each page's items into one `{"items": [...]}` body and add page statistics.

    Pagination sorts only the narrow key columns, so the full items are joined back here.
    """
    sorted_items = F.expr("sort_array(collect_list(struct(position, item))).item")
    body = F.concat(F.lit('{"items":['), F.array_join(sorted_items, ","), F.lit("]}"))
    return (
        sparse_join(feed.select("feed_id", _item_struct()), paginated, ["feed_id"])
        .withColumn("item", encode_json(F.col("item")))
        .groupBy("listener_id", "page", "last_page", *extra_keys)
        .agg(
            *_page_aggregates(),
            F.sum(F.octet_length("item")).alias("page_bytes"),
            body.alias("body"),
        )
    )


def to_batch_objects(pages: DataFrame, epoch_ms_column: str, run_id: str) -> DataFrame:
    """Convert serialized pages to raw objects named after the timestamp in `epoch_ms_column`.

    Names are not unique, so each page of each run gets a folder: `<listener>/<run>/<page>/<name>`.
    """
    file_name = batch_name(F.timestamp_millis(epoch_ms_column))
    return pages.select(
        F.concat_ws("/", "listener_id", F.lit(run_id), "page", file_name).alias(
            "object_key"
        ),
        "listener_id",
        F.current_timestamp().alias("landed_at"),
        "body",
    )


def start_cursor(restart: bool = False) -> Column:
    """Return the saved cursor, or the initial cursor on a restart. Null if invalid."""
    return parse_cursor("starting_ms" if restart else "current_ms")


def extract_since(feed: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return only the plays newer than each listener's saved cursor, with no page overlap."""
    new_plays = _join_start_cursors(feed, cursors, restart=False).filter(
        "played_ms > cursor_ms"
    )
    return new_plays.select(
        "feed_id",
        "listener_id",
        "played_at",
        "played_ms",
        "track_id",
        "track_name",
        "artist_name",
    )


def poll_feed(
    feed: DataFrame,
    cursors: DataFrame,
    restart: bool = False,
    max_bytes: int = MAX_POLL_BYTES,
    page_size: int = PAGE_SIZE,
    with_bodies: bool = True,
) -> DataFrame:
    """Run one poll for every listener with a valid cursor and return the serialized pages.

    `cut_short` flags the page at which the size limit truncated a poll.
    """
    plays = _join_start_cursors(feed, cursors, restart)
    is_new = F.col("played_ms") > F.col("cursor_ms")
    # At most one page of older plays can be fetched; the rest are never shuffled.
    overlap = top_per_group(
        plays.filter(~is_new), ["listener_id"], _newest_first(), page_size, "nth"
    )
    candidates = plays.filter(is_new).unionByName(overlap, allowMissingColumns=True)
    # The n-th older play is fetched if it is on the same page as the first, n - 1 rows earlier.
    fetched = assign_pages(candidates, ["cursor_ms", "nth"], page_size).filter(
        f"nth IS NULL OR nth - 1 <= position % {page_size}"
    )
    pages = pack_pages(feed, fetched, ["cursor_ms"])
    pages, metrics = write_with_metrics(
        checkpoint,
        pages if with_bodies else pages.drop("body"),
        n_bytes=F.sum("page_bytes"),
    )
    if (metrics["n_bytes"] or 0) < max_bytes:
        return pages.withColumn("cut_short", F.lit(False))

    cutoff_pages = (
        cap_by_bytes(pages.select("listener_id", "page", "page_bytes"), max_bytes)
        .filter(F.col("total_bytes") >= max_bytes)
        .selectExpr("listener_id", "page AS capped_at")
    )
    is_truncated = F.expr(
        "page <=> capped_at AND page < last_page AND oldest_ms > cursor_ms"
    )
    return (
        skew_join(pages, cutoff_pages, ["listener_id"], spread_by=["page"])
        .filter("capped_at IS NULL OR page <= capped_at")
        .select(*pages.columns, is_truncated.alias("cut_short"))
    )


def build_initial_state(cursors: DataFrame) -> DataFrame:
    """Build the poller's initial state from `cursors`."""
    null_columns = dict.fromkeys(
        ("polled_from_ms", "high_water_ms"), F.lit(None).cast("bigint")
    )
    defaults = {
        "saved_ms": start_cursor(),
        "n_fetched": F.lit(0),
        "cut_short": F.lit(False),
    }
    return cursors.withColumns(null_columns | defaults)


def advance_cursors(
    state: DataFrame, pages: DataFrame, restart: bool = False
) -> DataFrame:
    """Return every listener's updated state after the poll that fetched `pages`.

    The saved cursor is set to the oldest timestamp fetched, so the next poll overlaps this one
    and picks up late-arriving plays. `high_water_ms` is the latest timestamp seen and never
    decreases. The cursor is unchanged for listeners with no fetched plays.
    """
    poll_stats = pages.groupBy("listener_id").agg(
        F.sum("n_plays").alias("n_plays"),
        F.min("oldest_ms").alias("oldest_ms"),
        F.max("newest_ms").alias("newest_ms"),
        F.max("cut_short").alias("capped"),
    )
    # Cursor strings are unsigned, so timestamps before 1970 are clamped to 0.
    next_cursor = F.when(F.col("oldest_ms") < 0, "0").otherwise(
        F.col("oldest_ms").cast("string")
    )
    updates = {
        "current_ms": F.coalesce(next_cursor, "current_ms"),
        "polled_from_ms": start_cursor(restart),
        "n_fetched": F.zeroifnull("n_plays"),
        "saved_ms": F.coalesce("oldest_ms", start_cursor()),
        "high_water_ms": F.greatest(
            "high_water_ms", start_cursor(restart), "newest_ms"
        ),
        "cut_short": F.coalesce("capped", F.lit(False)),
    }
    return (
        state.join(poll_stats, "listener_id", "left")
        .withColumns(updates)
        .select(state.columns)
    )


def _item_struct() -> Column:
    return F.struct("*").dropFields("feed_id", "listener_id").alias("item")


def _newest_first() -> list[Column]:
    return [F.desc("played_at"), F.asc("feed_id")]


def _page_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_plays"),
        F.unix_millis(F.max("played_at")).alias("newest_ms"),
        F.unix_millis(F.min("played_at")).alias("oldest_ms"),
    ]


def _join_start_cursors(
    feed: DataFrame, cursors: DataFrame, restart: bool
) -> DataFrame:
    start_cursors = cursors.select(
        "listener_id", start_cursor(restart).alias("cursor_ms")
    ).dropna()
    return skew_join(
        parse_feed(feed),
        start_cursors,
        ["listener_id"],
        spread_by=["feed_id"],
        how="inner",
    )

"""Streaming aggregations over polled plays.

Overlapping polls deliver duplicate plays. Aggregations that count plays deduplicate against a
ledger of those already counted. The aggregate is written before the ledger, so a batch replayed
after a failure between the two writes finds the same new plays and only updates the ledger.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.times import to_microseconds, truncate_to_utc_hour
from spinledger.operators.history import filter_dated_plays
from spinledger.operators.joins import prefilter_by_keys, anti_join
from spinledger.operators.ordering import SLICE_COLUMN, time_slice
from spinledger.operators.sessions import SESSION_GAP, merge_sessions, micros_between
from spinledger.plans.reading import read_matching_hours
from spinledger.plans.warehouse import Warehouse
from spinledger.session import cached
from spinledger.sources.layout import Layout, by_key, by_time
from spinledger.sources.table import BatchId, Table
from spinledger.streaming.runner import TableStream

LATE_AFTER = timedelta(hours=24)

# Sessions longer than this are partitioned separately. That bounds the range of end-date
# partitions to scan for the other sessions near a given play.
LONG_SESSION = timedelta(hours=8)

PLAY_LEDGER = "listener_id bigint, played_at timestamp"
TRACK_COUNTS = """
    track_id string, play_count bigint, first_played_at timestamp, last_played_at timestamp"""
HOURLY_ACTIVITY = """
    hour_start timestamp, n_rows bigint, n_plays bigint, n_listeners bigint, n_late_rows bigint"""
SESSIONS = (
    "listener_id bigint, started_at timestamp, ended_at timestamp, n_plays bigint"
)
LATEST_PLAYS = """
    listener_id bigint, played_at timestamp, track_id string, track_name string,
    artist_name string, high_water_ms bigint, last_loaded_at timestamp"""

_LISTENER_HOUR_KEYS = ["listener_id", "hour_start"]


def live_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return the aggregate tables and their ledgers, keyed by path under `live/`.

    Every batch reads ledgers and sessions, so they are partitioned by day regardless of the
    warehouse's partition period.
    """
    ledger_layout = by_time("played_at", "day").by_listener(warehouse.listener_buckets)
    buckets = warehouse.buckets
    specs = {
        "track_play_counts": (TRACK_COUNTS, by_key("track_id", buckets)),
        "hourly_activity": (HOURLY_ACTIVITY, by_time("hour_start", "month")),
        "sessions": (SESSIONS, _session_layout(warehouse)),
        "latest_plays": (LATEST_PLAYS, by_key("listener_id", buckets)),
        "ledgers/track_play_counts": (f"{PLAY_LEDGER}, track_id string", ledger_layout),
        "ledgers/hourly_activity": (PLAY_LEDGER, ledger_layout),
        "ledgers/sessions": (PLAY_LEDGER, ledger_layout),
    }
    return {
        name: warehouse.table(f"live/{name}", *spec) for name, spec in specs.items()
    }


def track_play_counts(warehouse: Warehouse, plays: DataFrame) -> TableStream:
    """Maintain each track's distinct play count and its first and last play timestamps."""
    counts, ledger = _get_table_and_ledger(warehouse, "track_play_counts")

    def aggregate_by_track(df: DataFrame) -> DataFrame:
        return df.groupBy("track_id").agg(
            F.sum("play_count").alias("play_count"),
            F.min("first_played_at").alias("first_played_at"),
            F.max("last_played_at").alias("last_played_at"),
        )

    def process_batch(rows: DataFrame, batch: BatchId) -> None:
        with _deduplicate_against_ledger(ledger, rows, batch) as (new_plays, _):
            play_ts = F.col("played_at")
            metrics = {
                "play_count": F.lit(1),
                "first_played_at": play_ts,
                "last_played_at": play_ts,
            }
            counts.merge(new_plays.withColumns(metrics), aggregate_by_track, batch)

    return TableStream("count", plays, process_batch, counts, [ledger])


def hourly_activity(
    warehouse: Warehouse, plays: DataFrame, late_after: timedelta = LATE_AFTER
) -> TableStream:
    """Maintain exact row, distinct play, distinct listener and late row counts per event hour."""
    hourly_table, ledger = _get_table_and_ledger(warehouse, "hourly_activity")
    hour = truncate_to_utc_hour("played_at").alias("hour_start")

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        measures = (
            F.zeroifnull(F.sum(c)).alias(c) for c in df.columns if c != "hour_start"
        )
        return df.groupBy("hour_start").agg(*measures)

    def process_batch(rows: DataFrame, batch: BatchId) -> None:
        is_late = micros_between("played_at", "loaded_at") > to_microseconds(late_after)
        row_increments = filter_dated_plays(rows).select(
            hour, F.lit(1).alias("n_rows"), is_late.cast("int").alias("n_late_rows")
        )
        with _deduplicate_against_ledger(ledger, rows, batch) as (
            new_plays,
            existing_plays,
        ):
            listener_hours = new_plays.select(hour, "listener_id").distinct()
            new_listener_hours = listener_hours.join(
                existing_plays.select(_LISTENER_HOUR_KEYS).distinct(),
                _LISTENER_HOUR_KEYS,
                "left_anti",
            )
            increments = [
                row_increments,
                new_plays.select(hour, F.lit(1).alias("n_plays")),
                new_listener_hours.select("hour_start", F.lit(1).alias("n_listeners")),
            ]
            unioned = reduce(
                lambda a, b: a.unionByName(b, allowMissingColumns=True), increments
            )
            with cached(aggregate_by_hour(unioned)) as hourly_counts:
                hourly_table.merge(hourly_counts, aggregate_by_hour, batch)

    return TableStream("count", plays, process_batch, hourly_table, [ledger])


def listening_sessions(
    warehouse: Warehouse, plays: DataFrame, gap: timedelta = SESSION_GAP
) -> TableStream:
    """Incrementally sessionize plays per listener. A late play can extend or merge sessions."""
    sessions, ledger = _get_table_and_ledger(warehouse, "sessions")

    def process_batch(rows: DataFrame, batch: BatchId) -> None:
        with _deduplicate_against_ledger(ledger, rows, batch) as (new_plays, _):
            play_ts = F.col("played_at")
            new_sessions = new_plays.withColumns(
                {"started_at": play_ts, "ended_at": play_ts, "n_plays": F.lit(1)}
            )
            with cached(_read_nearby_sessions(sessions, new_plays, gap)) as affected:
                partitions = sessions.partitions_of(affected)
                join_keys = ["listener_id", "started_at"]
                unchanged = anti_join(
                    sessions.read(partitions), affected, join_keys, partitions.total()
                )
                merged = merge_sessions(
                    affected.unionByName(sessions.conform(new_sessions)), gap
                )
                sessions.replace_partitions(
                    unchanged.unionByName(merged), partitions, batch
                )

    return TableStream("sessionize", plays, process_batch, sessions, [ledger])


def latest_plays(warehouse: Warehouse, plays: DataFrame) -> TableStream:
    """Maintain each listener's latest play and load time. Late rows never replace newer values."""
    latest_table = live_tables(warehouse)["latest_plays"]
    tiebreakers = ("track_id", "track_name", "artist_name")

    def get_latest_per_listener(df: DataFrame) -> DataFrame:
        nulls_last = (
            expr
            for c in tiebreakers
            for expr in (F.isnull(c).alias(f"no_{c}"), F.col(c))
        )
        sort_key = F.struct(
            -F.unix_micros("played_at"), *nulls_last, "played_at", "high_water_ms"
        )
        return (
            df.groupBy("listener_id")
            .agg(
                F.min(sort_key).alias("play"),
                F.max("last_loaded_at").alias("last_loaded_at"),
            )
            .select("listener_id", "play.*", "last_loaded_at")
        )

    def process_batch(rows: DataFrame, batch: BatchId) -> None:
        high_water_marks = {
            "high_water_ms": F.unix_millis("played_at"),
            "last_loaded_at": F.col("loaded_at"),
        }
        latest_table.merge(
            filter_dated_plays(rows).withColumns(high_water_marks),
            get_latest_per_listener,
            batch,
        )

    return TableStream("follow", plays, process_batch, latest_table)


def _get_table_and_ledger(warehouse: Warehouse, name: str) -> tuple[Table, Table]:
    tables = live_tables(warehouse)
    return tables[name], tables[f"ledgers/{name}"]


def _session_layout(warehouse: Warehouse) -> Layout:
    by_end = by_time("ended_at", "day")
    is_long = micros_between("started_at", "ended_at") > to_microseconds(LONG_SESSION)
    partition = F.when(is_long, "long").otherwise(by_end.partition)
    layout = replace(
        by_end, name=f"{by_end.name} unless over {LONG_SESSION}", partition=partition
    )
    return layout.by_listener(warehouse.listener_buckets)


@contextmanager
def _deduplicate_against_ledger(
    ledger: Table, rows: DataFrame, batch: BatchId
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the batch's distinct plays not yet in the ledger, and the related ledger entries.

    The latter include every entry that shares a listener and `hour_start` with a play in the batch.
    The new plays are appended to the ledger only after the `with` block succeeds.
    """
    join_keys = ledger.schema.names
    hour_col = {"hour_start": truncate_to_utc_hour("played_at")}
    plays = rows.select(join_keys).dropna()
    candidates, n_plays = read_matching_hours(ledger, plays)
    existing_plays = prefilter_by_keys(
        candidates.withColumns(hour_col),
        plays.withColumns(hour_col),
        _LISTENER_HOUR_KEYS,
        n_plays,
    )
    with cached(
        plays.distinct().join(existing_plays, join_keys, "left_anti")
    ) as new_plays:
        yield new_plays, existing_plays
        ledger.append(new_plays, batch)


def _read_nearby_sessions(
    sessions: Table, plays: DataFrame, gap: timedelta
) -> DataFrame:
    """Return a superset of the stored sessions within `gap` of one of their listener's `plays`.

    Such a session either exceeds `LONG_SESSION`, or ends between `gap` before the play and
    `gap + LONG_SESSION` after it. All other partitions are pruned.
    """
    min_offset = -to_microseconds(gap)
    max_offset = to_microseconds(gap + LONG_SESSION)
    offsets = [
        *range(min_offset, max_offset, to_microseconds(timedelta(days=1))),
        max_offset,
    ]
    times = [
        F.timestamp_micros(F.unix_micros("played_at") + offset) for offset in offsets
    ]
    spans = [
        *zip(times, times),
        (times[0], F.timestamp_micros(F.unix_micros(times[-1]) + 1)),
    ]
    candidates = F.array(
        *(F.struct(a.alias("started_at"), b.alias("ended_at")) for a, b in spans)
    )
    partitions = sessions.partitions_of(
        plays.select("listener_id", F.inline(candidates))
    )

    session_slices = F.sequence(
        time_slice("started_at", -gap), time_slice("ended_at", gap)
    )
    play_slices = plays.select(
        "listener_id", time_slice("played_at").alias(SLICE_COLUMN)
    ).distinct()
    return (
        sessions.read(partitions)
        .withColumn(SLICE_COLUMN, F.explode(session_slices))
        .join(play_slices, ["listener_id", SLICE_COLUMN], "left_semi")
        .drop(SLICE_COLUMN)
        .distinct()
    )

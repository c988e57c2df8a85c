"""Merge exported and polled plays into a history with one row per listener and timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinledger.operators.joins import skew_join
from spinledger.operators.ordering import first_per_group
from spinledger.operators.skew import is_crowded

# The `source` values for exported and polled plays.
HISTORICAL = "historical"
CURRENT = "current"

# The timestamp comes first because Spark's sort is fastest when its leading key is nearly unique.
PLAY_KEY = ("played_at", "listener_id")

# Ties within one source are broken by these columns in order, ascending with nulls last.
TIE_BREAK_COLUMNS = ("track_id", "track_name", "artist_name", "album_name", "skipped")

HISTORY_COLUMNS = (
    "listener_id",
    "played_at",
    "track_name",
    "artist_name",
    "album_name",
    "track_id",
    "skipped",
    "source",
)


def build_exported_candidates(exported: DataFrame) -> DataFrame:
    """Convert exported plays to history rows, dropping those without an artist (e.g. podcasts)."""
    music_plays = exported.filter(F.col("artist_name").isNotNull())
    return music_plays.withColumn("source", F.lit(HISTORICAL)).select(*HISTORY_COLUMNS)


def build_polled_candidates(polled: DataFrame) -> DataFrame:
    """Convert polled plays to history rows. `skipped` is null because polling does not report it."""
    defaults = {"skipped": F.lit(None).cast("boolean"), "source": F.lit(CURRENT)}
    return polled.withColumns(defaults).select(*HISTORY_COLUMNS)


def union_sources(exported: DataFrame, polled: DataFrame) -> DataFrame:
    """Union the candidate history rows from both sources, without deduplicating."""
    return build_exported_candidates(exported).unionByName(
        build_polled_candidates(polled)
    )


def dedupe_by_precedence(
    candidates: DataFrame, columns: Sequence[str] = TIE_BREAK_COLUMNS
) -> DataFrame:
    """Keep one row per listener and timestamp, treating null timestamps as equal.

    The result has the key, `source` and `columns`. Tie-break columns after the last requested
    one cannot affect the result, so they are neither read nor shuffled.
    """
    if not columns:
        source = F.when(F.bool_or(F.col("source") == HISTORICAL), HISTORICAL).otherwise(
            CURRENT
        )
        return candidates.groupBy("listener_id", "played_at").agg(
            source.alias("source")
        )
    tie_breakers = TIE_BREAK_COLUMNS[: max(map(TIE_BREAK_COLUMNS.index, columns)) + 1]
    deduped = first_per_group(candidates, PLAY_KEY, _precedence_order(tie_breakers))
    return deduped.select(
        *(c for c in HISTORY_COLUMNS if c in columns or c not in TIE_BREAK_COLUMNS)
    )


def dedupe_and_range_partition(
    candidates: DataFrame, partition_expr: Column
) -> DataFrame:
    """Deduplicate by precedence and range-partition by `partition_expr` and time, newest first.

    The range shuffle also co-locates duplicates, so one shuffle does both. Only hot keys with
    too many rows for one task are deduplicated beforehand, within their input partitions.
    """
    partitioned = _range_partition(_dedupe_hot_keys(candidates), partition_expr)
    return first_per_group(
        partitioned, [*PLAY_KEY, "_label"], _precedence_order(TIE_BREAK_COLUMNS)
    ).drop("_label")


def merge_history(
    exported: DataFrame, polled: DataFrame, columns: Sequence[str] = TIE_BREAK_COLUMNS
) -> DataFrame:
    """Merge and deduplicate both sources, giving precedence to exported plays."""
    return dedupe_by_precedence(union_sources(exported, polled), columns)


def build_history_sql(exported_table: str, polled_table: str) -> str:
    """Build the Spark SQL equivalent of `merge_history` over two tables, for use in a view."""
    shared_columns = ", ".join(
        c for c in HISTORY_COLUMNS if c not in ("skipped", "source")
    )
    tie_break_order = ", ".join(f"{column} NULLS LAST" for column in TIE_BREAK_COLUMNS)
    return f"""
        SELECT {", ".join(HISTORY_COLUMNS)}
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY {", ".join(PLAY_KEY)} ORDER BY source DESC, {tie_break_order}) AS place
            FROM (
                SELECT {shared_columns}, skipped, '{HISTORICAL}' AS source
                FROM {exported_table} WHERE artist_name IS NOT NULL
                UNION ALL
                SELECT {shared_columns}, NULL, '{CURRENT}' FROM {polled_table}))
        WHERE place = 1"""


def filter_dated_plays(plays: DataFrame) -> DataFrame:
    """Return the plays with a non-null `played_at`."""
    return plays.filter(F.col("played_at").isNotNull())


def history_changes(
    existing: DataFrame, incoming: DataFrame, partition_expr: Column
) -> DataFrame:
    """Return the `incoming` rows to upsert into the history, with their `change_type`.

    A key's highest-precedence incoming row is 'inserted' if the key is new and 'replaced' if it
    outranks the existing row. As in `dedupe_and_range_partition`, one shuffle handles both
    deduplication and range partitioning.
    """
    candidates = existing.withColumn("arrived", F.lit(False))
    candidates = candidates.unionByName(
        _dedupe_hot_keys(incoming).withColumn("arrived", F.lit(True))
    )
    rank_window = Window.partitionBy(*PLAY_KEY, "_label").orderBy(
        *_precedence_order(TIE_BREAK_COLUMNS), "arrived"
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_key = F.min("arrived").over(full_window)
    return (
        _range_partition(candidates, partition_expr)
        .withColumns(
            {
                "wins": F.row_number().over(rank_window) == 1,
                "change_type": F.when(is_new_key, "inserted").otherwise("replaced"),
            }
        )
        .filter(F.col("wins") & F.col("arrived"))
        .select(*HISTORY_COLUMNS, "change_type")
    )


def compare_histories(
    before: DataFrame, after: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Count each listener's plays: before and after an update, replaced, and with track metadata.

    Old and new versions of a play are compared by a 64-bit hash to avoid shuffling name columns.
    """
    compared_columns = (*TIE_BREAK_COLUMNS, "source")
    # xxhash64 skips nulls, so include a null flag for each column.
    row_hash = F.xxhash64(*compared_columns, *map(F.isnull, compared_columns))
    time_key = F.struct("played_at").alias("instant")
    new_hashes = after.select("listener_id", time_key, row_hash.alias("new"))
    old_hashes = before.select("listener_id", time_key, row_hash.alias("old"))
    change_counts = (
        new_hashes.join(old_hashes, ["listener_id", "instant"], "left")
        .groupBy("listener_id")
        .agg(
            F.count("old").alias("n_before"),
            F.count("*").alias("n_after"),
            F.count_if(F.col("old") != F.col("new")).alias("n_replaced"),
        )
    )
    known_tracks = tracks.select("track_id", F.lit(True).alias("is_described")).dropna()
    metadata_coverage = (
        skew_join(after, known_tracks, ["track_id"], PLAY_KEY)
        .groupBy(F.col("listener_id").alias("listener"))
        .agg(
            F.count("is_described").alias("n_described"),
            F.max("played_at").alias("newest_play"),
        )
    )
    return change_counts.join(
        metadata_coverage, F.expr("listener_id <=> listener")
    ).drop("listener")


def _dedupe_hot_keys(candidates: DataFrame) -> DataFrame:
    """Deduplicate the keys with too many rows for one task, leaving other rows unchanged."""
    is_hot_key = is_crowded(candidates, PLAY_KEY)
    if is_hot_key is None:
        return candidates
    return candidates.filter(~is_hot_key).unionByName(
        dedupe_by_precedence(candidates.filter(is_hot_key))
    )


def _range_partition(plays: DataFrame, partition_expr: Column) -> DataFrame:
    return plays.withColumn("_label", partition_expr).repartitionByRange(
        F.desc("_label"), F.desc("played_at"), "listener_id"
    )


def _precedence_order(tie_breakers: Sequence[str]) -> list[Column]:
    """Order by `source` descending, so 'historical' precedes 'current', then by `tie_breakers`."""
    return [F.desc("source"), *map(F.asc_nulls_last, tie_breakers)]

"""Skew-aware joins, for data in which one key holds a large share of the rows.

Spark's own skew handling needs a fresh shuffle on both sides of a join, so it does not apply
when one side has just been grouped by the join key, as every dimension here has.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from spinledger.functions.documents import encode_json
from spinledger.operators.ordering import (
    SLICE_COLUMN,
    add_preceding_aggregates,
    time_slice,
    top_per_group,
)
from spinledger.session import checkpoint, write_with_metrics, shuffle_partitions

# Maximum size of a broadcast.
BROADCAST_BYTES = 64 * 2**20

# Maximum number of states per key for which `as_of_join` uses an array lookup.
MAX_LISTED_STATES = 32

# Target rows per salt bucket. A key with more rows than this is considered hot.
ROWS_PER_SALT = 1_000

# Every key outside the hottest 10,000 holds less than 0.01% of the rows and needs no salting.
MAX_HOT_KEYS = 10_000

_SALT = "_salt"

# Estimated size of a fixed-width key in a hash table, including its null flag and overhead.
_BYTES_PER_KEY = 40

# A key sets this many bits in one 64-bit word of a Bloom filter.
_BITS_PER_KEY = 3


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
    like: DataFrame | None = None,
) -> DataFrame:
    """Left- or inner-join skewed `facts` to a `dimension` with few rows per key.

    The dimension is materialized once and broadcast if it fits in `broadcast_bytes`, unless the
    session disables broadcast joins. Otherwise, the fact rows of hot keys are salted by a hash of
    `spread_by`, and only those keys' dimension rows are replicated for each salt. Pass `like` to
    detect hot keys in a DataFrame that has similar keys to `facts` and is cheaper to read.
    """
    dimension, n_bytes = _materialize_with_size(dimension)
    if _can_broadcast(facts, n_bytes, broadcast_bytes):
        return facts.join(F.broadcast(dimension), list(keys), how)

    hot_keys = F.broadcast(
        _hot_keys(facts if like is None else like, keys, rows_per_salt)
    )

    def add_salt(rows: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        with_salt_counts = rows.withColumn("_hash", F.xxhash64(*keys)).join(
            hot_keys, "_hash", "left"
        )
        return with_salt_counts.select(
            *rows.columns, salt_fn(F.coalesce("_salts", F.lit(1))).alias(_SALT)
        )

    salted_facts = add_salt(
        facts, lambda n_salts: F.pmod(F.xxhash64(*spread_by), n_salts)
    )
    salted_dimension = add_salt(
        dimension, lambda n_salts: F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted_dimension = _hint_shuffle_join(salted_dimension, n_bytes, broadcast_bytes)
    return salted_facts.join(salted_dimension, [*keys, _SALT], how).drop(_SALT)


def prepare_join_side(
    rows: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Materialize the smaller side of a join and add a join hint based on its size.

    It is broadcast if it fits in `broadcast_bytes`. Otherwise both sides are reshuffled, which
    lets Spark split skewed partitions.
    """
    rows, n_bytes = _materialize_with_size(rows)
    if _can_broadcast(rows, n_bytes, broadcast_bytes):
        return F.broadcast(rows)
    return _hint_shuffle_join(rows, n_bytes, broadcast_bytes)


def sparse_join(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Inner-, left-, semi- or anti-join large `rows` to `right`, which matches only some of them.

    `right` is materialized once and broadcast if it fits in `broadcast_bytes`. Otherwise, a Bloom
    filter of its keys is broadcast within the same limit, and only the rows that pass it are
    shuffled. The default limit suits about ten million keys; more keys raise the false positive
    rate. With the Bloom filter, a left or anti join reads `rows` twice.
    """
    right, n_bytes = _materialize_with_size(right)
    if _can_broadcast(rows, n_bytes, broadcast_bytes):
        return rows.join(F.broadcast(right), list(keys), how)

    bloom, may_match = _build_bloom_filter(right, keys, min(n_bytes, broadcast_bytes))
    right = _hint_shuffle_join(right, n_bytes, broadcast_bytes)
    joined = rows.join(bloom, may_match, "left_semi").join(right, list(keys), how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        rows.join(bloom, may_match, "left_anti"), allowMissingColumns=True
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **totals: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like a window over `keys` but with groups split across tasks.

    Each total is a pair like `(F.sum, "plays")`, whose function must be able to merge its own
    partial results. Groups are salted by `spread_by`, aggregated in two phases, and joined back
    on key and salt. Keys must not be null. `rows` is read twice.
    """
    salted = rows.withColumn(_SALT, F.pmod(F.xxhash64(*spread_by), _max_salts(rows)))
    group_window = Window.partitionBy(*keys)
    group_totals = (
        salted.groupBy(*keys, _SALT)
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items()))
        .withColumns(
            {
                name: agg_fn(name).over(group_window)
                for name, (agg_fn, _) in totals.items()
            }
        )
    )
    return salted.join(group_totals, [*keys, _SALT]).drop(_SALT)


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_time: str,
    state_time: str,
    max_listed: int = MAX_LISTED_STATES,
) -> DataFrame:
    """Left-join each event to its key's latest state at or before the event time.

    For keys with up to `max_listed` states, the states are joined to the events as a small array.
    For other keys, events and states are unioned and forward-filled, so the work stays linear even
    if a key is hot on both sides. Keys and timestamps must not be null, and states must be unique
    per key and timestamp.
    """
    state = F.struct(
        state_time, *(c for c in states.columns if c not in (key, state_time))
    )
    is_hot_key = F.zeroifnull(F.array_size("_states")) > max_listed
    state_arrays, metrics = write_with_metrics(
        checkpoint,
        top_per_group(states, [key], [state_time], max_listed + 1, "_place")
        .groupBy(key)
        .agg(F.collect_list(state).alias("_states")),
        n_crowded=F.count_if(is_hot_key),
    )
    with_states = skew_join(events, state_arrays, [key], spread_by=events.columns)
    latest_state = F.array_max(
        F.filter("_states", lambda s: s[state_time] <= F.col(event_time))
    )
    joined = with_states.filter(~is_hot_key).select(
        *events.columns, latest_state.alias("_latest")
    )

    if metrics["n_crowded"]:
        hot_keys = state_arrays.filter(is_hot_key).select(key)
        hot_key_states = skew_join(states, hot_keys, [key], [state_time], "inner")
        filled = _forward_fill_states(
            with_states.filter(is_hot_key).select(
                *events.columns, F.col(event_time).alias("_at")
            ),
            hot_key_states.select(
                key, F.col(state_time).alias("_at"), state.alias("_state")
            ),
            key,
        )
        joined = joined.unionByName(filled.select(joined.columns))
    return joined.select(*events.columns, "_latest.*")


def prefilter_by_keys(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], max_right_rows: int
) -> DataFrame:
    """Filter `rows` to the keys in `right` before a join, if those keys can be broadcast.

    `right` has at most `max_right_rows` rows. Keys are numeric or temporal; matching is null-safe.
    """
    if not _can_broadcast(rows, max_right_rows * len(keys) * _BYTES_PER_KEY):
        return rows
    return _filter_by_keys(rows, right, keys, "left_semi", broadcast=True)


def prefilter_with_bloom_fallback(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], max_right_rows: int
) -> DataFrame:
    """Apply `prefilter_by_keys`, or a Bloom filter if there are too many keys to broadcast."""
    if _can_broadcast(rows, max_right_rows * len(keys) * _BYTES_PER_KEY):
        return prefilter_by_keys(rows, right, keys, max_right_rows)
    return _split_by_keys(rows, right, keys, max_right_rows)[0]


def anti_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], max_right_rows: int
) -> DataFrame:
    """Return the rows whose keys are not in `right`. See `prefilter_by_keys` for the arguments.

    If there are too many keys to broadcast, only the rows that pass a Bloom filter are shuffled.
    """
    if _can_broadcast(rows, max_right_rows * len(keys) * _BYTES_PER_KEY):
        return _filter_by_keys(rows, right, keys, "left_anti", broadcast=True)
    possible_matches, unmatched = _split_by_keys(rows, right, keys, max_right_rows)
    return unmatched.union(
        _filter_by_keys(possible_matches, right, keys, "left_anti", broadcast=False)
    )


def _forward_fill_states(events: DataFrame, states: DataFrame, key: str) -> DataFrame:
    """Set each event's `_latest` to its key's most recent `_state` at or before `_at`."""
    timeline = events.unionByName(states, allowMissingColumns=True)
    is_event = F.col("_state").isNull()
    filled = add_preceding_aggregates(
        timeline.withColumn(SLICE_COLUMN, time_slice("_at")),
        [key],
        ["_at", is_event],
        maxima={"_latest": F.col("_state")},
    )
    return filled.filter(is_event)


def _filter_by_keys(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], how: str, broadcast: bool
) -> DataFrame:
    right_keys = right.select(*(F.col(key).alias(f"_other_{key}") for key in keys))
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys)
    )
    return rows.join(
        F.broadcast(right_keys) if broadcast else right_keys, join_condition, how
    )


def _split_by_keys(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], max_right_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches with a Bloom filter of `right`."""
    # Cast the keys first: equal values only have equal hashes if their types match.
    right_keys = right.select(
        *(F.col(k).try_cast(rows.schema[k].dataType).alias(k) for k in keys)
    )
    bloom, may_match = _build_bloom_filter(
        right_keys, keys, min(max_right_rows * 8, BROADCAST_BYTES)
    )
    return rows.join(bloom, may_match, "left_semi"), rows.join(
        bloom, may_match, "left_anti"
    )


def _build_bloom_filter(
    rows: DataFrame, keys: Sequence[str], n_bytes: int
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of `keys`, sized to `n_bytes`, and its join condition."""
    word_index, mask = _bloom_word_and_mask(keys, max(n_bytes // _BYTES_PER_KEY, 1))
    bloom = F.broadcast(
        rows.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return bloom, (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )


def _bloom_word_and_mask(keys: Sequence[str], n_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a row's keys."""
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, position) for position in bit_positions)
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words
    return word_index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    row_bytes = reduce(add, map(_estimate_field_bytes, rows.schema))
    rows, metrics = write_with_metrics(
        checkpoint, rows, n_bytes=F.zeroifnull(F.sum(row_bytes))
    )
    return rows, metrics["n_bytes"]


def _hint_shuffle_join(rows: DataFrame, n_bytes: int, max_task_bytes: int) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting if a partition fits in a task, else sort-merge."""
    fits_in_task = n_bytes / shuffle_partitions(rows.sparkSession) <= max_task_bytes
    return rows.hint("shuffle_hash" if fits_in_task else "merge")


def _can_broadcast(
    rows: DataFrame, n_bytes: int, max_bytes: int = BROADCAST_BYTES
) -> bool:
    """Return whether `n_bytes` is within `max_bytes` and the session allows broadcast joins."""
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return n_bytes <= max_bytes and not threshold.startswith("-")


def _max_salts(rows: DataFrame) -> int:
    """Return a salt count that spreads one key over nearly all tasks despite hash collisions."""
    return 4 * shuffle_partitions(rows.sparkSession)


def _hot_keys(facts: DataFrame, keys: Sequence[str], rows_per_salt: int) -> DataFrame:
    """Return the hash and salt count of each hot key, at most 160 kB in total."""
    n_salts = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(_max_salts(facts)))
    return (
        facts.groupBy(F.xxhash64(*keys).alias("_hash"))
        .count()
        .filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), "_hash")
        .limit(MAX_HOT_KEYS)
        .select("_hash", n_salts.alias("_salts"))
    )


def _estimate_field_bytes(column: StructField) -> Column:
    """Estimate the in-memory size of a column's value in bytes."""
    if isinstance(column.dataType, (StringType, BinaryType)):
        return 16 + F.zeroifnull(F.octet_length(column.name))
    if isinstance(column.dataType, AtomicType):
        return F.lit(8)
    return 32 + 2 * F.zeroifnull(F.octet_length(encode_json(F.col(column.name))))

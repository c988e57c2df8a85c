"""Hot key detection for data in which nearly all other keys are unique."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.operators.joins import MAX_HOT_KEYS

CROWDED_ROWS = 100_000

_MIN_SAMPLE_HITS = 20


def is_crowded(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for hot keys (about `CROWDED_ROWS` rows or more), or None if none exist.

    Exact counts would shuffle as many rows as the operation being optimized, so keys are counted
    in a small sample. The predicate affects only the query plan, never the results.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        rows.select(key_hash.alias("key"))
        .sample(_MIN_SAMPLE_HITS / CROWDED_ROWS, seed=0)
        .groupBy("key")
        .count()
        .filter(F.col("count") >= _MIN_SAMPLE_HITS)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return key_hash.isin([row.key for row in hot_keys]) if hot_keys else None

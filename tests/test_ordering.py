"""Compare the skew-resistant operators with the equivalent plain windows and joins."""

import random
from bisect import bisect_right
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spinledger.operators import joins, ordering, sessions
from spinledger.session import settings
from tests.builders import make_df, utc
from tests.compare import final_plan, rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.fixture
def skewed(spark):
    """Return 2,000 rows, about half with key 0, containing many duplicate and null values."""
    rng = random.Random(0)
    choice, randrange = rng.choice, rng.randrange
    values = [
        (n, choice([0, randrange(1, 40)]), choice([None, 1, 1, 1, randrange(9)]))
        for n in range(2000)
    ]
    return make_df(spark, "id bigint, key bigint, value bigint", values)


def largest_partition_share(df) -> float:
    sizes = [size for _, size in rows(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_add_global_row_number(skewed):
    order = [F.desc("value"), "id"]
    expected = skewed.withColumn("n", F.row_number().over(Window.orderBy(*order)))
    numbered = ordering.add_global_row_number(skewed, order, "n")
    assert rows(numbered) == rows(expected)
    assert largest_partition_share(numbered) < 0.25


@pytest.mark.parametrize("starts", [[0], [5, 9, 9, 30], range(0, 2_500, 3)])
def test_range_index(spark, starts):
    actual = rows(
        spark.range(2_000).withColumn(
            "index", ordering.range_index(F.col("id"), starts)
        )
    )
    assert actual == [(n, max(bisect_right(starts, n) - 1, 0)) for n in range(2_000)]


def test_add_group_position(skewed):
    key_window = Window.partitionBy("key")
    position = F.row_number().over(key_window.orderBy("value", "id")) - 1
    expected = skewed.select("id", position, F.count("*").over(key_window))
    numbered = ordering.add_group_position(skewed, ["key"], ["value", "id"])
    assert rows(numbered, "id", "position", "group_size") == rows(expected)


def test_add_preceding_aggregates(skewed):
    value = F.col("value")
    window = ordering.preceding_window(["key"], ["id"])
    sliced = ordering.assign_balanced_slices(skewed, ["key", "id"])
    actual = ordering.add_preceding_aggregates(
        sliced,
        ["key"],
        ["id"],
        sums={"total": value},
        maxima={"last": F.struct("id", value)},
    )
    expected = skewed.select(
        "id", F.zeroifnull(F.sum(value).over(window)), F.last(value).over(window)
    )
    assert rows(actual.select("id", "total", "last.value")) == rows(expected)
    assert largest_partition_share(sliced) < 0.25


def test_group_totals(skewed):
    key_window = Window.partitionBy("key")
    actual = joins.with_group_totals(
        skewed, ["key"], ["id"], a=(F.sum, "value"), b=(F.min, "id")
    )
    expected = skewed.select(
        "id", F.sum("value").over(key_window), F.min("id").over(key_window)
    )
    assert rows(actual, "id", "a", "b") == rows(expected)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_broadcasts_dimension_only_within_size_limit(spark, skewed, how):
    dimension = make_df(
        spark, "value bigint, label string", [(1, "a"), (1, "b"), (2, "c"), ()]
    )
    expected = rows(skewed.join(dimension, "value", how))

    broadcast_join = joins.skew_join(skewed, dimension, ["value"], ["id"], how)
    assert rows(broadcast_join) == expected
    assert "_salt" not in final_plan(broadcast_join)

    for limit, strategy in [(50, "ShuffledHashJoin"), (5, "SortMergeJoin")]:
        salted_join = joins.skew_join(
            skewed, dimension, ["value"], ["id"], how, limit, rows_per_salt=20
        )
        assert rows(salted_join) == expected
        assert strategy in final_plan(salted_join)
        assert largest_partition_share(salted_join) < 0.35


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_plain_join_for_any_filter_size(spark, skewed, how):
    right_df = skewed.filter("id % 7 = 0").selectExpr(
        "id", "value", "repeat('x', 50) AS label"
    )
    right_df = right_df.union(right_df.filter("id < 50"))
    expected = rows(skewed.join(right_df, ["id", "value"], how))
    for limit in (joins.BROADCAST_BYTES, 10_000, 1):
        assert (
            rows(joins.sparse_join(skewed, right_df, ["id", "value"], how, limit))
            == expected
        )


def test_sparse_join_filters_before_shuffle(spark):
    right_df = spark.range(0, 100_000, 100)
    joined = joins.sparse_join(
        spark.range(100_000), right_df, ["id"], broadcast_bytes=7_000
    )
    assert len(rows(joined)) == 1_000
    plan = final_plan(joined)
    assert plan.index("Exchange") < plan.index("LeftSemi") < plan.index("Range")


def test_key_filters_are_null_safe_and_broadcast_only_small_key_sets(spark, skewed):
    keys = make_df(spark, "value bigint", [(1,), (None,)])
    matches = F.col("value").isNull() | (F.col("value") == 1)
    assert rows(joins.prefilter_by_keys(skewed, keys, ["value"], 2)) == rows(
        skewed.filter(matches)
    )
    assert joins.prefilter_by_keys(skewed, keys, ["value"], 10**9) is skewed
    for n_keys in (2, 10**9):
        assert rows(joins.anti_join(skewed, keys, ["value"], n_keys)) == rows(
            skewed.filter(~matches)
        )


@pytest.mark.parametrize("max_listed", [0, 1, 2])
def test_as_of_join_returns_latest_state_even_if_null(spark, max_listed):
    day, start = timedelta(days=1), utc("2024-01-01")
    states = [("a", start + day, 1), ("a", start + 5 * day, None), ("b", start, 7)]
    events = [("a", start + n * day) for n in (0, 1, 4, 9)] + [
        ("b", start),
        ("c", start + day),
    ]
    joined = joins.as_of_join(
        make_df(spark, "key string, at timestamp", events),
        make_df(spark, "key string, since timestamp, value int", states),
        "key",
        "at",
        "since",
        max_listed,
    )
    assert [row[2:] for row in rows(joined)] == [
        (None, None),
        (start + day, 1),
        (start + day, 1),
        (start + 5 * day, None),
        (start, 7),
        (None, None),
    ]


def test_session_spans_days_and_splits_one_microsecond_past_gap(spark):
    times = [utc("1969-12-30T00:10") + n * sessions.SESSION_GAP for n in range(200)]
    times.append(times[-1] + sessions.SESSION_GAP + timedelta(microseconds=1))
    plays = make_df(
        spark, "listener_id bigint, played_at timestamp", [(1, time) for time in times]
    )
    assert rows(sessions.number_sessions(plays), "session_no") == [(1,)] * 200 + [(2,)]

    intervals = plays.selectExpr(
        "listener_id",
        "played_at AS started_at",
        "played_at AS ended_at",
        "1 AS n_plays",
    )
    expected = [(1, times[0], times[-2], 200), (1, times[-1], times[-1], 1)]
    assert rows(sessions.merge_sessions(intervals)) == expected

"""Check that sketch estimates stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from spinledger.analytics import sketches
from spinledger.queries import audits, music
from tests.builders import make_df, utc
from tests.compare import rows, run_statement

DATASETS = ["typical", "rough", "empty"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_audience_is_within_error_bounds(spark, datasets, dataset):
    exact = rows(run_statement(datasets[dataset], "exact_audiences"))
    actual = rows(music.approx_audience(spark, datasets[dataset]))
    for estimate, expected in zip(actual, exact, strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_large_audience_deduplicates_listeners_across_months(spark):
    plays = spark.range(300_000).selectExpr(
        "'Harbour' AS artist_name",
        "id % 120000 AS listener_id",
        "timestamp_seconds((id DIV 100000) * 2700000) AS played_at",
    )
    actual = sketches.estimate_audiences(sketches.build_audience_sketches(plays))
    expected = dict.fromkeys(["1970-01", "1970-02", "1970-03"], 100_000) | {
        "all": 120_000
    }
    estimates = dict(rows(actual, "period_label", "approx_listeners"))
    assert estimates == pytest.approx(expected, rel=0.03)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_load_delay_is_within_error_bounds(spark, datasets, dataset):
    exact = rows(run_statement(datasets[dataset], "exact_load_delays"))
    actual = rows(audits.approx_load_delay(spark, datasets[dataset]))
    for row, (source, month, delays) in zip(actual, exact, strict=True):
        assert (*row[:3], row[-1]) == (source, month, len(delays), delays[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:6]):
            assert estimate in delays
            assert bisect_left(delays, estimate) <= (quantile + 0.002) * len(delays) + 1
            assert (
                bisect_right(delays, estimate) >= (quantile - 0.002) * len(delays) - 1
            )


def assert_heavy_tracks(actual, exact_counts: Counter):
    monthly_totals = Counter(month for month, _ in exact_counts.elements())
    estimates = {
        (month, track_id): (n, total) for month, track_id, n, total in rows(actual)
    }
    assert all(
        key in estimates
        for key, n in exact_counts.items()
        if n >= 0.005 * monthly_totals[key[0]]
    )
    for key, (estimate, total) in estimates.items():
        assert total == monthly_totals[key[0]]
        assert exact_counts[key] >= 0.004 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_heavy_tracks_is_within_error_bounds(spark, datasets, dataset):
    exact = rows(run_statement(datasets[dataset], "exact_monthly_track_rows"))
    actual = music.approx_heavy_tracks(spark, datasets[dataset])
    assert_heavy_tracks(
        actual, Counter({(month, track_id): n for month, track_id, n in exact})
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ids = [f"rare {n}" for n in range(8 * sketches.TRACK_COUNTERS)]
    ids += [f"hit {size}" for size in range(300, 600, 10) for _ in range(size)]
    random.Random(0).shuffle(ids)
    played_at = utc("2024-03-01")
    plays = make_df(
        spark, "track_id string, played_at timestamp", [(i, played_at) for i in ids]
    )
    assert_heavy_tracks(
        sketches.find_heavy_hitter_tracks(plays),
        Counter((played_at.date(), i) for i in ids),
    )

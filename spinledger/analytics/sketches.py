"""Approximate aggregations using bounded-size data sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.names import is_known
from spinledger.functions.times import utc_month
from spinledger.operators.history import CURRENT, HISTORICAL, filter_dated_plays

AUDIENCE_SKETCH_SCHEMA = (
    "artist_name string, month_start date, n_rows bigint, listeners binary"
)

# 2^14 registers take about 16 kB and give a 0.8% standard error; far less for a small audience.
AUDIENCE_PRECISION = 14

# The rank error of an approximate percentile is at most 1 / 10,000 of the row count.
DELAY_ACCURACY = 10_000
DELAY_PERCENTILES = (50, 90, 99)

# This many counters keeps the error in a track's count below 0.03% of the month's rows.
TRACK_COUNTERS = 10_000


def build_audience_sketches(plays: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of listeners per artist and month."""
    return (
        filter_dated_plays(plays)
        .filter(is_known("artist_name"))
        .groupBy("artist_name", utc_month("played_at").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("listener_id", AUDIENCE_PRECISION).alias("listeners"),
        )
    )


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Estimate each artist's monthly and overall ('all') distinct listeners from sketches alone."""
    month = F.substring(F.col("month_start").cast("string"), 1, 7)
    monthly = sketches.withColumn("period_label", month).drop("month_start")
    overall = sketches.groupBy("artist_name", F.lit("all").alias("period_label")).agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("listeners").alias("listeners")
    )
    estimate = F.hll_sketch_estimate("listeners").alias("approx_listeners")
    return monthly.unionByName(overall).select(
        "artist_name", "period_label", "n_rows", estimate
    )


def compute_load_delay_percentiles(exported: DataFrame, polled: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay from play to load, per source and load month."""

    def compute_delays(plays: DataFrame, source: str) -> DataFrame:
        return filter_dated_plays(plays).select(
            F.lit(source).alias("source"),
            utc_month("loaded_at").alias("month_start"),
            (F.unix_millis("loaded_at") - F.unix_millis("played_at")).alias("delay"),
        )

    quantiles = F.percentile_approx(
        "delay", [p / 100 for p in DELAY_PERCENTILES], DELAY_ACCURACY
    )
    return (
        compute_delays(exported, HISTORICAL)
        .unionByName(compute_delays(polled, CURRENT))
        .groupBy("source", "month_start")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                quantiles[index].alias(f"p{p}_ms")
                for index, p in enumerate(DELAY_PERCENTILES)
            ),
            F.max("delay").alias("max_ms"),
        )
    )


def find_heavy_hitter_tracks(plays: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find tracks with at least `min_share` of a month's rows, using a frequent-items sketch.

    Counts are estimates. The default returns every track above 0.5% and none below 0.4%.
    """
    top_k = 2 * math.ceil(1 / min_share)
    sketch = F.call_function(
        "approx_top_k", F.col("track_id"), F.lit(top_k), F.lit(TRACK_COUNTERS)
    )
    return (
        filter_dated_plays(plays)
        .filter(is_known("track_id"))
        .groupBy(utc_month("played_at").alias("month_start"))
        .agg(sketch.alias("top"), F.count("*").alias("month_rows"))
        .select(
            "month_start",
            F.inline("top").alias("track_id", "approx_rows"),
            "month_rows",
        )
        .filter(F.col("approx_rows") >= min_share * F.col("month_rows"))
    )

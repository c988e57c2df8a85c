"""Listening activity metrics: sessions, streaks, time-of-day patterns and totals over time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spinledger.functions.names import is_known, null_if_empty
from spinledger.functions.times import hour_of_day, utc_date, utc_month
from spinledger.operators.history import PLAY_KEY, filter_dated_plays
from spinledger.operators.joins import skew_join
from spinledger.operators.ordering import preceding_window
from spinledger.operators.sessions import number_sessions
from spinledger.session import checkpoint

# Earlier timestamps come from a faulty clock, or from epoch seconds parsed as milliseconds.
MIN_COHORT_MONTH = date(2000, 1, 1)

# Maps IANA names missing from the JVM's available zone ids to equivalent supported names.
ZONE_ALIASES = {
    "EST": "America/Panama",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def sessionize_plays(history: DataFrame) -> DataFrame:
    """Aggregate each listener's plays into sessions, splitting on gaps of over 30 minutes."""
    return (
        number_sessions(filter_dated_plays(history))
        .groupBy(
            "listener_id",
            "session_no",
            null_if_empty("artist_name").alias("artist_name"),
        )
        .agg(
            F.min("played_at").alias("started_at"),
            F.max("played_at").alias("ended_at"),
            F.count("*").alias("n_plays"),
            F.count_if("skipped").alias("n_skipped"),
            F.max(F.when(F.col("opens_session"), F.col("track_id"))).alias(
                "first_track_id"
            ),
        )
        .groupBy("listener_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_plays").alias("n_plays"),
            F.sum("n_skipped").alias("n_skipped"),
            F.count("artist_name").alias("n_artists"),
            F.max("first_track_id").alias("first_track_id"),
        )
    )


def compute_listening_streaks(history: DataFrame) -> DataFrame:
    """Find each listener's streaks of consecutive active days and the idle days before each."""
    day_window = Window.partitionBy("listener_id").orderBy("day")
    previous_end = F.lag("last_day").over(
        Window.partitionBy("listener_id").orderBy("first_day")
    )
    return (
        _count_daily_plays(history)
        .withColumn("streak", F.unix_date("day") - F.row_number().over(day_window))
        .groupBy("listener_id", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            F.sum("n_plays").alias("n_plays"),
        )
        .withColumn("idle_days_before", F.datediff("first_day", previous_end) - 1)
        .drop("streak")
    )


def count_plays_by_weekday_and_hour(
    history: DataFrame, listeners: DataFrame
) -> DataFrame:
    """Count each listener's plays by local weekday (1 is Monday) and hour.

    Local time uses the listener's `time_zone`, falling back to UTC if it is not an IANA name.
    """
    zone = _resolve_iana_zone(history.sparkSession, F.col("time_zone"))
    zones = listeners.select("listener_id", zone.alias("zone")).dropna()
    local_time = F.from_utc_timestamp("played_at", F.coalesce("zone", F.lit("UTC")))
    listener_plays = F.sum("n_plays").over(Window.partitionBy("listener_id"))
    return (
        skew_join(filter_dated_plays(history), zones, ["listener_id"], ["played_at"])
        .withColumn("wall_clock", local_time)
        .groupBy(
            "listener_id",
            (F.weekday(utc_date("wall_clock")) + 1).alias("local_weekday"),
            hour_of_day("wall_clock").alias("local_hour"),
        )
        .agg(F.count("*").alias("n_plays"))
        .withColumn("play_share", F.col("n_plays") / listener_plays)
    )


def compute_monthly_discovery(history: DataFrame) -> DataFrame:
    """Count newly discovered tracks and cumulative distinct tracks per listener and month."""
    first_month = F.min("month_start").over(
        Window.partitionBy("listener_id", "track_id")
    )
    cumulative_window = Window.partitionBy("listener_id").orderBy("month_start")
    return (
        filter_dated_plays(history)
        .filter(is_known("track_id"))
        .groupBy("listener_id", "track_id", utc_month("played_at").alias("month_start"))
        .count()
        .withColumn("is_new", F.col("month_start") == first_month)
        .groupBy("listener_id", "month_start")
        .agg(
            F.sum("count").alias("n_plays"),
            F.count("*").alias("n_tracks"),
            F.count_if("is_new").alias("n_new_tracks"),
        )
        .withColumn("new_share", F.col("n_new_tracks") / F.col("n_tracks"))
        .withColumn("tracks_so_far", F.sum("n_new_tracks").over(cumulative_window))
    )


def compute_cohort_retention(
    history: DataFrame, min_month: date = MIN_COHORT_MONTH
) -> DataFrame:
    """Compute monthly retention for cohorts defined by each listener's first active month.

    Plays before `min_month` do not start a cohort. They are counted in one row with a null month.
    """
    month = F.when(utc_month("played_at") >= min_month, utc_month("played_at"))
    cohort_month = F.min("month_start").over(Window.partitionBy("listener_id"))
    months_since = F.expr(
        "12 * (year(month_start) - year(cohort_month)) + month(month_start) - month(cohort_month)"
    )
    initial_listeners = F.when(F.col("months_since") == 0, F.col("n_listeners"))
    cohort_size = F.max(initial_listeners).over(Window.partitionBy("cohort_month"))
    return (
        filter_dated_plays(history)
        .groupBy("listener_id", month.alias("month_start"))
        .count()
        .withColumn("cohort_month", F.when(F.isnotnull("month_start"), cohort_month))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("n_listeners"), F.sum("count").alias("n_plays"))
        .withColumn("retention", F.col("n_listeners") / cohort_size)
    )


def compute_rolling_activity(history: DataFrame) -> DataFrame:
    """Compute daily plays and exact active listener counts over the trailing 1, 7 and 28 days.

    Each active day counts a listener only until their next active day, so they are counted at
    most once per date. This turns rolling distinct counts into sums over a small table.
    """
    next_active = F.lead("day").over(Window.partitionBy("listener_id").orderBy("day"))
    age = F.col("age")

    def count_plays(days: int) -> Column:
        return F.sum(F.when(age < days, F.col("n_plays")))

    def count_active_listeners(days: int) -> Column:
        return F.sum(
            F.when(age < F.least("until_return", F.lit(days)), F.col("n_listeners"))
        )

    return (
        _count_daily_plays(history)
        .withColumn("until_return", F.least(F.datediff(next_active, "day"), F.lit(28)))
        .groupBy("day", "until_return")
        .agg(F.sum("n_plays").alias("n_plays"), F.count("*").alias("n_listeners"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(27))))
        .groupBy(F.date_add("day", age).alias("play_date"))
        .agg(
            count_plays(1).alias("n_plays"),
            count_active_listeners(1).alias("n_listeners"),
            count_plays(7).alias("plays_7d"),
            count_active_listeners(7).alias("listeners_7d"),
            count_active_listeners(28).alias("listeners_28d"),
        )
        .dropna(subset="n_plays")
    )


def build_listening_time_rollup(history: DataFrame, tracks: DataFrame) -> DataFrame:
    """Sum plays and track durations per listener and month, with all higher-level subtotals."""
    day = utc_date("played_at")
    n_plays = F.col("count")
    duration = F.col("duration_ms")
    monthly = filter_dated_plays(history).groupBy(
        "listener_id",
        F.year(day).alias("play_year"),
        F.month(day).alias("play_month"),
        "track_id",
    )
    grains = F.lit(["month", "year", "listener", "all"])
    totals = (
        skew_join(
            monthly.count(), _get_track_durations(tracks), ["track_id"], ["listener_id"]
        )
        .rollup("listener_id", "play_year", "play_month")
        .agg(
            F.sum(n_plays).alias("n_plays"),
            F.count_distinct(null_if_empty("track_id")).alias("n_tracks"),
            F.sum(F.when(duration.isNull(), 0).otherwise(n_plays)).alias(
                "n_with_length"
            ),
            F.zeroifnull(F.sum(n_plays * duration)).alias("track_ms"),
            grains[F.bit_count(F.grouping_id())].alias("grain"),
        )
    )
    return totals.filter(F.col("n_plays") > 0).select("grain", *totals.columns[:-1])


def build_year_in_review(history: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return each listener's yearly totals, favourites, busiest day and play count percentile."""
    year_key = ["listener_id", "play_year"]
    dimensions = ("track_id", "artist_name", "day")
    plays = skew_join(
        filter_dated_plays(history),
        _get_track_durations(tracks),
        ["track_id"],
        PLAY_KEY,
    ).select(
        "listener_id",
        F.year(utc_date("played_at")).alias("play_year"),
        null_if_empty("track_id").alias("track_id"),
        null_if_empty("artist_name").alias("artist_name"),
        utc_date("played_at").alias("day"),
        "duration_ms",
    )

    def get_most_played(dim: str) -> Column:
        return F.min(F.when(F.isnotnull(dim), F.struct(-F.col("n_plays"), dim)))[dim]

    def sum_over_days(measure: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.isnotnull("day"), F.col(measure)))).alias(
            measure
        )

    yearly_stats = checkpoint(
        plays.groupingSets(
            [[*year_key, dim] for dim in dimensions], *year_key, *dimensions
        )
        .agg(F.count("*").alias("n_plays"), F.sum("duration_ms").alias("track_ms"))
        .groupBy(*year_key)
        .agg(
            sum_over_days("n_plays"),
            F.count("day").cast("int").alias("active_days"),
            sum_over_days("track_ms"),
            get_most_played("track_id").alias("top_track_id"),
            get_most_played("artist_name").alias("top_artist"),
            get_most_played("day").alias("busiest_day"),
        )
    )
    ranked = skew_join(
        yearly_stats,
        _compute_percentile_ranks(yearly_stats),
        ["play_year", "n_plays"],
        ["listener_id"],
    )
    return ranked.select(*yearly_stats.columns, "ahead_of")


def _compute_percentile_ranks(yearly_stats: DataFrame) -> DataFrame:
    """Compute the fraction of listeners with fewer plays, per year and play count.

    The windows run over distinct play counts, and n plays yield at most sqrt(2n) of those.
    """
    n_below = F.zeroifnull(
        F.sum("count").over(preceding_window(["play_year"], ["n_plays"]))
    )
    n_listeners = F.sum("count").over(Window.partitionBy("play_year"))
    histogram = yearly_stats.groupBy("play_year", "n_plays").count()
    return histogram.select(
        "play_year", "n_plays", (n_below / n_listeners).alias("ahead_of")
    )


def _count_daily_plays(history: DataFrame) -> DataFrame:
    by_day = filter_dated_plays(history).groupBy(
        "listener_id", utc_date("played_at").alias("day")
    )
    return by_day.agg(F.count("*").alias("n_plays"))


def _get_track_durations(tracks: DataFrame) -> DataFrame:
    return tracks.select("track_id", "duration_ms").dropna()


def _resolve_iana_zone(spark: SparkSession, name: Column) -> Column:
    """Resolve an exact IANA name to a Spark time zone. Offsets and other values return null."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds())
    zone = F.when(
        (F.find_in_set(name, F.lit(zone_ids)) > 0) & ~name.startswith("SystemV/"), name
    )
    for alias, zone_id in ZONE_ALIASES.items():
        zone = zone.when(name == alias, zone_id)
    return zone

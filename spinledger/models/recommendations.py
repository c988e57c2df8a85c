"""Recommend tracks that a listener has not played.

A track's score is the probability of reaching it in a one-step random walk from one of the
listener's plays, by one of three equally likely routes: to a track often played just before or
after it, to a track by the same artist, or to any track weighted by listener count. A *seed*
(the `cue` column) is where a route starts: a track, an artist or a page of a popularity chart.

The model is sparse, so scoring is a join and avoids a cross join of listeners and tracks. The
top-k tracks under the full model are still exact, using the threshold algorithm (Fagin et al.,
2001). Links are read in descending weight order, and the depth grows only for listeners whose
top k could still gain a track from an unread link. Chart depth is also chosen per listener.

Candidates far outnumber played tracks. To limit shuffle size, tracks and seeds use integer IDs,
each seed's links are shuffled as arrays, and candidates that cannot reach the top k are pruned
right after the shuffle.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinledger.functions.names import null_if_empty
from spinledger.operators.history import filter_dated_plays
from spinledger.operators.joins import skew_join, with_group_totals
from spinledger.operators.ordering import (
    add_global_row_number,
    add_group_position,
    top_per_group,
)
from spinledger.operators.sessions import add_previous_play
from spinledger.session import (
    checkpoint,
    write_with_count,
    write_with_metrics,
    shuffle_partitions,
    stage,
)

RECOMMENDATION_SCHEMA = "listener_id bigint, place int, track_id string, score double"
HIT_REPORT_SCHEMA = (
    "method string, n_recommended bigint, n_hits bigint, hit_rate double"
)

PERSONAL = "personal"
MOST_PLAYED = "most_played"

# Links read per seed in the first pass. This affects performance, never the result.
INITIAL_DEPTH = 64

_DEPTH_GROWTH_FACTOR = 8
_CHART_PAGE_SIZE = 16
_LINKS_PER_LIST = 256
_LINKS_PER_PART = 1_000_000
_SEEDS_PER_TASK = 100_000
_SEED_KEY = ["cue", "route"]
_PARTITION_KEY = ["listener_id", "part"]
_LISTENER_TRACK_KEY = ["listener_id", "chart_place"]


def recommend(
    history: DataFrame, top_k: int = 10, depth: int = INITIAL_DEPTH
) -> DataFrame:
    """Return each listener's top unplayed tracks for each `method`: `PERSONAL` and `MOST_PLAYED`.

    `MOST_PLAYED` is the non-personalized baseline for evaluating `PERSONAL`.
    """
    normalized_cols = (
        null_if_empty(name).alias(name) for name in ("track_id", "artist_name")
    )
    plays = checkpoint(
        filter_dated_plays(history).select("listener_id", "played_at", *normalized_cols)
    )
    play_counts, n_listener_tracks = write_with_count(
        plays.dropna(subset="track_id")
        .groupBy("listener_id", "track_id")
        .agg(F.count("*").alias("n_plays"), F.min("artist_name").alias("artist_name"))
    )
    chart = checkpoint(_build_track_chart(play_counts))
    seeds = stage(_build_seeds(play_counts, chart, top_k))
    links = stage(_build_links(plays, chart))
    scores = _score_top_candidates(
        seeds, links, top_k, depth, max(n_listener_tracks, 1)
    )
    sort_keys = [F.desc("score"), "chart_place"]
    top_tracks = top_per_group(scores, ["listener_id", "method"], sort_keys, top_k)
    with_track_ids = skew_join(
        top_tracks,
        chart.select("chart_place", "track_id"),
        ["chart_place"],
        ["listener_id"],
    )
    return with_track_ids.select("method", "listener_id", "place", "track_id", "score")


def build_hit_report(recommendations: DataFrame, holdout_plays: DataFrame) -> DataFrame:
    """Compute each method's hit rate: the fraction of recommendations the listener later played."""
    played_tracks = holdout_plays.select(
        "listener_id", "track_id", F.lit(True).alias("hit")
    ).distinct()
    return (
        recommendations.join(played_tracks, ["listener_id", "track_id"], "left")
        .groupBy("method")
        .agg(F.count("*").alias("n_recommended"), F.count("hit").alias("n_hits"))
        .withColumn("hit_rate", F.col("n_hits") / F.col("n_recommended"))
    )


def _build_track_chart(play_counts: DataFrame) -> DataFrame:
    """Return every track with its `n_listeners` and its ranks by listener count and play count.

    The rank by listener count, `chart_place`, doubles as a compact track ID in large shuffles.
    """
    tracks = play_counts.groupBy("track_id").agg(
        F.sum("n_plays").alias("n_plays"),
        F.count("*").alias("n_listeners"),
        F.min("artist_name").alias("artist_name"),
    )
    ranked_tracks = add_global_row_number(
        tracks, [F.desc("n_listeners"), "track_id"], "chart_place"
    )
    return add_global_row_number(
        ranked_tracks, [F.desc("n_plays"), "chart_place"], "place_by_plays"
    )


def _with_chart_rank(rows: DataFrame, chart: DataFrame, spread_by: str) -> DataFrame:
    return skew_join(
        rows, chart.select("track_id", "chart_place"), ["track_id"], [spread_by]
    )


def _with_artist_seed(rows: DataFrame, chart: DataFrame, spread_by: str) -> DataFrame:
    """Keep rows whose artist is in the chart, adding the artist's best rank as seed ID (`cue`)."""
    artists = chart.groupBy("artist_name").agg(F.min("chart_place").alias("cue"))
    with_seed = skew_join(rows, artists, ["artist_name"], [spread_by], "inner")
    return with_seed.withColumn("route", F.lit("artist"))


def _build_seeds(play_counts: DataFrame, chart: DataFrame, top_k: int) -> DataFrame:
    """Build each listener's seeds.

    Seeds are the listener's tracks and artists, weighted by share of plays (`taste`), plus enough
    chart pages to guarantee `top_k` unplayed tracks.
    """
    listener_totals = play_counts.groupBy("listener_id").agg(
        F.sum("n_plays").alias("total"), F.count("*").alias("n_tracks")
    )
    tracks = _with_chart_rank(play_counts, chart, "listener_id").selectExpr(
        "listener_id", "chart_place AS cue", "'track' AS route", "n_plays"
    )
    artist_counts = play_counts.groupBy("listener_id", "artist_name").agg(
        F.sum("n_plays").alias("n_plays")
    )
    artists = _with_artist_seed(checkpoint(artist_counts), chart, "listener_id").select(
        tracks.columns
    )
    weighted_seeds = skew_join(
        tracks.union(artists), listener_totals, ["listener_id"], ["cue"]
    ).selectExpr("listener_id", *_SEED_KEY, "n_plays / total AS taste")
    chart_seeds = listener_totals.selectExpr(
        "listener_id",
        f"explode(sequence(0, (n_tracks + {top_k} - 1) DIV {_CHART_PAGE_SIZE})) AS page",
    ).selectExpr("listener_id", "stack(2, 'audience', 'plays') AS route", "page AS cue")
    return weighted_seeds.unionByName(chart_seeds, allowMissingColumns=True)


def _build_links(plays: DataFrame, chart: DataFrame) -> DataFrame:
    """Build seed-to-track links, each with its number of listeners as `weight`.

    `position` ranks a seed's links by descending weight, and `total` is the sum of their weights.
    Every track also has a self-link, which marks it as played. Self-links and chart links have
    null `position` and `total`; for the play-count chart, the weight is the track's play count.
    """
    ranked_plays = _with_chart_rank(plays, chart, "played_at")
    pair_cols = "previous.chart_place", "chart_place"
    cooccurrence_links = (
        add_previous_play(ranked_plays, ["chart_place"])
        .filter("previous.chart_place != chart_place")
        .groupBy(F.least(*pair_cols).alias("a"), F.greatest(*pair_cols).alias("b"))
        .agg(F.count_distinct("listener_id").alias("weight"))
        .selectExpr(
            "'track' AS route", "stack(2, a, b, b, a) AS (cue, chart_place)", "weight"
        )
    )
    artist_links = _with_artist_seed(chart, chart, "chart_place").selectExpr(
        *_SEED_KEY, "chart_place", "n_listeners AS weight"
    )
    weighted_links = checkpoint(cooccurrence_links.unionByName(artist_links))
    listener_counts = chart.select("chart_place", "n_listeners")
    with_totals = with_group_totals(
        checkpoint(
            skew_join(weighted_links, listener_counts, ["chart_place"], ["cue"])
        ),
        _SEED_KEY,
        ["chart_place"],
        total=(F.sum, "weight"),
    )
    ranked_links = add_group_position(
        with_totals, _SEED_KEY, [F.desc("weight"), "chart_place"]
    ).drop("group_size")
    fixed_links = chart.selectExpr(
        f"""stack(3, 'audience', (chart_place - 1) DIV {_CHART_PAGE_SIZE}, 0L,
                     'plays', (place_by_plays - 1) DIV {_CHART_PAGE_SIZE}, n_plays,
                     'track', chart_place, 0L) AS (route, cue, weight)""",
        *listener_counts.columns,
    )
    return ranked_links.unionByName(fixed_links, allowMissingColumns=True)


def _score_top_candidates(
    seeds: DataFrame, links: DataFrame, top_k: int, depth: int, n_listener_tracks: int
) -> DataFrame:
    """Compute exact scores under both methods for a superset of each listener's top-k tracks."""
    results, position = [], F.col("position")
    links = links.withColumn("chance", F.col("weight") / F.col("total"))
    while True:
        next_links = links.filter(position == depth).select(*_SEED_KEY, "chance")
        pending_seeds = checkpoint(
            skew_join(seeds, next_links, _SEED_KEY, ["listener_id"], "inner")
        )
        seed_stats, seed_metrics = write_with_metrics(
            checkpoint,
            _compute_seed_stats(seeds, pending_seeds),
            n_cues=F.zeroifnull(F.sum("n_cues")),
        )
        top_links = links.filter(position.isNull() | (position < depth))
        expanded_links = _expand_seed_links(
            seeds, seed_stats, top_links, depth, seed_metrics["n_cues"]
        )
        candidates = stage(
            _prune_candidates(
                _score_unplayed_tracks(expanded_links, n_listener_tracks), top_k
            )
        )
        if not results:
            baseline = candidates.dropna(subset="n_plays").withColumn(
                "method", F.lit(MOST_PLAYED)
            )
            results.append(
                baseline.selectExpr(
                    "method", *_LISTENER_TRACK_KEY, "double(n_plays) AS score"
                )
            )

        bounds, bound_metrics = write_with_metrics(
            checkpoint,
            _compute_score_bounds(candidates, seed_stats, top_k),
            n_open=F.count_if(~F.col("is_settled")),
        )
        final_candidates = skew_join(
            candidates,
            bounds.filter("is_settled"),
            ["listener_id"],
            ["chart_place"],
            "inner",
        ).filter("so_far + slack >= bar")
        results.append(
            _finalize_scores(
                final_candidates, pending_seeds, links.filter(position >= depth)
            )
        )
        if not bound_metrics["n_open"]:
            return reduce(DataFrame.unionByName, results)
        pending_listeners = bounds.filter("NOT is_settled").select("listener_id")
        seeds = stage(
            skew_join(seeds, pending_listeners, ["listener_id"], ["cue"], "inner")
        )
        depth *= _DEPTH_GROWTH_FACTOR


def _compute_seed_stats(seeds: DataFrame, pending_seeds: DataFrame) -> DataFrame:
    """Compute each listener's seed count (`n_cues`) and `slack`.

    `slack` is an upper bound on what unread links can add to a score, or null if none remain.
    """
    slacks = pending_seeds.groupBy("listener_id").agg(
        F.expr("sum(taste * chance) AS slack")
    )
    counts = seeds.groupBy("listener_id").agg(F.count("*").alias("n_cues"))
    return counts.join(slacks, "listener_id", "left")


def _expand_seed_links(
    seeds: DataFrame,
    seed_stats: DataFrame,
    top_links: DataFrame,
    depth: int,
    n_cues: int,
) -> DataFrame:
    """Return one row per seed and link, partitioned by listener and `part`.

    Links are shuffled as arrays. Only listeners with very many seeds are split into several
    parts, each holding a disjoint subset of the tracks.
    """
    max_partitions = shuffle_partitions(seeds.sparkSession)
    n_tasks = 1 + max(
        min(n_cues * depth // _LINKS_PER_PART, max_partitions),
        n_cues // _SEEDS_PER_TASK,
    )
    n_parts = F.least(
        F.ceil(F.col("n_cues") * depth / _LINKS_PER_PART), F.lit(max_partitions)
    )
    seeds_with_stats = skew_join(
        seeds, seed_stats.withColumn("parts", n_parts), ["listener_id"], ["cue"]
    )

    fields = ["weight", "chart_place", "n_listeners"]
    link = F.struct(
        "weight", *(F.col(name).cast("int").alias(name) for name in fields[1:])
    )
    link_arrays = top_links.groupBy(
        *_SEED_KEY, F.expr(f"zeroifnull(position) DIV {_LINKS_PER_LIST} AS page")
    ).agg(
        F.max("total").alias("total"), F.sort_array(F.collect_list(link)).alias("links")
    )
    target_parts_sql = (
        "array_distinct(transform(links, link -> link.chart_place % parts))"
    )
    part_links_sql = "filter(links, link -> link.chart_place % parts = part)"
    passthrough_cols = [*_PARTITION_KEY, *_SEED_KEY, "slack", "taste", "total"]
    return (
        skew_join(
            seeds_with_stats,
            link_arrays,
            _SEED_KEY,
            ["listener_id"],
            "inner",
            like=seeds,
        )
        .withColumn(
            "part", F.expr(f"explode(if(parts = 1, array(0L), {target_parts_sql}))")
        )
        .withColumn("links", F.expr(f"if(parts = 1, links, {part_links_sql})"))
        .select(*passthrough_cols, *(f"links.{name}" for name in fields))
        .repartition(n_tasks, *_PARTITION_KEY)
        .select(*passthrough_cols, F.inline(F.arrays_zip(*fields)))
    )


def _score_unplayed_tracks(
    expanded_links: DataFrame, n_listener_tracks: int
) -> DataFrame:
    """Compute the partial score (`so_far`) of each unplayed track linked to a listener's seeds."""
    return (
        expanded_links.withColumn(
            "popularity", F.col("n_listeners") / n_listener_tracks
        )
        .groupBy(*_PARTITION_KEY, "chart_place", "popularity", "slack")
        .agg(
            F.expr("popularity + zeroifnull(sum(taste * (weight / total))) AS so_far"),
            F.expr("bool_or(route = 'audience') AS on_chart"),
            F.expr("max(weight) FILTER (WHERE route = 'plays') AS n_plays"),
            F.expr("bool_or(route = 'track' AND cue = chart_place) AS played"),
        )
        .filter("NOT played")
    )


def _prune_candidates(candidates: DataFrame, top_k: int) -> DataFrame:
    """Keep candidates that are on a chart page or could still reach the top k within their `part`."""
    score_window = Window.partitionBy(*_PARTITION_KEY).orderBy(F.desc("so_far"))
    threshold = F.nth_value("so_far", top_k).over(
        score_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        candidates.withColumn("bar", F.zeroifnull(threshold))
        .filter("so_far + zeroifnull(slack) >= bar OR on_chart OR n_plays IS NOT NULL")
        .withColumn("chart_place", F.col("chart_place").cast("bigint"))
        .select(*_LISTENER_TRACK_KEY, "popularity", "so_far", "on_chart", "n_plays")
    )


def _compute_score_bounds(
    candidates: DataFrame, seed_stats: DataFrame, top_k: int
) -> DataFrame:
    """Compute each listener's top-k threshold (`bar`) and maximum gain from unread links (`slack`).

    A listener `is_settled` once no track outside the candidates can exceed the threshold.
    """
    top_candidates = top_per_group(
        candidates, ["listener_id"], [F.desc("so_far")], top_k
    )
    thresholds = top_candidates.groupBy("listener_id").agg(
        F.expr("min(so_far) AS bar"), F.expr("count(*) AS n")
    )
    chart_candidates = candidates.filter("on_chart")
    min_popularity = chart_candidates.groupBy("listener_id").agg(
        F.expr("min(popularity) AS floor")
    )
    return (
        thresholds.join(min_popularity, "listener_id")
        .join(seed_stats, "listener_id")
        .selectExpr(
            "listener_id",
            "bar",
            "zeroifnull(slack) AS slack",
            f"slack IS NULL OR n < {top_k} OR floor + slack < bar AS is_settled",
        )
    )


def _finalize_scores(
    candidates: DataFrame, pending_seeds: DataFrame, unread_links: DataFrame
) -> DataFrame:
    """Compute the candidates' exact personalized scores by adding their `unread_links`."""
    seeds = pending_seeds.drop("chance")
    candidate_seeds = skew_join(
        candidates.select(_LISTENER_TRACK_KEY),
        seeds,
        ["listener_id"],
        ["chart_place"],
        "inner",
    )
    join_keys = [*_SEED_KEY, "chart_place"]
    matched_links = skew_join(
        candidate_seeds,
        unread_links.select(*join_keys, "chance"),
        join_keys,
        ["listener_id"],
        "inner",
    )
    return (
        candidates.select(*_LISTENER_TRACK_KEY, "so_far")
        .union(matched_links.selectExpr(*_LISTENER_TRACK_KEY, "taste * chance"))
        .groupBy(F.lit(PERSONAL).alias("method"), *_LISTENER_TRACK_KEY)
        .agg((F.sum("so_far") / 3).alias("score"))
    )

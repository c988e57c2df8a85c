"""Graph, similarity and co-occurrence analytics for tracks, artists and listeners."""

import itertools
import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.names import is_known, null_if_empty
from spinledger.functions.times import utc_date
from spinledger.operators import graph
from spinledger.operators.history import filter_dated_plays
from spinledger.operators.joins import skew_join, with_group_totals
from spinledger.operators.ordering import first_per_group, add_global_row_number
from spinledger.operators.sessions import add_previous_play
from spinledger.operators.similarity import (
    SETS_PER_TILE,
    find_nearest_sets,
    find_similar_sets,
)
from spinledger.operators.tracks import drop_null_track_ids
from spinledger.session import checkpoint, write_with_count, write_with_metrics

# Maximum items PrefixSpan processes in one task; larger projected databases stay distributed.
_MAX_ITEMS_PER_SEARCH_TASK = 2_000_000

# Maximum lineup size for which artist pairs are enumerated explicitly.
MAX_SMALL_LINEUP_SIZE = 8


def resolve_track_identities(history: DataFrame) -> DataFrame:
    """Group track ids linked transitively by artist and title, and sum each group's plays."""
    name_cols = ["artist_name", "track_name"]
    play_counts = checkpoint(
        filter_dated_plays(history)
        .filter(is_known("track_id"))
        .groupBy("track_id", *name_cols)
        .count()
    )
    # Link each id to the minimum id with the same artist and title to avoid generating all pairs.
    edges = with_group_totals(
        play_counts.filter(is_known("artist_name") & is_known("track_name")),
        name_cols,
        ["track_id"],
        target=(F.min, "track_id"),
    )
    components = graph.connected_components(
        edges.withColumnRenamed("track_id", "source")
    )
    resolved_tracks = (
        play_counts.groupBy("track_id")
        .agg(F.sum("count").alias("n_plays"))
        .join(components.withColumnRenamed("node", "track_id"), "track_id", "left")
        .withColumn("canonical_id", F.coalesce("root", "track_id"))
    )
    totals = {"group_size": (F.sum, F.lit(1)), "group_plays": (F.sum, "n_plays")}
    return with_group_totals(
        resolved_tracks, ["canonical_id"], ["track_id"], **totals
    ).select("track_id", "canonical_id", *totals)


def compute_artist_page_rank(history: DataFrame) -> DataFrame:
    """Compute each artist's weighted in-degree, out-degree and PageRank in the transition graph."""
    artists, edges = _build_artist_graph(history)
    scores = graph.page_rank(artists.select("node"), edges)
    return artists.join(scores, "node").select(
        "artist_name", "moves_in", "moves_out", "score"
    )


def detect_artist_communities(history: DataFrame) -> DataFrame:
    """Cluster artists into communities based on transitions between consecutive plays.

    A `community` is named after its most played artist. `inside_share` is the fraction of an
    artist's transitions that stay within the community. An artist with no transitions forms a
    singleton community and has a null `inside_share`.
    """
    artists, edges = _build_artist_graph(history)
    labels = graph.detect_communities(artists.select("node"), edges)
    labelled_edges = edges
    for end, other_end in (("source", "target"), ("target", "source")):
        labelled_edges = skew_join(
            labelled_edges,
            labels.toDF(end, f"{end}_scene"),
            [end],
            [other_end],
            like=edges,
        )
    internal_degrees = (
        labelled_edges.filter("source_scene = target_scene")
        .select(F.explode(F.array("source", "target")).alias("node"), "weight")
        .groupBy("node")
        .agg(F.sum("weight").alias("moves_inside"))
    )
    communities = with_group_totals(
        artists.join(labels, "node"),
        ["community"],
        ["node"],
        community_size=(F.sum, F.lit(1)),
        headliner=(F.min, F.struct(-F.col("n_plays"), "artist_name")),
    )
    n_transitions = F.col("moves_in") + F.col("moves_out")
    return communities.join(internal_degrees, "node", "left").select(
        "artist_name",
        F.col("headliner.artist_name").alias("community"),
        "community_size",
        "n_plays",
        F.try_divide(F.zeroifnull("moves_inside"), n_transitions).alias("inside_share"),
    )


def compute_collaboration_distance(
    tracks: DataFrame, max_small_lineup_size: int = MAX_SMALL_LINEUP_SIZE
) -> DataFrame:
    """Compute each credited artist's collaborator count and `hops` from the most connected artist.

    `hops` is null for unreachable artists. `max_small_lineup_size` affects only the query plan.
    """
    lineup = F.sort_array(F.array_distinct(F.array_compact("artists.id")))
    credits = checkpoint(
        drop_null_track_ids(tracks)
        .groupBy(lineup.alias("line_up"))
        .agg(F.min("track_id").alias("group"))
        .select(
            "group",
            F.size("line_up").alias("size"),
            F.explode("line_up").alias("artist_id"),
        )
    )
    degrees = checkpoint(_count_collaborators(credits, max_small_lineup_size))

    # Use a bipartite artist-lineup graph, so a lineup needs only one edge per member.
    # One hop between artists therefore spans two edges.
    artist_node = F.concat(F.lit("artist "), "artist_id")
    edges = credits.filter(F.col("size") > 1).select(
        artist_node.alias("source"),
        F.concat(F.lit("line-up "), "group").alias("target"),
    )
    artists = degrees.withColumn("node", artist_node)
    nodes = artists.select("node").union(edges.select("target").distinct())
    source_artist = artists.orderBy(F.desc("n_collaborators"), "artist_id").limit(1)
    return artists.join(
        graph.shortest_path_lengths(nodes, edges, source_artist), "node"
    ).selectExpr("artist_id", "n_collaborators", "int(distance DIV 2) AS hops")


def find_similar_artists(
    history: DataFrame, top_n: int = 10, min_shared: int = 3
) -> DataFrame:
    """Find each artist's nearest neighbours by Jaccard similarity of their listener sets."""
    audiences = _get_listener_artist_pairs(history)
    # Pairs far outnumber artists, so encode names as numeric ids that preserve their sort order.
    artist_ids = add_global_row_number(
        audiences.select("artist_name").distinct(), ["artist_name"], "set_id"
    )
    members = skew_join(
        audiences, artist_ids, ["artist_name"], ["listener_id"], "inner"
    )
    return (
        find_nearest_sets(
            members.selectExpr("set_id", "listener_id AS token"), top_n, min_shared
        )
        .join(artist_ids.selectExpr("set_id AS set_a", "artist_name"), "set_a")
        .join(
            artist_ids.selectExpr("set_id AS set_b", "artist_name AS similar_artist"),
            "set_b",
        )
        .select("artist_name", "place", "similar_artist", "n_shared", "jaccard")
    )


def similar_listeners(
    history: DataFrame, min_shared: int = 10, min_jaccard: float = 0.4
) -> DataFrame:
    """Find pairs of listeners with similar artist sets. Expected recall is at least 98%."""
    members = _get_listener_artist_pairs(history).selectExpr(
        "listener_id AS set_id", "artist_name AS token"
    )
    return find_similar_sets(members, min_shared, min_jaccard).selectExpr(
        "set_a AS listener_a", "set_b AS listener_b", "n_shared", "jaccard"
    )


def find_frequent_artist_sets(
    history: DataFrame, min_baskets: int = 5, min_support: float = 0.002
) -> DataFrame:
    """Find frequent itemsets of two or three artists, treating each listener-day as a basket.

    Only individually frequent artists can appear in a frequent itemset. Their number is at most
    the average basket size / `min_support`, which bounds the size of the collected baskets.
    PrefixSpan then grows itemsets one artist at a time, so a basket's pairs and triples are
    never enumerated.
    """
    basket_key = ["listener_id", "day"]
    basket_items = checkpoint(
        filter_dated_plays(history)
        .filter(is_known("artist_name"))
        .select("listener_id", utc_date("played_at").alias("day"), "artist_name")
        .distinct()
    )
    n_baskets = basket_items.select(basket_key).distinct().count()
    threshold = max(min_baskets, math.ceil(min_support * n_baskets - 1e-9))
    frequent_artists = (
        basket_items.groupBy("artist_name").count().filter(F.col("count") >= threshold)
    )
    sequences, n_sequences = write_with_count(
        skew_join(
            basket_items,
            frequent_artists.select("artist_name"),
            ["artist_name"],
            basket_key,
            "inner",
        )
        .groupBy(basket_key)
        .agg(F.sort_array(F.collect_list("artist_name")).alias("artists"))
        .filter(F.size("artists") > 1)
        .select(
            F.transform("artists", lambda artist: F.array(artist)).alias("sequence")
        )
    )
    prefix_span = PrefixSpan(
        minSupport=(threshold - 0.5) / max(n_sequences, threshold),
        maxPatternLength=3,
        maxLocalProjDBSize=_MAX_ITEMS_PER_SEARCH_TASK,
    )
    artists = F.flatten("sequence")
    return (
        prefix_span.findFrequentSequentialPatterns(sequences)
        .filter((F.size("sequence") > 1) & (F.col("freq") >= threshold))
        .select(
            *(F.get(artists, index).alias(f"artist_{index + 1}") for index in range(3)),
            F.col("freq").alias("n_baskets"),
            F.try_divide("freq", F.lit(n_baskets)).alias("support"),
        )
    )


def _get_listener_artist_pairs(history: DataFrame) -> DataFrame:
    artist_plays = filter_dated_plays(history).filter(is_known("artist_name"))
    return checkpoint(artist_plays.select("listener_id", "artist_name").distinct())


def _build_artist_graph(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return artist nodes with play and transition counts, and weighted transition edges.

    An artist's `node` is a hash of the name, which the iterative graph algorithms shuffle much
    faster than strings. In the unlikely event of a hash collision, retry with the next seed.
    """
    previous_artist = F.nullif(
        null_if_empty("previous.artist_name"), F.col("artist_name")
    )
    play_counts = checkpoint(
        add_previous_play(filter_dated_plays(history), ["artist_name"])
        .filter(is_known("artist_name"))
        .groupBy(previous_artist.alias("source"), F.col("artist_name").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    edges = play_counts.dropna(subset="source")
    endpoints = play_counts.selectExpr(
        "target AS name", "weight AS n_plays", "nvl2(source, weight, 0) AS moves_in"
    ).unionByName(
        edges.selectExpr("source AS name", "weight AS moves_out"),
        allowMissingColumns=True,
    )
    for seed in map(F.lit, itertools.count()):
        artists = endpoints.groupBy(F.xxhash64(seed, "name").alias("node")).agg(
            F.min("name").alias("artist_name"),
            (F.min("name") != F.max("name")).alias("clash"),
            *(
                F.zeroifnull(F.sum(measure)).alias(measure)
                for measure in endpoints.columns[1:]
            ),
        )
        artists, metrics = write_with_metrics(
            checkpoint, artists, clashes=F.count_if("clash")
        )
        if not metrics["clashes"]:
            node_ids = {end: F.xxhash64(seed, end) for end in ("source", "target")}
            return artists, edges.withColumns(node_ids)


def _count_collaborators(credits: DataFrame, max_small_lineup_size: int) -> DataFrame:
    """Count distinct collaborators per artist without enumerating pairs in large lineups.

    Artists with the same set of large lineups share a `circle` key, so the artists in those
    lineups are counted once per key. Collaborators from small lineups are then added unless they
    also share a large lineup with the artist.
    """
    is_large = F.col("size") > max_small_lineup_size
    pair_key = ["artist_id", "partner"]
    lineup_hash_sum = F.sum(
        F.when(is_large, F.xxhash64("group")).otherwise(0).cast("decimal(20)")
    )
    lineup_sets = credits.groupBy("artist_id").agg(
        F.xxhash64(lineup_hash_sum).alias("circle")
    )
    keyed_credits = skew_join(credits, lineup_sets, ["artist_id"], ["group"], "inner")
    member_counts = checkpoint(
        keyed_credits.filter(is_large).groupBy("group", "size", "circle").count()
    )

    partners = credits.withColumnRenamed("artist_id", "partner")
    pairs = checkpoint(
        keyed_credits.filter(~is_large)
        .join(partners.filter(~is_large), "group")
        .filter(F.col("partner") != F.col("artist_id"))
        .select(*pair_key, "circle")
        .distinct()
    )
    already_counted = skew_join(
        pairs, member_counts.select("circle", "group"), ["circle"], pair_key, "inner"
    ).join(partners.filter(is_large), ["group", "partner"], "left_semi")
    total = F.coalesce("reach", F.lit(1)) - 1 + F.zeroifnull("count")
    return (
        skew_join(
            lineup_sets,
            _count_artists_per_lineup_set(member_counts),
            ["circle"],
            ["artist_id"],
        )
        .join(
            pairs.join(already_counted, pair_key, "left_anti")
            .groupBy("artist_id")
            .count(),
            "artist_id",
            "left",
        )
        .select("artist_id", total.alias("n_collaborators"))
    )


def _count_artists_per_lineup_set(member_counts: DataFrame) -> DataFrame:
    """Count distinct artists per lineup set (`circle`), given its member `count` in each lineup.

    The largest lineup contributes its size directly. Only the remaining lineups are joined, tile
    by tile, to find the `circle` keys that are absent from the largest.
    """
    largest_lineups = first_per_group(
        member_counts, ["circle"], [F.desc("size"), "group"]
    ).selectExpr("circle", "`group` AS largest", "size AS largest_size")
    partners = member_counts.withColumnRenamed("circle", "partner")
    n_tiles = F.ceil(F.col("size") / SETS_PER_TILE)
    tile_ids = F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile")
    other_counts = (
        skew_join(
            member_counts.drop("count"), largest_lineups, ["circle"], ["group"], "inner"
        )
        .filter(F.col("group") != F.col("largest"))
        .withColumn("tile", F.pmod("circle", n_tiles))
        .join(partners.select("group", "partner", "count", tile_ids), ["group", "tile"])
        .join(
            partners.withColumnRenamed("group", "largest"),
            ["largest", "partner"],
            "left_anti",
        )
        .select("circle", "partner", "count")
        .distinct()
        .groupBy("circle")
        .agg(F.sum("count").alias("n_others"))
    )
    n_artists = F.col("largest_size") + F.zeroifnull("n_others")
    return largest_lineups.join(other_counts, "circle", "left").select(
        "circle", n_artists.alias("reach")
    )

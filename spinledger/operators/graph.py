"""Iterative graph algorithms built from joins and aggregations.

Each algorithm periodically writes its state to shared storage, so query plans stay short and
losing an executor costs at most a few iterations. Only a few metrics per iteration are collected
to the driver.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.operators.joins import skew_join, with_group_totals
from spinledger.session import (
    cached,
    checkpoint,
    bind_to_session,
    write_with_metrics,
    clone_session,
    shuffle_partitions,
    stage,
)

EDGES_PER_SHARD = 20_000

# Each task adds scheduler overhead on every iteration, so once all cores are busy, tasks grow to
# this size before more partitions are added.
_EDGES_PER_TASK = 500_000

_STEPS_PER_CHECKPOINT = 6

# Simultaneous moves can undo each other, so a level's gain is measured over this many sweeps.
_SWEEPS_PER_GAIN_CHECK = 4


@dataclass(frozen=True)
class _ShardedGraph:
    """Weighted edges with a fixed partitioning, for iterative message passing.

    The edges of a hub (a high-degree node) are split into `shards` to avoid skew. Every node has
    a self-loop (`is_loop`), possibly of weight 0, which carries its state to the next iteration.
    """

    links: DataFrame
    n_nodes: int
    total_weight: int
    has_hubs: bool

    def nodes(self) -> DataFrame:
        """Return each `node` with its number of `shards` and weighted out-degree (`outflow`)."""
        return self.links.filter("is_loop").selectExpr(
            "source AS node", "shards", "outflow"
        )

    def send(self, state: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join each edge to the given `columns` of its source node's `state`."""
        # Without hubs, the state is already co-partitioned with the edges and needs no shuffle.
        shard_exprs = (
            ["explode(sequence(0, shards - 1)) AS shard"] if self.has_hubs else []
        )
        messages = state.selectExpr("node AS source", *shard_exprs, *columns)
        return self.links.join(
            messages.hint("shuffle_hash"), _partition_columns(self.has_hubs)
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its component's minimum (`root`), given edges `source`, `target`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which shorten a path by a constant factor per iteration.
    """
    node = F.col("source")
    neighbour = F.col("target")
    min_neighbour = F.col("least")
    neighbour_aggs = {"least": (F.min, neighbour), "degree": (F.sum, F.lit(1))}
    links = stage(
        edges.filter(node != neighbour)
        .select(_orient_high_to_low(node, neighbour))
        .distinct()
    )
    while True:
        adjacency = with_group_totals(
            _symmetrize_edges(links), ["source"], ["target"], **neighbour_aggs
        )
        # The graph has converged to stars once every node with a smaller neighbour has degree 1.
        adjacency, metrics = write_with_metrics(
            checkpoint,
            adjacency,
            unsettled=F.count_if((min_neighbour < node) & (F.col("degree") > 1)),
        )
        if not metrics["unsettled"]:
            return links.select(node.alias("node"), neighbour.alias("root"))
        large_star = adjacency.filter(neighbour > node).select(
            _orient_high_to_low(neighbour, F.least(min_neighbour, node))
        )
        small_star = with_group_totals(
            large_star, ["source"], ["target"], least=(F.min, neighbour)
        )
        relinked_node = F.when(neighbour == min_neighbour, node).otherwise(neighbour)
        links = stage(
            small_star.select(
                _orient_high_to_low(relinked_node, min_neighbour)
            ).distinct()
        )


def shortest_path_lengths(
    nodes: DataFrame,
    edges: DataFrame,
    start_nodes: DataFrame,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return each `node`'s shortest undirected `distance` from `start_nodes`; null if unreachable."""
    links = _with_self_loops(_symmetrize_edges(edges, ["1 AS weight"]), nodes)
    step_aggs = [
        F.expr("min(distance + weight) AS distance"),
        F.expr("max(shards) FILTER (WHERE is_loop) AS shards"),
    ]
    with _shard_graph(links, links_per_shard) as graph:
        state = graph.nodes().join(
            start_nodes.selectExpr("node", "0 AS distance"), "node", "left"
        )
        for depth in itertools.count(_STEPS_PER_CHECKPOINT, _STEPS_PER_CHECKPOINT):
            for _ in range(_STEPS_PER_CHECKPOINT):
                messages = graph.send(state, ["distance"]).filter(
                    "is_loop OR distance IS NOT NULL"
                )
                state = messages.groupBy(F.expr("target AS node")).agg(*step_aggs)
            state, metrics = write_with_metrics(
                checkpoint, state, farthest=F.zeroifnull(F.max("distance"))
            )
            if metrics["farthest"] < depth:
                return bind_to_session(
                    state.select("node", "distance"), nodes.sparkSession
                )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute each `node`'s PageRank `score` over the edges `source`, `target`, `weight`.

    The random walk teleports from a dangling node to any node. The scores sum to 1, and their L1
    error is at most `tolerance`.
    """
    with _shard_graph(_with_self_loops(edges, nodes), links_per_shard) as graph:
        uniform_score = 1 / max(graph.n_nodes, 1)
        inflow = F.expr("sum(score * zeroifnull(try_divide(weight, outflow)))")
        step_aggs = [
            ((1 - damping) * uniform_score + damping * inflow).alias("score"),
            F.expr("max(score) FILTER (WHERE is_loop) AS previous"),
            F.expr("max(shards) FILTER (WHERE is_loop) AS shards"),
            F.expr("max(outflow) FILTER (WHERE is_loop) AS outflow"),
        ]
        ranks = graph.nodes().withColumn("score", F.lit(uniform_score))
        while True:
            for _ in range(_STEPS_PER_CHECKPOINT):
                ranks = (
                    graph.send(ranks, ["score"])
                    .groupBy(F.expr("target AS node"))
                    .agg(*step_aggs)
                )
            ranks, metrics = write_with_metrics(
                checkpoint,
                ranks,
                total=F.expr("coalesce(sum(score), 1)"),
                change=F.expr("zeroifnull(sum(abs(score - previous)))"),
                stranded=F.expr("sum(if(outflow = 0, score, 0))"),
            )
            if (
                2 * metrics["change"] * damping / (1 - damping)
                <= tolerance * metrics["total"]
            ):
                scores = ranks.select(
                    "node", (F.col("score") / metrics["total"]).alias("score")
                )
                return bind_to_session(scores, nodes.sparkSession)
            # Dangling nodes leak rank on each iteration, which only scales the result.
            # Rescaling to the steady-state total saves the many iterations needed to reach it.
            scale = (1 - damping) / (
                (1 - damping) * metrics["total"] + damping * metrics["stranded"]
            )
            ranks = ranks.withColumn("score", F.col("score") * scale)


def detect_communities(
    nodes: DataFrame,
    edges: DataFrame,
    min_gain: float = 0.002,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Assign each `node` a `community`, using the undirected edges `source`, `target`, `weight`.

    This is the Louvain method (Blondel et al., 2008) with parallel sweeps: nodes move to the
    neighbouring community that raises modularity most, then communities become the nodes of a
    smaller graph. A level ends when the estimated modularity gain of all possible moves, or the
    actual gain of its last sweeps, is at most `min_gain`.
    """
    links = _with_self_loops(_symmetrize_edges(edges, ["weight"]), nodes)
    membership = nodes.selectExpr("node", "node AS community")
    while True:
        links = stage(
            links.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
        )
        with_degrees = with_group_totals(
            links, ["target"], ["source"], degree=(F.sum, "weight")
        )
        with _shard_graph(with_degrees, links_per_shard) as graph:
            labels = _optimize_modularity(graph, min_gain)
        if labels is None:
            return membership
        membership = stage(_relabel(membership, "community", labels))
        links = _relabel(_relabel(links, "source", labels), "target", labels)


@contextmanager
def _shard_graph(links: DataFrame, links_per_shard: int) -> Iterator[_ShardedGraph]:
    """Shard, partition and cache `links` for the `with` block. Each node must have a self-loop."""
    spark = links.sparkSession
    totals = {"outflow": (F.sum, "weight"), "fan_out": (F.sum, F.lit(1))}
    sharded = (
        with_group_totals(links, ["source"], ["target"], **totals)
        .withColumn("shards", F.ceil(F.col("fan_out") / links_per_shard))
        .selectExpr(
            "*", "pmod(xxhash64(target), shards) AS shard", "source = target AS is_loop"
        )
        .drop("fan_out")
    )
    sharded, metrics = write_with_metrics(
        checkpoint,
        sharded,
        links=F.count("*"),
        nodes=F.count_if("is_loop"),
        weight=F.zeroifnull(F.sum("weight")),
        has_hubs=F.count_if(F.col("shards") > 1) > 0,
    )
    cores = spark.sparkContext.defaultParallelism
    min_partitions = min(cores, 1 + math.ceil(metrics["links"] / links_per_shard))
    target_partitions = max(
        min_partitions, math.ceil(metrics["links"] / _EDGES_PER_TASK)
    )
    n_partitions = min(shuffle_partitions(spark), target_partitions)
    # Iterations have the same shape and a known size, so they share one plan and codegen class.
    static_plan_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.codegen.useIdInClassName": False,
        "spark.sql.shuffle.partitions": n_partitions,
    }
    sharded = bind_to_session(sharded, clone_session(spark, static_plan_conf))
    with cached(
        sharded.repartition(n_partitions, *_partition_columns(metrics["has_hubs"]))
    ) as partitioned:
        yield _ShardedGraph(
            partitioned, metrics["nodes"], metrics["weight"], metrics["has_hubs"]
        )


def _partition_columns(has_hubs: bool) -> list[str]:
    return ["source", "shard"] if has_hubs else ["source"]


def _with_self_loops(links: DataFrame, nodes: DataFrame) -> DataFrame:
    return links.unionByName(
        nodes.selectExpr("node AS source", "node AS target", "0 AS weight")
    )


def _orient_high_to_low(left: Column, right: Column) -> list[Column]:
    return [
        F.greatest(left, right).alias("source"),
        F.least(left, right).alias("target"),
    ]


def _symmetrize_edges(edges: DataFrame, extra_exprs: Sequence[str] = ()) -> DataFrame:
    both_directions = "stack(2, source, target, target, source) AS (source, target)"
    return edges.selectExpr(both_directions, *extra_exprs)


def _optimize_modularity(graph: _ShardedGraph, min_gain: float) -> DataFrame | None:
    """Run Louvain sweeps from singleton communities; return the best labels, or None if no gain."""
    total_weight = max(graph.total_weight, 1)
    state = graph.nodes().selectExpr("*", "node AS community", "0 AS sweep")
    modularities, states = [], []
    while True:
        states.append(state)
        state, metrics = write_with_metrics(
            stage,
            _run_louvain_sweep(graph, state, total_weight),
            now=F.zeroifnull(F.sum("fit_now")),
            best=F.zeroifnull(F.sum("best_fit")),
        )
        modularities.append(metrics["now"] / total_weight)
        estimated_gain = 2 * (metrics["best"] - metrics["now"]) / total_weight
        recent_gain = max(modularities) - max(
            modularities[:-_SWEEPS_PER_GAIN_CHECK], default=-math.inf
        )
        if min(estimated_gain, recent_gain) <= min_gain:
            break
    # Simultaneous moves can cancel each other, so the best state need not be the last.
    if max(modularities) - modularities[0] < 1e-9:
        return None
    return states[modularities.index(max(modularities))].select("node", "community")


def _run_louvain_sweep(
    graph: _ShardedGraph, state: DataFrame, total_weight: int
) -> DataFrame:
    """Assign a 75% sample of the nodes to the community with the highest modularity gain.

    The gain is a node's edge weight to a community minus the weight expected in a random graph.
    If all nodes moved at once, pairs would swap communities indefinitely.
    """
    with_sizes = with_group_totals(
        state, ["community"], ["node"], size=(F.sum, "outflow")
    )
    gain_expr = f"pull - degree * ((size - if(is_own, degree, 0)) / {total_weight})"
    return (
        graph.send(with_sizes, ["community", "size", "sweep"])
        .groupBy("target", "degree", "sweep", "community", "size")
        .agg(
            F.expr("sum(if(is_loop, 0, weight)) AS pull"),
            F.expr("max(is_loop) AS is_own"),
            F.expr("max(shards) FILTER (WHERE is_loop) AS shards"),
        )
        .groupBy("target", "degree", "sweep")
        .agg(
            F.expr(f"max(struct({gain_expr} AS fit, is_own, community)) AS best"),
            F.expr(
                f"max(struct({gain_expr} AS fit, community, shards)) FILTER (WHERE is_own) AS own"
            ),
        )
        .selectExpr(
            "target AS node",
            "if(pmod(xxhash64(target, sweep), 4) > 0, best.community, own.community) AS community",
            "own.shards",
            "degree AS outflow",
            "sweep + 1 AS sweep",
            "own.fit AS fit_now",
            "best.fit AS best_fit",
        )
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_mapping = labels.select(
        F.col("node").alias(column), F.col("community").alias("_label")
    )
    labelled = skew_join(df, label_mapping, [column], spread_by=df.columns, how="inner")
    return labelled.withColumn(column, F.col("_label")).select(df.columns)

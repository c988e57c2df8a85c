"""Tests for graph algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from spinledger.analytics import networks
from spinledger.operators import graph
from spinledger.queries import music
from spinledger.session import settings
from tests.builders import make_df, utc
from tests.compare import rows, run_statement
from tests.rough_data import write_dataset

EDGES = "source bigint, target bigint, weight bigint"


def reference_page_rank(nodes, weights) -> dict:
    index = {node: position for position, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[index[source], index[target]] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))


def count_artist_transitions(data_dir) -> tuple[list, Counter]:
    plays = rows(
        run_statement(data_dir, "dated_history"),
        "listener_id",
        "played_at",
        "artist_name",
    )
    transitions = Counter(
        (prev_play[2], next_play[2])
        for prev_play, next_play in pairwise(plays)
        if prev_play[0] == next_play[0]
        and (next_play[1] - prev_play[1]).total_seconds() <= 1800
        if prev_play[2] and next_play[2] and prev_play[2] != next_play[2]
    )
    return sorted({artist for _, _, artist in plays if artist}), transitions


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*pairwise(chain), (101, 100), (101, 100), (102, 101), (200, 200)]
    roots = dict(rows(graph.connected_components(make_df(spark, EDGES, edges))))
    assert roots == dict.fromkeys(range(1, 60), 0) | {101: 100, 102: 100}


def test_shortest_paths_are_undirected_on_ring_with_hub(spark):
    edges = [(n, (n + 1) % 25) for n in range(25)] + [(n, 12) for n in range(100, 400)]
    nodes_df = make_df(
        spark, "node bigint", [(n,) for n in [*range(25), *range(100, 401)]]
    )
    result_df = graph.shortest_path_lengths(
        nodes_df, make_df(spark, EDGES, edges), nodes_df.filter("node = 0"), 64
    )
    ring_distances = [(n, min(n, 25 - n)) for n in range(25)]
    assert rows(result_df) == ring_distances + [(n, 13) for n in range(100, 400)] + [
        (400, None)
    ]


def test_page_rank_handles_hub_dangling_and_isolated_nodes(spark):
    rng = random.Random(0)
    weights = {(0, n): 1 + n % 3 for n in range(1, 30)}
    weights |= {tuple(rng.sample(range(20), 2)): rng.randint(1, 5) for _ in range(80)}
    nodes = list(range(33))
    scores_df = graph.page_rank(
        make_df(spark, "node bigint", [(node,) for node in nodes]),
        make_df(spark, EDGES, [(*pair, weight) for pair, weight in weights.items()]),
        links_per_shard=8,
    )
    assert dict(rows(scores_df)) == pytest.approx(
        reference_page_rank(nodes, weights), abs=1e-8
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


@pytest.mark.parametrize("dataset", ["typical", "rough", "empty"])
def test_artist_page_rank_matches_reference(spark, datasets, dataset):
    artists, transitions = count_artist_transitions(datasets[dataset])
    actual = rows(music.artist_flow_rank(spark, datasets[dataset]))
    assert [row[:3] for row in actual] == [
        (
            artist,
            *(
                sum(n for pair, n in transitions.items() if pair[endpoint] == artist)
                for endpoint in (1, 0)
            ),
        )
        for artist in artists
    ]
    scores = {artist: score for artist, _, _, score in actual}
    assert scores == pytest.approx(reference_page_rank(artists, transitions), abs=1e-8)


def test_planted_communities_are_recovered_despite_a_hub(spark):
    communities = [range(10 * n, 10 * n + 8) for n in range(5)] + [
        range(90, 92),
        range(95, 96),
    ]
    edges = [(a, b, 5) for group in communities for a, b in combinations(group, 2)]
    edges += [(999, node, 2) for group in communities[:5] for node in group]
    nodes_df = make_df(
        spark,
        "node bigint",
        [(node,) for group in [*communities, [999]] for node in group],
    )
    labels_df = graph.detect_communities(
        nodes_df, make_df(spark, EDGES, edges), links_per_shard=16
    )
    members = defaultdict(set)
    for node, community in rows(labels_df):
        members[community].add(node)
    assert sorted(sorted(group - {999}) for group in members.values()) == list(
        map(list, communities)
    )


def get_validated_communities(spark, data_dir) -> tuple[dict, Counter]:
    """Validate the community metrics, then return each artist's community and the transition counts."""
    artists, transitions = count_artist_transitions(data_dir)
    actual = rows(music.artist_communities(spark, data_dir))
    labels = {artist: community for artist, community, *_ in actual}
    assert [row[0] for row in actual] == artists
    assert all(labels[community] == community for community in labels.values())
    assert {row[1]: row[2] for row in actual} == Counter(labels.values())
    for artist, *_, inside_share in actual:
        same_community = [
            labels[a] == labels[b]
            for a, b in transitions.elements()
            if artist in (a, b)
        ]
        assert inside_share == (
            sum(same_community) / len(same_community) if same_community else None
        )
    return labels, transitions


def test_artist_community_modularity_exceeds_threshold(spark, datasets):
    labels, transitions = get_validated_communities(spark, datasets["typical"])
    inside_share = (
        sum(n for (a, b), n in transitions.items() if labels[a] == labels[b])
        / transitions.total()
    )
    volumes = Counter(
        labels[artist] for pair in transitions.elements() for artist in pair
    )
    null_model_share = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert inside_share - null_model_share > 0.27


def test_plays_without_artist_do_not_link_communities(spark, datasets, tmp_path):
    artists = ["A", "B", "A", None, "a", "null", "", "Loner", "Loner"]
    plays = [
        (1, utc(f"2024-01-01T00:0{n}"), "Song", artist)
        for n, artist in enumerate(artists)
    ]
    labels, _ = get_validated_communities(
        spark, write_dataset(tmp_path, {"polled_plays": plays * 2})
    )
    assert labels == {"A": "A", "B": "A", "a": "a", "null": "a", "Loner": "Loner"}
    assert rows(music.artist_communities(spark, datasets["empty"])) == []


def test_graph_iterations_do_not_modify_caller_session_config(spark, monkeypatch):
    initial_conf = spark.conf.getAll
    observed_confs = []
    original_send = graph._ShardedGraph.send

    def send_spy(*args):
        observed_confs.append(spark.conf.getAll)
        return original_send(*args)

    monkeypatch.setattr(graph._ShardedGraph, "send", send_spy)
    nodes_df = make_df(spark, "node bigint", [(1,), (2,)])
    result_df = graph.shortest_path_lengths(
        nodes_df, make_df(spark, EDGES, [(1, 2)]), nodes_df.filter("node = 1")
    )
    assert (
        result_df.sparkSession is spark
        and observed_confs
        and all(conf == initial_conf for conf in observed_confs)
    )


def count_collaborators(spark, artist_lists) -> dict[int, int]:
    tracks = [
        (f"t{n}", [{"id": str(a)} for a in artists])
        for n, artists in enumerate(artist_lists)
    ]
    tracks_df = make_df(
        spark, "track_id string, artists array<struct<id string>>", tracks
    )
    results = rows(
        networks.compute_collaboration_distance(tracks_df),
        "artist_id",
        "n_collaborators",
    )
    return {int(artist): count for artist, count in results}


def test_collaborators_are_deduplicated_across_large_and_small_artist_lists(spark):
    rng = random.Random(5)
    artist_lists = [
        rng.sample(range(90), size) for size in [40, 30, 12, 9, 8, *[1, 2, 3] * 20]
    ]
    co_artists = defaultdict(set)
    for artists in artist_lists:
        for artist in artists:
            co_artists[artist].update(artists)
    assert count_collaborators(spark, artist_lists) == {
        artist: len(co_artists[artist]) - 1 for artist in co_artists
    }


def test_large_overlapping_artist_lists_avoid_pairwise_expansion(spark):
    """Generating every artist pair would produce 1.6 billion rows."""
    duets = [(artist, artist + 40_000) for artist in range(20_000)]
    counts = count_collaborators(spark, [range(40_000), range(20_000, 60_000), *duets])
    assert Counter(counts.values()) == {40_000: 40_000, 59_999: 20_000}


def test_page_rank_with_many_shards_uses_at_most_one_partition_per_core(spark):
    n_cores = spark.sparkContext.defaultParallelism
    nodes_df = spark.range(10 * n_cores).toDF("node")
    ring_df = nodes_df.selectExpr(
        "node AS source", f"(node + 1) % {10 * n_cores} AS target", "1 AS weight"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 5 * n_cores}):
        scores_df = graph.page_rank(nodes_df, ring_df, links_per_shard=2)
    assert scores_df.rdd.getNumPartitions() <= n_cores
    assert [score for _, score in rows(scores_df)] == pytest.approx(
        [0.1 / n_cores] * 10 * n_cores
    )

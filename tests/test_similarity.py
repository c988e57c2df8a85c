"""Compare set similarity and nearest-neighbor searches with brute-force results."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spinledger.operators import similarity
from spinledger.queries import listeners
from tests.builders import make_df
from tests.compare import rows, run_statement


def make_members_df(spark, sets):
    members = [
        (set_id, token) for set_id, tokens in enumerate(sets) for token in tokens
    ]
    return make_df(spark, "set_id bigint, token bigint", members)


def sets_with_universal_tokens(n_sets: int) -> list[set]:
    rng = random.Random(n_sets)
    return [
        {-1, -2, -3, *rng.sample(range(n_sets), rng.randrange(6))}
        for _ in range(n_sets)
    ]


def skewed_sets() -> list[set]:
    rng = random.Random(3)
    sets = [
        {int(rng.paretovariate(0.5)) % 50 for _ in range(n % 45)} for n in range(120)
    ]
    return sets + [set(range(50))] * 2


@pytest.mark.parametrize(
    "sets", [skewed_sets(), sets_with_universal_tokens(300)], ids=len
)
def test_nearest_sets_are_exact(spark, sets):
    expected = []
    for i, a in enumerate(sets):
        candidates = [
            (-len(a & b) / len(a | b), j) for j, b in enumerate(sets) if len(a & b) >= 3
        ]
        top_k = sorted(candidate for candidate in candidates if candidate[1] != i)[:5]
        expected += [
            (i, j, len(a & sets[j]), -key, rank)
            for rank, (key, j) in enumerate(top_k, 1)
        ]
    assert rows(
        similarity.find_nearest_sets(make_members_df(spark, sets), 5, 3)
    ) == sorted(expected)


def test_universal_tokens_do_not_cause_quadratic_candidate_count(spark):
    n_sets = 3_000
    members = similarity.add_set_sizes(
        make_members_df(spark, sets_with_universal_tokens(n_sets)), 3
    )
    assert similarity.find_top_k_candidates(members, 10, 3).count() < 30 * n_sets


def test_universal_sets_do_not_inflate_lsh_candidates_and_tiling_preserves_matches(
    spark,
):
    rng = random.Random(0)
    sets = [{*range(5), *rng.sample(range(2_000), 30)} for _ in range(600)]
    sets += [sets[0]] * 20 + [set(range(2_000))] * 3
    members = similarity.add_set_sizes(make_members_df(spark, sets), 10)
    candidates = set(
        rows(
            similarity.find_lsh_candidates(members, 0.4, sets_per_tile=4),
            "set_a",
            "set_b",
        )
    )
    assert set(combinations([0, *range(600, 620)], 2)) <= candidates and len(
        candidates
    ) < 4 * len(sets)


def test_similar_listeners_has_no_false_positives_and_high_recall(spark, data_root):
    expected = set(rows(run_statement(data_root / "sf0.1", "similar_listeners")))
    actual = set(rows(listeners.similar_listeners(spark, str(data_root / "sf0.1"))))
    assert actual <= expected and len(actual) >= 0.95 * len(expected)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def test_small_overlapping_sets_yield_only_top_k_candidates(spark):
    rng = random.Random(1)
    sets = [set(rng.sample(range(400), 40)) for _ in range(200)]
    members = similarity.add_set_sizes(make_members_df(spark, sets), 3)
    assert similarity.find_top_k_candidates(members, 5, 3).count() == 5 * len(sets)


def test_nearest_sets_are_exact_when_some_sets_exceed_token_limit(spark, monkeypatch):
    monkeypatch.setattr(similarity, "MAX_CARRIED_TOKENS", 12)
    test_nearest_sets_are_exact(spark, skewed_sets())


def test_frequent_tokens_do_not_cause_quadratic_lsh_candidate_count(spark):
    sets = [{*range(-5, 0), *range(12 * n, 12 * n + 12)} for n in range(500)]
    members = similarity.add_set_sizes(make_members_df(spark, [*sets, sets[0]]), 10)
    candidates = rows(similarity.find_lsh_candidates(members, 0.4), "set_a", "set_b")
    assert (0, 500) in candidates and len(candidates) < len(sets)

"""Tests for the recommendation and listener segmentation models."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from math import log
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spinledger import schemas
from spinledger.models import recommendations, segments
from spinledger.models.recommendations import PERSONAL, recommend
from spinledger.queries.inputs import load_full_history
from spinledger.session import checkpoint, settings, stage
from tests.builders import make_df, utc
from tests.compare import rows, run_statement


def read_history_rows(data_dir, *columns):
    return rows(
        run_statement(data_dir, "dated_history"), "listener_id", "played_at", *columns
    )


def test_personal_scores_equal_brute_force_over_all_links(spark, datasets):
    plays = read_history_rows(datasets["typical"], "track_id", "artist_name")
    counts = Counter()
    artists = defaultdict(set)
    adjacency = defaultdict(lambda: defaultdict(set))
    for listener, _, track_id, artist in filter(lambda play: play[2], plays):
        counts[listener, track_id] += 1
        for key in (track_id, (listener, track_id)):
            artists[key].update([artist] if artist else [])
    for (listener, ts, track, _), (next_listener, next_ts, next_track, _) in pairwise(
        plays
    ):
        same_session = listener == next_listener and next_ts - ts <= timedelta(
            minutes=30
        )
        if same_session and track and next_track and track != next_track:
            adjacency[track][next_track].add(listener)
            adjacency[next_track][track].add(listener)
    popularity = Counter(track_id for _, track_id in counts)
    by_artist = defaultdict(dict)
    for track_id in filter(artists.get, popularity):
        by_artist[min(artists[track_id])][track_id] = popularity[track_id]

    totals = Counter(listener for listener, _ in counts.elements())
    scores = {
        listener: Counter({t: n / len(counts) for t, n in popularity.items()})
        for listener in totals
    }
    for (listener, seed_track), n_plays in counts.items():
        neighbors = {
            t: len(listeners) for t, listeners in adjacency[seed_track].items()
        }
        for weights in (
            neighbors,
            by_artist[min(artists[listener, seed_track], default=None)],
        ):
            share = n_plays / totals[listener] / (sum(weights.values()) or 1)
            scores[listener].update(
                {t: share * weight for t, weight in weights.items()}
            )

    actual = recommend(load_full_history(spark, datasets["typical"]), depth=4)
    actual = rows(actual.filter(F.col("method") == PERSONAL).drop("method"))
    assert [row[3] for row in actual] == pytest.approx(
        [scores[r[0]][r[2]] / 3 for r in actual]
    )
    expected_top_scores = [
        sorted(
            (v / 3 for t, v in by_track.items() if (listener, t) not in counts),
            reverse=True,
        )[:10]
        for listener, by_track in sorted(scores.items())
    ]
    assert [row[3] for row in actual] == pytest.approx(sum(expected_top_scores, []))


def test_recommends_remaining_tracks_when_listener_has_played_nearly_all(spark):
    history = [(1, f"T{n}") for n in range(200)] * 2 + [
        (2, "obscure"),
        (2, "unheard of"),
    ]
    plays = [
        {
            "listener_id": listener,
            "played_at": utc("2020-01-01") + timedelta(n),
            "track_id": track,
        }
        for n, (listener, track) in enumerate(history)
    ]
    actual = recommend(make_df(spark, schemas.ALL_PLAYS, plays)).filter(
        f"method = '{PERSONAL}'"
    )
    assert rows(actual.filter("listener_id = 1"), "track_id") == [
        ("obscure",),
        ("unheard of",),
    ]


def test_identical_listeners_share_a_segment_even_if_others_are_empty(spark):
    schema = ", ".join(
        ["listener_id bigint", *(f"{name} double" for name in segments.FEATURE_COLUMNS)]
    )
    features_df = make_df(spark, schema, [(n, 0.0, 1.0, 1.0) for n in range(9)])
    assert rows(
        segments.compute_segment_centroids(segments.assign_segments(features_df))
    ) == [(0, 0, 1, 1, 9)]


def test_prunes_candidates_that_cannot_reach_top_k_before_staging(spark, monkeypatch):
    row_counts = []

    def stage_spy(df):
        df = stage(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(recommendations, "stage", stage_spy)
    plays = spark.range(6_000).selectExpr(
        "id % 300 AS listener_id",
        "timestamp_seconds(id) AS played_at",
        "string(pmod(xxhash64(id), 1000)) AS track_id",
        "string(pmod(xxhash64(id), 50)) AS artist_name",
    )
    assert recommend(plays).count() == 2 * 300 * 10
    assert max(row_counts) < 4 * 6_000


def test_scores_are_correct_with_split_listeners_and_broadcast_disabled(
    spark, datasets, monkeypatch
):
    monkeypatch.setattr(recommendations, "_LINKS_PER_PART", 200)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        test_personal_scores_equal_brute_force_over_all_links(spark, datasets)

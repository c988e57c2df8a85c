import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from spinledger.llm import quality, queries
from spinledger.llm.crf import ChainModel
from tests.compare import sort_rows, rows
from tests.llm.samples import (
    documents,
    make_df,
    edge_case_rows,
    generate_prose,
    read_stored_rows,
    with_clashing_columns,
)


def generate_low_quality_text(seed: int, n_words: int) -> str:
    """Generate synthetic text corrupted with uppercasing and symbol noise."""
    return generate_prose(seed, n_words).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    input_rows = [
        (i, generate_prose(i, 90) if i % 3 else generate_low_quality_text(i, 90))
        for i in range(150)
    ]
    label_rows = [(i, int(i % 3 > 0)) for i in range(150)]
    label_rows += [
        (1, 1),
        (2, 0),
        (None, 1),
        (901, 0),
        (904, None),
        (-906, 1),
        (909, 1),
        (5_000, 0),
    ]
    docs = with_clashing_columns(documents(spark, input_rows + edge_case_rows()))
    labels = with_clashing_columns(
        make_df(spark, label_rows, doc_id="int64", quality="int32")
    )
    return quality.train(docs, labels)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    crf = ChainModel(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    sequences = [rng.normal(size=(length, 3)) for length in (1, 7, 2, 5)]
    marginals, log_partition = [], 0.0
    for features in sequences:
        paths = np.array(list(itertools.product([0, 1], repeat=len(features))))
        transition_scores = crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        weights = np.exp(paths @ features @ crf.weights + transition_scores)
        marginals.extend(weights @ paths / weights.sum())
        log_partition += np.log(weights.sum())

    start_mask = np.concatenate(
        [np.arange(len(features)) == 0 for features in sequences]
    )
    log_odds = np.vstack(sequences) @ crf.weights
    assert crf.marginals(log_odds, start_mask) == pytest.approx(marginals)
    assert crf.forward_backward(log_odds, start_mask)[1] == pytest.approx(log_partition)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        generate_prose(1, 60),
        generate_prose(2, 60),
        "",
        generate_low_quality_text(3, 40),
        generate_prose(4, 60),
    ]
    docs = documents(spark, [(1, "\n".join(line.replace("\n", " ") for line in lines))])
    line_numbers, lengths, scores, labels = zip(
        *(row[1:] for row in rows(model.label_lines(docs)))
    )
    assert (line_numbers, labels) == ((0, 1, 3, 4), (True, True, False, True))
    mean = np.average(scores, weights=lengths)
    assert rows(model.score_documents(docs)) == [(1, pytest.approx(mean))]


def test_scores_all_edge_case_rows(spark, model):
    input_rows = [
        *edge_case_rows(),
        (1, generate_low_quality_text(500, 300)),
        (2, "a\n" * 200_000),
    ]
    docs = with_clashing_columns(documents(spark, input_rows))
    scored = rows(model.score_documents(docs))
    assert [row[:1] for row in scored] == sort_rows(row[:1] for row in input_rows)
    assert all(0 <= score <= 1 for _, score in scored)
    score = dict(scored)
    assert score[901] == score[902] == score[903] == 0
    assert score[1] < 0.1 < 0.9 < min(score[-906], score[909], score[None])

    filtered = model.keep_good(docs)
    assert filtered.columns == docs.columns
    assert rows(filtered, "doc_id") == [
        (i,) for i, value in scored if value >= quality.MIN_SCORE
    ]


def test_score_is_one_half_without_training_labels(spark):
    docs = documents(spark, [(1, generate_prose(1, 50))])
    untrained = quality.train(docs, make_df(spark, [], doc_id="int64", quality="int32"))
    assert rows(untrained.score_documents(docs)) == [(1, 0.5)]
    assert rows(untrained.score_documents(documents(spark, []))) == []


@pytest.mark.parametrize(
    "max_documents, max_lines, n_taken", [(7, 1_000, 7), (60, 50, 12)]
)
def test_samples_whole_documents_within_document_and_line_limits(
    spark, monkeypatch, max_documents, max_lines, n_taken
):
    monkeypatch.setattr(
        ChainModel, "fit", lambda features, start_mask, *_: start_mask.tolist()
    )
    docs = documents(spark, [(i, f"Line {i}.\n" * 4) for i in range(60)] * 2)
    labels = make_df(
        spark, [(i, i % 2) for i in range(60)], doc_id="int64", quality="int32"
    )
    start_mask = quality.train(docs, labels, max_documents, max_lines).chain
    assert start_mask == [True, False, False, False] * n_taken


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "quality"))
    correct_by_label = {0: [], 1: []}
    for doc_id, held_out, score, predicted in rows(
        queries.compute_quality_scores(spark, data_dir)
    ):
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert predicted == (score >= 0.3)
        if held_out and doc_id in labels:
            correct_by_label[labels[doc_id]].append(predicted == labels[doc_id])
    assert np.mean(correct_by_label[0]) >= 0.95 and np.mean(correct_by_label[1]) >= 0.99


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    flipped = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels = queries.read_table(spark, corpus_dir, "labels").withColumn(
        "quality", flipped
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    baseline, retrained = (
        queries.train_quality_model(spark, str(d)).chain for d in (corpus_dir, tmp_path)
    )
    assert baseline.weights.tolist() == retrained.weights.tolist()

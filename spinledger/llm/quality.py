"""Document quality scoring with a line-level conditional random field (CRF).

Each non-blank line is classified as good or bad using its own features and those of the previous
and next lines. A document's score is the expected fraction of its bytes in good lines. The model
uses only text features, has a few dozen parameters, and requires no shuffle for scoring.
"""

import string
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinledger.llm import corpus
from spinledger.llm.batches import map_chunks, split_batches
from spinledger.llm.crf import ChainModel
from spinledger.operators.ordering import Order
from spinledger.session import ship_package, stage

MIN_SCORE = 0.3

# Size limits for the training sample.
MAX_DOCUMENTS = 4_000
MAX_LINES = 150_000

# Each class's fraction of a line is a feature. A byte belongs to the first class that contains it.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
    b"|/\\<>",
    bytes(range(0x80)),
    bytes(range(0x100)),
]
_BYTE_CLASS_TABLE = bytes(
    next(class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members)
    for byte in range(256)
)
_N_LINE_FEATURES = 2 * len(_BYTE_CLASSES) + 6
_LINES_PER_RUN = 4


@dataclass(frozen=True)
class _Lines:
    """Per-line arrays: document index (`text`), line `number`, `length` and features (`own`)."""

    text: np.ndarray
    number: np.ndarray
    length: np.ndarray
    own: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "_Lines":
        lines, line_stats = [], []
        for index, text in enumerate(texts):
            seen = set()
            for line_no, line in enumerate(text.splitlines()):
                if words := line.split():
                    repeat_counts = len(words) - len(set(words)), sum(
                        map(eq, words, words[1:])
                    )
                    flags = words[-1][-1] in b".?", line in seen
                    line_stats.append(
                        (index, line_no, len(line), len(words), *repeat_counts, *flags)
                    )
                    lines.append(line)
                    seen.add(line)
        text, line_no, length, n_words, n_repeats, n_adjacent_repeats, *flags = (
            np.array(line_stats, np.int64).reshape(-1, 8).T
        )
        n_classes = len(_BYTE_CLASSES)
        flat_indices = np.repeat(np.arange(len(lines)) * n_classes, length)
        flat_indices += np.frombuffer(
            b"".join(lines).translate(_BYTE_CLASS_TABLE), np.uint8
        )
        counts = np.bincount(flat_indices, minlength=len(lines) * n_classes).reshape(
            -1, n_classes
        )
        features = [
            counts / length[:, None],
            np.sqrt(counts / length[:, None]),
            np.log(length) / 8,
            np.log(length / n_words) / 4,
            n_repeats / n_words,
            n_adjacent_repeats / n_words,
            *flags,
        ]
        return cls(text, line_no, length, np.column_stack(features))


@dataclass(frozen=True)
class QualityModel:
    """A trained line model. Rows are scored independently, so ids and duplicates have no effect."""

    chain: ChainModel

    def score(self, text: Column) -> Column:
        """Score the quality of a full text from 0 to 1. Null or blank text scores 0."""

        def score_batch(data: pa.Array) -> pa.Array:
            batch = pa.record_batch({"data": data})
            chunk_scores = [
                self.scores(chunk["data"].to_pylist())
                for chunk in split_batches([batch])
            ]
            return pa.array(np.concatenate([[], *chunk_scores]))

        return F.arrow_udf(score_batch, "double")(
            F.coalesce(text, F.lit("")).cast("binary")
        )

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Score in-memory texts, rounding so that results do not depend on batch composition."""
        lines = _Lines.of(texts)
        good_bytes = np.bincount(
            lines.text, self._marginals(lines) * lines.length, len(texts)
        )
        return np.round(
            good_bytes
            / np.maximum(np.bincount(lines.text, lines.length, len(texts)), 1),
            9,
        )

    def score_documents(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score` for every row."""
        ship_package(docs.sparkSession)
        return docs.select(corpus.doc_id(), self.score(corpus.text()).alias("score"))

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to rows that score at least `min_score`."""
        ship_package(docs.sparkSession)
        return docs.filter(self.score(corpus.text()) >= min_score)

    def label_lines(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, 0-based `line_no`, `n_bytes`, `p_good`, `is_good` per non-blank line."""

        def label_chunk(chunk: pa.RecordBatch) -> list:
            lines = _Lines.of(chunk["data"].to_pylist())
            p_good = self._marginals(lines)
            return [
                chunk["doc_id"].take(lines.text),
                lines.number,
                lines.length,
                p_good,
                p_good >= 0.5,
            ]

        schema = (
            "doc_id long, line_no long, n_bytes long, p_good double, is_good boolean"
        )
        return map_chunks(
            docs.select(corpus.doc_id(), corpus.text_bytes()), label_chunk, schema
        )

    def _marginals(self, lines: _Lines) -> np.ndarray:
        *weights, bias = np.split(
            self.chain.weights, _N_LINE_FEATURES * np.arange(1, 4)
        )
        neighbours = zip(weights, _get_neighbour_indices(lines.text))
        log_odds = sum(((lines.own @ w)[indices] for w, indices in neighbours), bias)
        return self.chain.marginals(log_odds, _chain_start_mask(lines.text))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_lines: int = MAX_LINES,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit the model to `labels` (`doc_id`, `quality` 0 or 1). Lines inherit their document's label.

    Whole labelled documents are sampled in order of their hashed id, up to `max_documents`
    documents and `max_lines` lines in total. Documents with more than a tenth of `max_lines` are
    skipped. Null labels, conflicting labels and labels without an id are ignored. If there are no
    labels, every line is predicted good with probability 0.5.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(corpus.doc_id())
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .orderBy(sample_order)
        .limit(max_documents)
    )

    def extract_features(chunk: pa.RecordBatch) -> list:
        lines = _Lines.of(chunk["data"].to_pylist())
        offsets = (
            np.searchsorted(lines.text, np.arange(len(chunk) + 1)) * _N_LINE_FEATURES
        )
        line_features = pa.ListArray.from_arrays(
            offsets, lines.own.ravel().astype(np.float32)
        )
        return [chunk["doc_id"], chunk["label"], line_features]

    labelled_docs = docs.select(corpus.doc_id(), corpus.text_bytes()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    featurized_docs = map_chunks(
        labelled_docs, extract_features, "doc_id long, label long, own array<float>"
    )
    sample = _take_within_limits(
        featurized_docs, sample_order, max_documents, max_lines
    )
    line_features = sample["own"].combine_chunks()
    doc_indices = np.repeat(
        np.arange(len(line_features)),
        line_features.value_lengths().to_numpy() // _N_LINE_FEATURES,
    )
    permutation = _mix_line_order(doc_indices)
    line_features = (
        line_features.flatten().to_numpy().reshape(-1, _N_LINE_FEATURES)[permutation]
    )
    features = np.column_stack(
        [
            *(
                line_features[indices]
                for indices in _get_neighbour_indices(doc_indices)
            ),
            np.ones(len(doc_indices)),
        ]
    )
    line_labels = sample["label"].to_numpy()[doc_indices[permutation]]
    return QualityModel(
        ChainModel.fit(features, _chain_start_mask(doc_indices), line_labels, penalty)
    )


def _take_within_limits(
    featurized_docs: DataFrame, order: Order, max_documents: int, max_lines: int
) -> pa.Table:
    """Collect the first documents in `order` that fit within `max_documents` and `max_lines`.

    Selection uses only line counts, so no task has to collect the features of unselected documents.
    """
    n_lines = F.size("own") / _N_LINE_FEATURES
    helper_columns = {
        "row": F.monotonically_increasing_id(),
        "tie": F.xxhash64("own"),
        "n_lines": n_lines,
    }
    eligible_docs = stage(
        featurized_docs.filter(n_lines.between(1, max_lines / 10)).withColumns(
            helper_columns
        )
    )
    cumulative_window = Window.orderBy(*order, "tie").rowsBetween(
        Window.unboundedPreceding, 0
    )
    selected_rows = (
        eligible_docs.drop("own")
        .orderBy(*order, "tie")
        .limit(max_documents)
        .select("row", F.sum("n_lines").over(cumulative_window).alias("lines_so_far"))
        .filter(F.col("lines_so_far") <= max_lines)
    )
    return (
        eligible_docs.join(F.broadcast(selected_rows), "row")
        .toArrow()
        .sort_by("lines_so_far")
    )


def _mix_line_order(doc_indices: np.ndarray) -> np.ndarray:
    """Return a permutation that randomly reorders runs of lines across odd-indexed documents.

    Inherited labels are constant within a document. This augmentation adds label transitions to
    the training data, so that the model can detect a bad line among good ones.
    """
    permutation = np.arange(len(doc_indices))
    rng = np.random.default_rng(0)
    mix_indices = permutation[doc_indices % 2 == 1]
    run_ids = np.cumsum(
        _chain_start_mask(doc_indices[mix_indices])
        | (rng.random(len(mix_indices)) < 1 / _LINES_PER_RUN)
    )
    permutation[mix_indices] = mix_indices[
        np.argsort(rng.random(len(mix_indices) + 1)[run_ids], kind="stable")
    ]
    return permutation


def _chain_start_mask(chain_ids: np.ndarray) -> np.ndarray:
    return np.diff(chain_ids, prepend=-1) != 0


def _get_neighbour_indices(doc_indices: np.ndarray) -> list[np.ndarray]:
    """Return the current, previous and next line indices, clamped at document boundaries."""
    indices = np.arange(len(doc_indices))
    return [
        indices,
        indices - ~_chain_start_mask(doc_indices),
        indices + (np.diff(doc_indices, append=-1) == 0),
    ]

"""Detect credentials and classify them as live or example by their frequency across owners.

Each candidate value is hashed, and distinct repositories and owners are counted per hash across
the corpus. A value shared by many owners is treated as an example copied from documentation. A
high-entropy value with a single owner is probably live. Extracted values are never shuffled or
returned in plain text.
"""

import hashlib
import math
import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.llm import corpus
from spinledger.llm.batches import as_columns, as_rows, map_chunks
from spinledger.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from spinledger.operators.joins import skew_join
from spinledger.session import stage

# Spans of these kinds are always reported: an assignment to a name like `password`, a cloud
# access key id, and a long hex string.
BASE_KINDS = ("assign", "access", "hex")

# Any other random-looking word is reported only if it is classified as live.
OWNED = "owned"

KINDS = (*BASE_KINDS, OWNED)
LIVE = "live"
EXAMPLE = "example"
UNCLEAR = "unclear"
MASK = "[REDACTED]"

_SECRET_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")

_MIN_WORD_LENGTH = 20
_WORD_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
_LONG_WORD_PATTERN = re.compile(
    f"[{re.escape(_WORD_CHARACTERS)}]{{{_MIN_WORD_LENGTH},}}"
)
_IS_WORD_BYTE = bytes(chr(byte) in _WORD_CHARACTERS for byte in range(256))

# Keywords that mark a value as a placeholder.
_PLACEHOLDER_PATTERN = re.compile(
    "example|sample|dummy|changeme|placeholder|your|xxxx", re.IGNORECASE
)


class Candidate(NamedTuple):
    """A span in code points, end exclusive. For assignments, the value excludes the name."""

    kind: str
    start: int
    value_start: int
    end: int


def find_candidates(data: bytes) -> list[Candidate]:
    """Return `BASE_KINDS` matches (leftmost, non-overlapping per kind) and random-looking words."""
    # Two cheap byte-level prefilters skip the regexes for nearly all texts.
    lowered, text, candidates = data.lower(), data.decode(errors="replace"), []
    if any(keyword in lowered for keyword in _SECRET_KEYWORDS):
        matches = (
            m
            for m in _ASSIGNMENT_PATTERN.finditer(text)
            if len(m[2]) >= _MIN_ASSIGNED_LENGTH
        )
        candidates += [Candidate("assign", m.start(), *m.span(2)) for m in matches]
    if b"\1" * _MIN_WORD_LENGTH in data.translate(_IS_WORD_BYTE):
        for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
            candidates += [
                Candidate(kind, m.start(), *m.span()) for m in pattern.finditer(text)
            ]
        candidates += _find_random_words(
            text, sorted((c.start, c.end) for c in candidates)
        )
    return candidates


def is_likely_live_secret(value: str) -> bool:
    """Return whether a value has high entropy and contains no placeholder keyword."""
    entropy_bits = -sum(n * math.log2(n / len(value)) for n in Counter(value).values())
    return (
        entropy_bits >= 24
        and entropy_bits >= 2.5 * len(value)
        and not _PLACEHOLDER_PATTERN.search(value)
    )


def _find_random_words(
    text: str, matched_spans: list[tuple[int, int]]
) -> Iterator[Candidate]:
    """Yield long words outside `matched_spans` that often switch between cases and digits."""
    max_ends = list(accumulate((end for _, end in matched_spans), max, initial=0))
    for word in _LONG_WORD_PATTERN.finditer(text):
        char_classes = [(c.isdigit(), c.isupper()) for c in word[0] if c.isalnum()]
        n_transitions = sum(a != b for a, b in pairwise(char_classes))
        is_unmatched = (
            max_ends[bisect_left(matched_spans, (word.end(),))] <= word.start()
        )
        if (
            is_unmatched
            and len(set(char_classes)) == 3
            and n_transitions >= 0.4 * len(word[0])
        ):
            yield Candidate(OWNED, word.start(), *word.span())


@dataclass(frozen=True)
class SecretScanner:
    """Secret scanner that attributes documents using the `owner` and `repository` columns.

    A value is an `EXAMPLE` if it appears across at least `example_owners` owners and
    `example_repositories` repositories, `LIVE` if it has one owner and passes
    `is_likely_live_secret`, and `UNCLEAR` otherwise. Null counts as one owner, or as one
    repository of its owner. Duplicate rows do not affect either count.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5

    def findings(self, docs: DataFrame) -> DataFrame:
        """Return one row per detected span.

        Columns are `doc_id`, the `Candidate` fields, `value_hash`, `n_repositories`, `n_owners`
        and `verdict`.
        """
        return (
            self._findings(docs)
            .select(corpus.doc_id_from_key(), "secret.*")
            .drop("rank")
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and a `secrets` array of findings sorted by start and kind."""
        secrets = F.sort_array(F.collect_list("secret")).alias("secrets")
        scanned = corpus.join_doc_results(
            docs, self._findings(docs).groupBy(KEY_COLUMNS).agg(secrets)
        )
        return scanned.select(
            corpus.doc_id_from_key(), F.coalesce("secrets", F.array()).alias("secrets")
        )

    def redact(self, docs: DataFrame, keep_examples: bool = False) -> DataFrame:
        """Replace detected values with `MASK`, leaving other texts and nulls unchanged."""
        should_redact = (
            F.col("secret.verdict") != EXAMPLE if keep_examples else F.lit(True)
        )
        span = F.array("secret.value_start", "secret.end")
        spans = (
            self._findings(docs)
            .filter(should_redact)
            .groupBy(KEY_COLUMNS)
            .agg(F.collect_list(span))
        )
        # Only serialize texts to the Python worker if they have a span to redact.
        text = F.col("doc.text")
        text_to_redact = F.when(F.col("spans").isNotNull(), text).cast("binary")
        masked = F.arrow_udf(_mask_spans, "string")(text_to_redact, "spans")
        return (
            corpus.join_doc_results(docs, spans.toDF(*KEY_COLUMNS, "spans"))
            .select(
                F.col("doc").withField("text", F.coalesce(masked, text)).alias("doc")
            )
            .select("doc.*")
        )

    def _findings(self, docs: DataFrame) -> DataFrame:
        candidates = stage(self._candidates(docs))
        value_stats = (
            candidates.groupBy("value_hash", "looks_live", "owner", "repository")
            .count()
            .groupBy("value_hash", "looks_live", "owner")
            .count()
            .groupBy("value_hash", "looks_live")
            .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
            .select(
                "value_hash",
                "n_repositories",
                "n_owners",
                self._verdict().alias("verdict"),
            )
        )
        spans = candidates.select(
            *KEY_COLUMNS, *Candidate._fields, "value_hash"
        ).distinct()
        rank = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("rank")
        secret = F.struct(
            "start", rank, "kind", "value_start", "end", *value_stats.columns
        )
        return (
            skew_join(
                spans, value_stats, ["value_hash"], spread_by=KEY_COLUMNS, how="inner"
            )
            .filter((F.col("kind") != OWNED) | (F.col("verdict") == LIVE))
            .select(*KEY_COLUMNS, secret.alias("secret"))
        )

    def _verdict(self) -> Column:
        n_owners = F.col("n_owners")
        n_repositories = F.col("n_repositories")
        is_example = (n_owners >= self.example_owners) & (
            n_repositories >= self.example_repositories
        )
        is_live = (n_owners == 1) & F.col("looks_live")
        return F.when(is_example, EXAMPLE).when(is_live, LIVE).otherwise(UNCLEAR)

    def _candidates(self, docs: DataFrame) -> DataFrame:
        def extract_candidates(chunk: pa.RecordBatch) -> Iterator[tuple]:
            for *doc_fields, data in as_rows(chunk):
                candidates = find_candidates(data)
                text = data.decode(errors="replace") if candidates else ""
                for span in candidates:
                    value = text[span.value_start : span.end]
                    digest = hashlib.blake2b(value.encode(), digest_size=16).digest()
                    yield *doc_fields, *span, digest, is_likely_live_secret(value)

        texts = docs.select(
            *corpus.key(),
            F.col(self.owner).cast("string").alias("owner"),
            F.col(self.repository).cast("string").alias("repository"),
            corpus.text_bytes(),
        )
        schema = (
            f"{KEY_SCHEMA}, owner string, repository string, kind string, start long,"
            " value_start long, end long, value_hash binary, looks_live boolean"
        )
        return map_chunks(
            texts, lambda chunk: as_columns(extract_candidates(chunk)), schema
        )


def _mask_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def mask_text(data: bytes, doc_spans: list[list[int]]) -> str:
        text = data.decode(errors="replace")
        parts = []
        cursor = 0
        for start, end in sorted(doc_spans):
            if start >= cursor:
                parts += [text[cursor:start], MASK]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            mask_text(data, doc_spans) if doc_spans else None
            for data, doc_spans in pairs
        ],
        pa.string(),
    )

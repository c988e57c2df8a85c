"""All credentials in this file are fake test values."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from spinledger.llm import queries
from spinledger.llm.secret_scan import BASE_KINDS, MASK, SecretScanner, find_candidates
from tests.compare import sort_rows, rows
from tests.llm.samples import (
    documents,
    edge_case_rows,
    read_stored_rows,
    with_clashing_columns,
)

ACCESS_KEY = "AKIA" + "Q7ZP2M4XW9RT5KD3"
UNIQUE_TOKEN = "q7Zp2Mx4Wr9Tk5Dn3Vb8Lc"
COPIED_TOKEN = "h4Gt8Yw2Kq6Jz9Xs5Fd7Nm"

ASSIGN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "PassWd",
    "=",
    ": ",
    "'",
    " ",
    "AKIA",
    "😀",
    "abc",
]
FRAGMENTS += ["token=", "01234567", "ZZZZZZZZ"]


def base_spans(text: str) -> list[tuple]:
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    actual = [
        (c.kind, c.start, c.end)
        for c in find_candidates(text.encode())
        if c.kind in BASE_KINDS
    ]
    assert sorted(actual) == sorted(base_spans(text))


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    examples = [
        (i, f"use {ACCESS_KEY} or {COPIED_TOKEN}", f"owner{i % 4}") for i in range(8)
    ]
    live = [
        (10 + i, f"😀 {UNIQUE_TOKEN} token: 9f8e7d6c5b4a", "owner0") for i in range(2)
    ]
    weak = [(20, "password=changeme in Ordinary_Long_Name_2024", "owner1")]
    docs = documents(spark, [*examples, *live, live[0], *weak])
    columns = "doc_id", "kind", "start", "n_repositories", "n_owners", "verdict"
    assert rows(SecretScanner().findings(docs), *columns) == sort_rows(
        [(i, "access", 4, 8, 4, "example") for i in range(8)]
        + [
            (i, *span, 2, 1, "live")
            for i in (10, 11)
            for span in (("owned", 2), ("assign", 25))
        ]
        + [(20, "assign", 0, 1, 1, "unclear")]
    )
    redacted = dict(
        rows(SecretScanner().redact(docs, keep_examples=True), "doc_id", "text")
    )
    assert redacted[0] == examples[0][1] and redacted[10] == f"😀 {MASK} token: {MASK}"


def test_scans_edge_case_rows_and_masks_only_secrets(spark):
    leak = f"é secret='{'ab12' * 8}' {ACCESS_KEY}."
    masked = f"é secret='{MASK}' {MASK}."
    secret_rows = [
        (1, leak, None),
        (1, leak, None),
        (None, leak),
        (2, " ".join([leak] * 5_000)),
    ]
    docs = with_clashing_columns(documents(spark, edge_case_rows() + secret_rows))

    counts = rows(SecretScanner().scan(docs).selectExpr("doc_id", "size(secrets)"))
    clean_counts = [(doc_id, 0) for doc_id, _ in edge_case_rows()]
    assert counts == sort_rows([*clean_counts, (1, 3), (1, 3), (None, 3), (2, 15_000)])
    redacted_df = SecretScanner().redact(docs)
    assert redacted_df.columns == docs.columns
    assert rows(redacted_df, "doc_id", "text") == sort_rows(
        edge_case_rows()
        + [(row[0], row[1].replace(leak, masked)) for row in secret_rows]
    )


def test_empty_input(spark):
    assert rows(SecretScanner().scan(documents(spark, []))) == []


def test_query_matches_reference_regexes(spark, corpus_dir):
    expected = []
    for doc_id, text in read_stored_rows(corpus_dir, "documents", "doc_id", "text"):
        spans = base_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert [
        row[:6] for row in rows(queries.find_secret_spans(spark, corpus_dir))
    ] == sort_rows(expected)

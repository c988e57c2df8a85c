import hashlib
import itertools
import json
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinledger.llm import bpe, queries
from spinledger.llm.automaton import START_STATE, TokenAutomaton
from spinledger.llm.vocabulary import Vocabulary, read_definition
from tests.compare import sort_rows, rows
from tests.llm.samples import (
    documents,
    edge_case_rows,
    read_stored_rows,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "'",
    "'s",
    "'ll",
    "'re",
    "'T",
    "l",
    "e",
    "a",
]
EDGE_CASE_FRAGMENTS += [
    "é",
    "1",
    "½",
    "!",
    "😀",
    "\u0301",
    "<|endoftext|>",
    "<|",
    "the",
    "aaa",
    "...",
    "\x00",
]


@pytest.fixture(scope="module")
def automaton():
    return TokenAutomaton(Vocabulary.parse(read_definition()))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_edge_case_texts_match_reference_encoding_and_round_trip(
    automaton, tokenizer, texts
):
    ids = automaton.encode([text.encode() for text in texts])
    assert ids.to_pylist() == [reference_token_ids(tokenizer, text) for text in texts]
    assert automaton.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_reference_across_unicode_range(automaton, tokenizer):
    code_points = [*range(0x3000), *range(0xE000, sys.maxunicode, 211)]
    text = "".join(f"a{chr(code_point)}'s" for code_point in code_points)
    assert automaton.encode([text.encode()]).to_pylist() == [
        reference_token_ids(tokenizer, text)
    ]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=8))
def test_automaton_accepts_exactly_the_canonical_bpe_sequences(index_pairs):
    token_bytes = [bytes([byte]) for byte in range(256)]
    merges = []
    token_ids = list(b"ab")
    for index_pair in index_pairs:
        left, right = (token_ids[index % len(token_ids)] for index in index_pair)
        if token_bytes[left] + token_bytes[right] not in token_bytes:
            merges.append((left, right, len(token_bytes)))
            token_ids.append(len(token_bytes))
            token_bytes.append(token_bytes[left] + token_bytes[right])
    small_automaton = TokenAutomaton(Vocabulary(token_bytes, merges, {}))

    for tokens in itertools.product(token_ids, repeat=3):
        word = b"".join(token_bytes[token] for token in tokens)
        merged = word.decode()
        for left, right, merged_id in merges:
            merged = merged.replace(chr(left) + chr(right), chr(merged_id))
        assert small_automaton.encode_word(word) == list(map(ord, merged))
        state = START_STATE
        for token in tokens:
            state = None if state is None else small_automaton.step(state, token)
        assert (state is not None) == (
            list(tokens) == small_automaton.encode_word(word)
        )


def test_edge_case_rows_round_trip(spark, tokenizer):
    input_rows = [*edge_case_rows(), (1, "a" * 100_000)]
    encoded = bpe.encode(with_clashing_columns(documents(spark, input_rows)))
    expected = [
        (doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in input_rows
    ]
    assert rows(encoded, "doc_id", "token_ids") == sort_rows(expected)
    assert rows(bpe.decode(encoded)) == sort_rows(
        (i, text or "") for i, text in input_rows
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, tokenizer):
    truncated_ids = reference_token_ids(tokenizer, "😀")[:1]
    input_rows = [(1, None), (2, [64, None, -1, 10**6, 65]), (3, truncated_ids)]
    encoded = spark.createDataFrame(input_rows, "doc_id long, token_ids array<int>")
    assert rows(bpe.decode(encoded)) == [
        (1, ""),
        (2, "ab"),
        (3, tokenizer.decode(truncated_ids)),
    ]


def test_empty_input(spark):
    assert rows(bpe.decode(bpe.encode(documents(spark, [])))) == []


def test_rejects_unsupported_tokenizer():
    lowercase_config = json.loads(read_definition()) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError):
        Vocabulary.parse(json.dumps(lowercase_config))


def test_query_matches_reference_tokenizer(spark, corpus_dir, tokenizer):
    expected = []
    for doc_id, text in read_stored_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = reference_token_ids(tokenizer, text)
        payloads = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert rows(queries.run_bpe_round_trip(spark, corpus_dir)) == sort_rows(expected)

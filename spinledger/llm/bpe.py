"""Shuffle-free byte-level BPE encoding and decoding of documents.

The merges are compiled once into a `TokenAutomaton` and broadcast. Its size depends only on the
vocabulary.
"""

from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.llm import corpus, word_encoder
from spinledger.llm.automaton import TokenAutomaton
from spinledger.llm.batches import map_chunks
from spinledger.llm.vocabulary import Vocabulary, read_definition


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens` and `token_ids`, matching `tokenizers` output.

    No special tokens are added, but any that appear in the text are mapped to their ids. Null or
    empty text produces no tokens. With `packed`, the ids are little-endian 32-bit integers in a
    binary value instead of an array. With `decoded`, a `text` column holds the decoded ids.
    """
    automaton, _ = _get_broadcast_automaton(
        docs.sparkSession.sparkContext, read_definition(tokenizer_path)
    )

    def encode_chunk(chunk: pa.RecordBatch) -> list:
        ids = automaton.value.encode(chunk["data"].to_pylist())
        token_ids = word_encoder.pack_token_ids(ids) if packed else ids
        columns = [chunk["doc_id"], ids.value_lengths(), token_ids]
        return [*columns, automaton.value.decode(ids)] if decoded else columns

    schema = (
        f"doc_id long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    )
    texts = docs.select(corpus.doc_id(), word_encoder.valid_text_bytes())
    if not decoded:
        return map_chunks(texts, encode_chunk, schema)
    return map_chunks(texts, encode_chunk, f"{schema}, text binary").withColumn(
        "text", _decoded_text()
    )


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's `token_ids` array, returning `doc_id` and `text`.

    Null and out-of-vocabulary ids are skipped, and a null array decodes to an empty string.
    Invalid UTF-8 sequences are replaced with U+FFFD.
    """
    context = encoded.sparkSession.sparkContext
    automaton, vocab_size = _get_broadcast_automaton(
        context, read_definition(tokenizer_path)
    )
    valid_ids = F.filter("token_ids", lambda token: token.between(0, vocab_size - 1))
    return map_chunks(
        encoded.select(corpus.doc_id(), F.coalesce(valid_ids, F.array()).alias("ids")),
        lambda chunk: [chunk["doc_id"], automaton.value.decode(chunk["ids"])],
        "doc_id long, text binary",
        payload="ids",
    ).withColumn("text", _decoded_text())


def _decoded_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string"))


@lru_cache(maxsize=2)
def _get_broadcast_automaton(
    context: SparkContext, definition: str
) -> tuple[Broadcast, int]:
    """Return a tokenizer's broadcast automaton and vocabulary size."""
    vocabulary = Vocabulary.parse(definition)
    return context.broadcast(TokenAutomaton(vocabulary)), len(vocabulary.labels)

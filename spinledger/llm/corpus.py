"""Document keys, and helpers for joining results back to their documents.

Corpus-wide operations run on narrow rows that carry `KEY_COLUMNS` instead of the text. The key is
never null, and two rows share it only if they have the same id and text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.operators.joins import sparse_join

KEY_COLUMNS = ["doc_key", "text_key"]
KEY_SCHEMA = "doc_key long, text_key long"

# Replaces a null id where a number is required. Avoids the maximum long, which could be a real id.
NULL_ID_SENTINEL = 2**63 - 977


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, aliased as `data`."""
    return text().cast("binary").alias("data")


def doc_key() -> Column:
    """Return the id, replacing null with `NULL_ID_SENTINEL` so that null ids sort last."""
    return F.coalesce(doc_id(), F.lit(NULL_ID_SENTINEL)).alias("doc_key")


def doc_id_from_key() -> Column:
    """Convert the `doc_key` column back to a nullable document id."""
    return F.nullif("doc_key", F.lit(NULL_ID_SENTINEL)).alias("doc_id")


def key() -> list[Column]:
    """Return the expressions for `KEY_COLUMNS`."""
    return [doc_key(), F.xxhash64(text()).alias("text_key")]


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `docs` to `results` on `KEY_COLUMNS`.

    Each document is nested in a `doc` struct to avoid column name collisions. Documents are not
    shuffled if the measured size of `results` is small enough to broadcast. Otherwise, only
    documents that may have a match are shuffled.
    """
    return sparse_join(
        docs.select(F.struct("*").alias("doc"), *key()), results, KEY_COLUMNS, how
    )

"""Corpus operators exposed as `(spark, data_dir)` queries that return digests of bulk output.

`data_dir` contains the Parquet tables `documents`, `labels`, `benchmark` and `pages`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spinledger.llm import (
    bpe,
    corpus,
    decontamination,
    quality,
    repeats,
    sharding,
    simhash,
    token_files,
    url_filter,
)
from spinledger.llm.secret_scan import BASE_KINDS, EXAMPLE, LIVE, SecretScanner
from spinledger.session import scratch_folder
from spinledger.sources.dataset import Dataset
from spinledger.sources.table import literal_dataframe

END_ID = 2
N_SHARDS = 8
N_FOLDS = 5

# Crawl allow/block rules, as (verdict, host, path).
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(Dataset(spark, data_dir).location(name))


def find_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to benchmark items when they contain 80% or more of the item's word 5-grams."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, items)


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of 200 bytes or more, and hash the remaining bytes."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def find_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts by kind and verdict (live or example)."""

    def count_secrets(field: str, value: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret[field] == value)
        return F.size(matches).cast("long").alias(f"n_{value}")

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    base_secrets = F.filter("secrets", lambda secret: secret["kind"].isin(*BASE_KINDS))
    scanned = SecretScanner().scan(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in BASE_KINDS),
        F.sha2(format_spans(base_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        *(count_secrets("verdict", verdict) for verdict in (LIVE, EXAMPLE)),
    )


def find_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train a quality model on the dataset, excluding the labels in the held-out fold."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.train(docs, labels.filter(~_is_held_out()))


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_quality_model(spark, data_dir).score_documents(docs)
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted"),
    )


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, packed=True, decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def run_token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    path = scratch_folder(spark, "tokens")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), path, END_ID)
    return token_files.read_tokens(spark, path, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def assign_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents")
    checksum = F.crc32(corpus.text()).alias("text_crc32")
    return sharding.shard_documents(docs, N_SHARDS, carry=[checksum]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def get_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to allow or block each page. Pages that match no rule are allowed."""
    rules = literal_dataframe(
        spark, URL_RULES, StructType.fromDDL(url_filter.RULE_SCHEMA)
    )
    return url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)

"""From raw documents to token ids: quality, near duplicates, benchmark leaks, secrets, BPE.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the full output of the previous stage.
`sf_dir` contains the `documents`, `labels` and `benchmark` tables. Every stage except the last
preserves its input columns, regardless of their names. Rows with null or duplicate ids are
processed like any other document, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.llm import bpe, decontamination, simhash
from spinledger.llm.queries import train_quality_model, read_table
from spinledger.llm.secret_scan import MASK, SecretScanner
from spinledger.llm.stages import StageStore
from spinledger.session import build_session, scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the dataset's quality model, including null and blank texts."""
    return train_quality_model(spark, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row per SimHash group. Duplicate rows share a group, as do blank texts."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars` for masked texts, preserving all rows and nulls."""
    n_chars = F.when(F.col("text").contains(MASK), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return SecretScanner().redact(docs).withColumn("n_chars", n_chars)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `token_ids` and decoded `text` (empty for null)."""
    return bpe.encode(docs, decoded=True)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    return resume(StageStore(spark, scratch_folder(spark, "stage")), sf_dir)


def resume(store: StageStore, sf_dir: str) -> DataFrame:
    """Like `run`, but persist the results in `store` and skip stages already stored there."""
    return store.run(STAGES, read_table(store.spark, sf_dir, "documents"), sf_dir)


def main() -> None:
    """Run the pipeline from the command line or through `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the result as Parquet")
    parser.add_argument(
        "--work", help="folder for the stages' results; name it again to resume"
    )
    args = parser.parse_args()
    spark = build_session()
    store = StageStore(spark, args.work or scratch_folder(spark, "stage"))
    resume(store, args.data).write.parquet(args.output)
    for name, _ in STAGES:
        print(f"{name}: {store.record(name).n_rows} rows")


if __name__ == "__main__":
    main()

"""Benchmark contamination detection using a size-partitioned MinHash containment search.

A short item and a long document have low Jaccard similarity even if the document contains the
item, so fixed-length sketches would miss the pair. Instead, items are partitioned by shingle
count, and each partition uses bottom-k MinHash sketches just longer than the number of missing
shingles allowed for its largest item. A document's sketch holds all its hashes up to the maximum
hash in that index, so it grows with the document. The sketch of a contained item therefore always
overlaps the document's, and an exact shingle count then removes the false positives.

Only DataFrame functions are used. Documents are scanned twice, and are not shuffled as long as
the measured sizes of the index and the candidates are small enough to broadcast. Otherwise, Bloom
filters of bounded size drop non-matching hashes and texts before the shuffles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinledger.llm import corpus
from spinledger.llm.corpus import KEY_COLUMNS
from spinledger.llm.shingles import (
    LETTERS_AND_DIGITS,
    SHINGLE_WORDS,
    hash_shingles,
    build_shingles,
    tokenize_words,
)
from spinledger.operators.joins import prepare_join_side, sparse_join, with_group_totals
from spinledger.session import checkpoint, write_with_metrics

MIN_CONTAINMENT = 0.8

# Shingles found in more items than this are treated as template text and ranked last for sketches.
# Otherwise, a document containing one would become a candidate for all of those items.
TEMPLATE_ITEMS = 16


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Find document-item pairs that share at least `min_containment` of the item's shingles.

    `items` must have the columns `item_id` and `text`.

    Returns `doc_id`, `item_id`, the item's distinct `n_shingles`, `n_shared` and `containment`.
    There are no false negatives. Case, punctuation and whitespace are ignored. An item shorter
    than a shingle matches only a document with exactly the same words; null texts and texts with
    no words match nothing. Duplicate documents or items produce one row, and null ids stay null.
    """
    return _find_containment_matches(
        docs, items, min_containment, shingle_words
    ).select(
        corpus.doc_id_from_key(),
        "item.item_id",
        F.col("n_shingles").cast("long"),
        "n_shared",
        (F.col("n_shared") / F.col("n_shingles")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, without deduplicating the rest."""
    matches = _find_containment_matches(docs, items, min_containment, shingle_words)
    return corpus.join_doc_results(
        docs, matches.select(KEY_COLUMNS), "left_anti"
    ).select("doc.*")


def _find_containment_matches(
    docs: DataFrame, items: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("min_containment must be above 0 and at most 1.")
    item_shingles = checkpoint(_build_item_shingles(items, shingle_words))
    texts = docs.select(*corpus.key(), corpus.text().alias("text"))
    candidates = checkpoint(
        _candidates(texts, _build_sketch_index(item_shingles, threshold), shingle_words)
    )

    expected_shingles = candidates.join(
        prepare_join_side(item_shingles.drop("hash")), "item"
    )
    candidate_docs = sparse_join(
        texts, candidates.select(KEY_COLUMNS), KEY_COLUMNS, "left_semi"
    )
    doc_shingles = candidate_docs.select(
        *KEY_COLUMNS,
        F.explode_outer(build_shingles(_tokenize_text(), shingle_words)).alias(
            "shingle"
        )
    )
    matched_shingles = sparse_join(
        doc_shingles, item_shingles.select("shingle"), ["shingle"], "left_semi"
    )
    return (
        expected_shingles.join(
            matched_shingles.distinct(), [*KEY_COLUMNS, "shingle"], "left_semi"
        )
        .groupBy(*KEY_COLUMNS, "item", "n_shingles")
        .agg(F.count("*").alias("n_shared"))
        .filter(
            F.col("n_shingles") - F.col("n_shared")
            <= _max_missing_shingles(F.col("n_shingles"), threshold)
        )
    )


def _tokenize_text() -> Column:
    return tokenize_words(corpus.text(), LETTERS_AND_DIGITS)


def _max_missing_shingles(n_shingles: Column, threshold: float) -> Column:
    """Return how many item shingles a match may be missing. The epsilon absorbs rounding error."""
    return F.floor(n_shingles * (1 - threshold) + 1e-9)


def _size_partition(n_shingles: Column) -> Column:
    """Round `n_shingles` up to a power of two, the upper bound of its size partition."""
    return F.pow(2, F.ceil(F.log2(n_shingles)))


def _build_item_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per `item` and distinct `shingle`, with `hash` and the item's `n_shingles`."""
    item_key = F.struct("item_id", F.xxhash64(corpus.text()).alias("text_key"))
    shingle_hash_pairs = F.arrays_zip(
        build_shingles(_tokenize_text(), shingle_words).alias("shingle"),
        hash_shingles(_tokenize_text(), shingle_words).alias("hash"),
    )
    return (
        items.select(item_key.alias("item"), F.inline(shingle_hash_pairs))
        .repartition("item")
        .distinct()
        .withColumn("n_shingles", F.count("*").over(Window.partitionBy("item")))
    )


def _build_sketch_index(item_shingles: DataFrame, threshold: float) -> DataFrame:
    """Index each item's sketch hashes with the `min_hits` and `min_size` a document must meet."""
    n_shingles = F.col("n_shingles")
    sketch_length = F.least(
        n_shingles, _max_missing_shingles(_size_partition(n_shingles), threshold) + 1
    )
    rank_window = Window.partitionBy("item").orderBy(
        F.col("n_items") > TEMPLATE_ITEMS, "hash"
    )
    return (
        with_group_totals(item_shingles, ["hash"], ["item"], n_items=(F.sum, F.lit(1)))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= sketch_length)
        .select(
            "hash",
            "item",
            (sketch_length - _max_missing_shingles(n_shingles, threshold)).alias(
                "min_hits"
            ),
            (n_shingles - _max_missing_shingles(n_shingles, threshold)).alias(
                "min_size"
            ),
        )
    )


def _candidates(texts: DataFrame, index: DataFrame, shingle_words: int) -> DataFrame:
    """Return document-item pairs whose sketches overlap enough for containment to be possible."""
    index, metrics = write_with_metrics(
        checkpoint, index, ceiling=F.zeroifnull(F.max("hash"))
    )
    sketch = F.array_distinct(
        F.filter("hashes", lambda value: value <= metrics["ceiling"])
    )
    # Use an outer explode and a non-null size so that Spark does not infer a filter that would
    # recompute the hashes.
    sketches = (
        texts.select(
            *KEY_COLUMNS, hash_shingles(_tokenize_text(), shingle_words).alias("hashes")
        )
        .select(
            *KEY_COLUMNS,
            F.zeroifnull(F.size("hashes")).alias("size"),
            sketch.alias("sketch")
        )
        .select(*KEY_COLUMNS, "size", F.explode_outer("sketch").alias("hash"))
    )
    return (
        sparse_join(sketches, index, ["hash"])
        .filter(F.col("size") >= F.col("min_size"))
        .groupBy(*KEY_COLUMNS, "item", "min_hits")
        .count()
        .filter(F.col("count") >= F.col("min_hits"))
        .select(*KEY_COLUMNS, "item")
    )

"""Group near-duplicate documents by SimHash, using a binary trie self-join.

Fingerprints are deduplicated first. Two that differ in at most d bits must match on at least one
of any d + 1 disjoint bit blocks, so each fingerprint is assigned to one subtrie per block.
Oversized subtries are split recursively on their remaining bits. Tasks self-join the subtries
(`hamming_trie`) and emit only a spanning forest of the edges they find, from which connected
components are built. Connectivity is preserved, and no component has to fit in a single task.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spinledger.llm import corpus
from spinledger.llm.batches import Batches, map_batches, map_chunks, rebatch_by_key
from spinledger.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from spinledger.llm.hamming_trie import find_close_pairs, find_component_roots
from spinledger.operators.graph import connected_components
from spinledger.operators.joins import prepare_join_side, with_group_totals
from spinledger.operators.ordering import first_per_group
from spinledger.session import checkpoint, write_with_metrics, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Maximum number of fingerprints per subtrie.
MAX_SUBTRIE_SIZE = 20_000

_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed long: the bits set in over half its shingles' XXH64s.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words produces one shingle, and a text with no words returns 0.
    """
    words = data.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a long) and `component_id` for every row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id`
    is the minimum id in the connected component, and is null only if all its ids are null. Null
    and blank texts have fingerprint 0 and are matched like any other row, as are duplicate rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    groups = prepare_join_side(
        _find_group_representatives(fingerprints, max_distance).select(
            "fingerprint", "first.doc_key"
        )
    )
    return (
        fingerprints.select(corpus.doc_id_from_key(), "fingerprint")
        .join(groups, "fingerprint", "left")
        .select(
            "doc_id",
            "fingerprint",
            F.coalesce(corpus.doc_id_from_key(), "doc_id").alias("component_id"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, by minimum id with nulls last."""
    fingerprints = _compute_fingerprints(docs, shingle_words)
    is_first = F.struct(*KEY_COLUMNS) == F.col("first")
    is_duplicate = F.col("count") > 1
    duplicate_keys, metrics = write_with_metrics(
        checkpoint,
        fingerprints.join(
            prepare_join_side(_find_group_representatives(fingerprints, max_distance)),
            "fingerprint",
        )
        .groupBy(*KEY_COLUMNS, is_first.alias("is_first"))
        .count()
        .filter(~F.col("is_first") | is_duplicate),
        n_tied=F.count_if("is_first"),
    )
    deduplicated = corpus.join_doc_results(
        docs, duplicate_keys.select(KEY_COLUMNS), "left_anti"
    )
    if metrics["n_tied"]:
        tied = corpus.join_doc_results(
            docs, duplicate_keys.filter("is_first").select(KEY_COLUMNS), "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            first_per_group(tied, KEY_COLUMNS, [F.col("doc").cast("string")])
        )
    return deduplicated.select("doc.*")


def find_hamming_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_subtrie: int = MAX_SUBTRIE_SIZE,
) -> DataFrame:
    """Map each non-root `fingerprint` to the minimum (`root`) of its connected component.

    Input fingerprints must be distinct.
    """

    def build_spanning_forest(batches: Batches) -> Iterator[list]:
        for table in rebatch_by_key(batches, "subtrie", max_subtrie):
            subtrie = table["subtrie"].to_numpy()
            values = table["fingerprint"].to_numpy()
            values = values[np.lexsort([values.view(np.uint64), subtrie])]
            bounds = np.flatnonzero(np.r_[True, subtrie[1:] != subtrie[:-1], True])
            pairs = find_close_pairs(values.view(np.uint64), bounds, max_distance)
            roots = values[find_component_roots(len(values), pairs)]
            yield [values[values != roots], roots[values != roots]]

    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63.")
    assignments = _assign_subtries(
        fingerprints, max_distance, max(max_subtrie, 2**max_distance)
    )
    ordered = assignments.repartition("subtrie").sortWithinPartitions("subtrie")
    edges = map_batches(ordered, build_spanning_forest, "source long, target long")
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_chunk(chunk: pa.RecordBatch) -> list:
        values = [
            fingerprint(data, shingle_words) for data in chunk["data"].to_pylist()
        ]
        return [*chunk.select(KEY_COLUMNS).columns, values]

    texts = docs.select(*corpus.key(), corpus.text_bytes())
    return stage(
        map_chunks(texts, fingerprint_chunk, f"{KEY_SCHEMA}, fingerprint long")
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each fingerprint to its group's minimum `KEY_COLUMNS` (`first`), skipping singletons."""
    first = F.min(F.struct(*KEY_COLUMNS)).alias("own_first")
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(first, F.count("*").alias("copies"))
    )
    roots = find_hamming_components(distinct.select("fingerprint"), max_distance)
    members = distinct.join(prepare_join_side(roots), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    aggregations = {"first": (F.min, "own_first"), "size": (F.sum, "copies")}
    return (
        with_group_totals(members, ["root"], ["fingerprint"], **aggregations)
        .filter(F.col("size") > 1)
        .select("fingerprint", "first")
    )


def _assign_subtries(
    fingerprints: DataFrame, max_distance: int, max_subtrie: int
) -> DataFrame:
    """Return a row per `fingerprint` and `subtrie`, a hash of a bitmask and the masked bits."""
    rows, masks, finalized = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    subtrie = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    while masks:
        refined_masks = F.lit([_refine_mask(mask, max_distance + 1) for mask in masks])
        row_masks = F.element_at(
            refined_masks, F.array_position(F.lit(masks), F.col("mask")).cast("int")
        )
        rows = rows.select(
            "fingerprint", F.explode(row_masks.cast("array<long>")).alias("mask")
        )
        rows = rows.withColumn("subtrie", subtrie)
        oversized, metrics = write_with_metrics(
            checkpoint,
            rows.groupBy("subtrie", "mask")
            .count()
            .filter(F.col("count") > max_subtrie),
            masks=F.collect_set("mask"),
        )
        if masks := metrics["masks"]:
            oversized = prepare_join_side(oversized.select("subtrie"))
            finalized.append(rows.join(oversized, "subtrie", "left_anti"))
            rows = stage(rows.join(oversized, "subtrie", "left_semi"))
    return reduce(DataFrame.unionByName, [*finalized, rows]).select(
        "subtrie", "fingerprint"
    )


def _refine_mask(mask: int, n_blocks: int) -> list[int]:
    """Return `mask` extended by each of `n_blocks` blocks of its unset bits, as signed longs."""
    unset_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]

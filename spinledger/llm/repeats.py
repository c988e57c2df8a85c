"""Exact substring deduplication using a partitioned suffix array.

1. Split texts into short overlapping segments, so that identical strings of the minimum length
   fall in segments with the same anchor (`suffix_array.split_into_segments`). This step shuffles
   only hashes.
2. Drop segments whose anchor occurs only once, and deduplicate identical segments. A passage in a
   third of all documents then costs no more to scan than a passage in two documents.
3. Partition the bytes of the remaining segments by anchor. Each task builds an enhanced suffix
   array and scans its longest-common-prefix (LCP) intervals for maximal repeats and all their
   occurrences.
4. Skip the scan for skewed anchors with too many segments, such as a common line in many contexts.
   Process their segments recursively as texts, using longer anchors. The longest anchor spans a
   full window, so every bucket ends up small and no repeats are missed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from spinledger.llm import corpus
from spinledger.llm.batches import (
    Batches,
    as_columns,
    as_rows,
    map_batches,
    map_chunks,
    rebatch_by_key,
)
from spinledger.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from spinledger.llm.suffix_array import EnhancedSuffixArray, split_into_segments
from spinledger.operators.joins import skew_join, sparse_join, with_group_totals
from spinledger.operators.ordering import preceding_window
from spinledger.session import write_with_count, write_with_metrics, stage

MIN_LENGTH = 200

# Maximum number of segments per anchor to build a suffix array over.
MAX_BUCKET_SIZE = 4_000

_SEGMENTS_PER_ARRAY = 500
_SEGMENT_KEY = ["anchor", "digest"]
_OCCURRENCE_KEY = [*KEY_COLUMNS, "start"]
_PATTERN_COLUMNS = ["pattern", "shift", "n_occurrences"]


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Remove all occurrences of every repeated substring of at least `min_length` bytes.

    For each row, returns `doc_id`, `n_bytes`, the removed `spans` (sorted, disjoint `start` and
    `end` offsets in UTF-8 bytes) and the `kept` bytes, which may be cut mid-character. Occurrences
    may overlap or be in the same text, but never cross text boundaries. Nothing is removed from
    null or short texts, and duplicate rows count as repeats of each other.
    """
    texts = _select_texts(docs)
    occurrences = _RepeatSearch(
        min_length, max_bucket_size, outermost_only=True
    ).occurrences(texts)
    spans = (
        _merge_spans(occurrences, KEY_COLUMNS)
        .groupBy(KEY_COLUMNS)
        .agg(F.collect_list(F.struct("start", "end")))
    )
    return (
        sparse_join(texts, spans.toDF(*KEY_COLUMNS, "spans"), KEY_COLUMNS, "left")
        .withColumn("spans", F.sort_array(F.coalesce("spans", F.array())))
        .select(
            corpus.doc_id_from_key(),
            F.length("data").cast("long").alias("n_bytes"),
            "spans",
            _remove_spans(F.col("data"), F.col("spans")).alias("kept"),
        )
    )


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_bucket_size: int = MAX_BUCKET_SIZE,
    nested: bool = False,
) -> DataFrame:
    """Find the maximal repeats that `remove_repeats` removes, with one row per occurrence.

    Returns `group_id`, `length`, `n_occurrences`, `doc_id` and the `start` byte offset. A group is
    maximal if its occurrences cannot all be extended in either direction. In periodic text,
    overlapping occurrences are reported only if they fall within one segment.

    A repeat covers no additional bytes if each of its segments also occurs elsewhere. Set `nested`
    to include these repeats by traversing the interval tree beyond the segments. This takes a few
    passes per level, and the number of groups can be quadratic in the number of near duplicates.
    """
    texts = _select_texts(docs)
    parts = _with_patterns(
        _RepeatSearch(min_length, max_bucket_size, outermost_only=False).occurrences(
            texts
        )
    )
    merged_spans = _merge_spans(parts, [*KEY_COLUMNS, *_PATTERN_COLUMNS]).drop("run")
    groups = frontier = _extend_groups(merged_spans, texts, min_length)
    while nested:
        child_groups = _extend_groups(
            _split_child_intervals(frontier, texts), texts, min_length
        )
        visited = groups.select("group_id", *_OCCURRENCE_KEY)
        frontier, n_new = write_with_count(
            child_groups.join(visited, visited.columns, "left_anti"), stage
        )
        if not n_new:
            break
        groups = groups.unionByName(frontier)
    length = (F.col("end") - F.col("start")).alias("length")
    return groups.select(
        "group_id", length, "n_occurrences", corpus.doc_id_from_key(), "start"
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Finds repeated substrings. `outermost_only` excludes occurrences contained in another."""

    window: int
    max_bucket: int
    outermost_only: bool

    def occurrences(self, texts: DataFrame) -> DataFrame:
        """Return `KEY_COLUMNS`, `start`, `end` and the repeated `part` for each occurrence.

        `texts` must include the `data` and `copies` columns.
        """
        if self.window < 1:
            raise ValueError("min_length must be at least 1.")
        return self._level(
            texts, [-(-self.window * fifths // 5) for fifths in (1, 4, 5)]
        )

    def _level(self, texts: DataFrame, anchor_lengths: Sequence[int]) -> DataFrame:
        anchor_length, *remaining_lengths = anchor_lengths
        segments = stage(self._segments(texts, anchor_length))
        is_skewed = (F.count("*") > self.max_bucket) & F.lit(bool(remaining_lengths))
        buckets = (
            segments.groupBy("anchor")
            .agg(is_skewed.alias("is_crowded"), F.sum("copies").alias("copies"))
            .filter(F.col("copies") > 1)
            .drop("copies")
        )
        # Both sides of these joins are materialized, so Spark can split skewed partitions.
        candidates, metrics = write_with_metrics(
            stage,
            segments.join(stage(buckets), "anchor"),
            crowded=F.count_if("is_crowded"),
        )
        matches = self._scan(
            self._distinct(texts, candidates.filter("NOT is_crowded"), anchor_length)
        )
        if metrics["crowded"]:
            skewed_segments = self._distinct(
                texts, candidates.filter("is_crowded"), anchor_length
            )
            matches = matches.union(
                self._level(
                    stage(skewed_segments.toDF(*texts.columns)), remaining_lengths
                )
            )
        return candidates.join(stage(matches), _SEGMENT_KEY).select(
            *KEY_COLUMNS,
            (F.col("offset") + F.col("start")).alias("start"),
            (F.col("offset") + F.col("end")).alias("end"),
            "part",
        )

    def _segments(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Return the position and hashes of each segment, without its bytes."""

        def extract_metadata(chunk: pa.RecordBatch) -> list:
            return as_columns(
                (doc_key, text_key, offset, anchor, _hash_segment(segment), copies)
                for doc_key, text_key, data, copies in as_rows(chunk)
                for offset, anchor, segment in split_into_segments(
                    data, self.window, anchor_length
                )
            )

        schema = f"{KEY_SCHEMA}, offset int, anchor long, digest long, copies byte"
        return map_chunks(texts, extract_metadata, schema)

    def _distinct(
        self, texts: DataFrame, segments: DataFrame, anchor_length: int
    ) -> DataFrame:
        """Read each distinct segment's `data` from its first occurrence, capping `copies` at 2."""
        offsets_by_doc = (
            segments.groupBy(_SEGMENT_KEY)
            .agg(
                F.min(F.struct(*KEY_COLUMNS, "offset")).alias("first"),
                F.least(F.sum("copies"), F.lit(2)).cast("byte").alias("copies"),
            )
            .select("first.*", "copies")
            .groupBy(KEY_COLUMNS)
            .agg(
                F.map_from_entries(F.collect_list(F.struct("offset", "copies"))).alias(
                    "wanted"
                )
            )
        )

        def read_segments(chunk: pa.RecordBatch) -> list:
            return as_columns(
                (anchor, _hash_segment(segment), segment, copies[offset])
                for data, copies in zip(
                    chunk[0].to_pylist(), map(dict, chunk[1].to_pylist())
                )
                for offset, anchor, segment in split_into_segments(
                    data, self.window, anchor_length
                )
                if offset in copies
            )

        source_texts = sparse_join(texts, offsets_by_doc, KEY_COLUMNS).select(
            "data", "wanted"
        )
        return map_chunks(
            source_texts,
            read_segments,
            "anchor long, digest long, data binary, copies byte",
        )

    def _scan(self, segments: DataFrame) -> DataFrame:
        """Locate each bucket's maximal repeats within its distinct segments."""

        def scan_batches(batches: Batches) -> Iterator[list]:
            for table in rebatch_by_key(batches, "anchor", _SEGMENTS_PER_ARRAY):
                segment_keys = list(as_rows(table.select(_SEGMENT_KEY)))
                index = EnhancedSuffixArray.build(
                    table["data"].to_pylist(), table["copies"].to_numpy(), self.window
                )
                matches = (
                    self._outermost(index) if self.outermost_only else self._all(index)
                )
                yield as_columns(
                    (*segment_keys[segment], *rest) for segment, *rest in matches
                )

        # Deduplicate again, because duplicate input rows emit the same segments more than once.
        previous_digest = F.lag("digest").over(
            Window.partitionBy("anchor").orderBy("digest")
        )
        deduplicated = segments.withColumn("previous", previous_digest).filter(
            "NOT previous <=> digest"
        )
        schema = "anchor long, digest long, start int, end int, part binary"
        return map_batches(
            deduplicated.sortWithinPartitions("anchor"), scan_batches, schema
        )

    def _all(self, index: EnhancedSuffixArray) -> Iterator[tuple]:
        for length, first, end in index.maximal_repeats(self.window):
            part_digest = xxh3_128_digest(index.suffixes[first][:length])
            for segment, start in set(index.places[first:end]):
                yield segment, start, start + length, part_digest

    def _outermost(self, index: EnhancedSuffixArray) -> Iterator[tuple]:
        max_lengths = [0] * len(index.places)
        for length, first, end in reversed(list(index.maximal_repeats(self.window))):
            max_lengths[first:end] = [length] * (end - first)
        covered_end = (0, 0)
        for (segment, start), length in sorted(zip(index.places, max_lengths)):
            if length and (segment, start + length) > covered_end:
                covered_end = (segment, start + length)
                yield segment, start, start + length, None


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        *corpus.key(), corpus.text_bytes(), F.lit(1).cast("byte").alias("copies")
    )


def _hash_segment(segment: bytes) -> int:
    """Return a signed 64-bit hash that distinguishes segments with the same anchor."""
    return xxh3_64_intdigest(segment) - 2**63


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent or overlapping spans. `keys` includes the document key, bounding group size."""
    order = ["start", "end"]
    has_gap = F.col("start") > F.max("end").over(preceding_window(keys, order))
    return (
        spans.withColumn("is_apart", has_gap)
        .withColumn(
            "run", F.count_if("is_apart").over(Window.partitionBy(*keys).orderBy(order))
        )
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def _with_patterns(occurrences: DataFrame) -> DataFrame:
    """Add `_PATTERN_COLUMNS` to the occurrences of each `part`.

    Parts of one repeat occur in the same texts, at the same offsets from their first occurrence.
    """
    aggregations = {
        "first": (F.min, F.struct(*_OCCURRENCE_KEY)),
        "n_occurrences": (F.sum, F.lit(1)),
    }
    parts = stage(
        with_group_totals(stage(occurrences), ["part"], _OCCURRENCE_KEY, **aggregations)
    )
    parts = parts.withColumn("shift", F.col("start") - F.col("first.start"))
    occurrence_hash = F.xxhash64(*KEY_COLUMNS, "shift").cast("decimal(20)")
    return with_group_totals(
        parts, ["part"], _OCCURRENCE_KEY, pattern=(F.sum, occurrence_hash)
    )


def _split_child_intervals(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Split each group into child intervals of occurrences that share the same next byte."""
    data, end = F.col("data"), F.col("end")
    part = F.struct("group_id", data.substr(end + 1, F.lit(1)).alias("next"))
    extended = (
        sparse_join(texts, groups, KEY_COLUMNS)
        .filter(end < F.length(data))
        .select(*_OCCURRENCE_KEY, (end + 1).alias("end"), part.alias("part"))
    )
    return (
        _with_patterns(extended)
        .filter("n_occurrences > 1")
        .select(*_OCCURRENCE_KEY, "end", *_PATTERN_COLUMNS)
    )


def _group_id() -> Column:
    first_span = F.col("start") - F.col("shift"), F.col("end") - F.col("shift")
    return F.xxhash64("pattern", *first_span).alias("group_id")


def _extend_groups(groups: DataFrame, texts: DataFrame, step_size: int) -> DataFrame:
    """Extend each group in both directions while all its occurrences match, and add `group_id`."""

    def common_prefix_length(hex_strings: Column) -> Column:
        """Return the common prefix length in bytes. Comparing the min and max strings suffices."""
        min_digits, max_digits = (
            F.split(agg_func(hex_strings), "") for agg_func in (F.min, F.max)
        )
        matches = F.zip_with(min_digits, max_digits, lambda a, b: a.eqNullSafe(b))
        return ((F.array_position(F.array_append(matches, False), False) - 1) / 2).cast(
            "int"
        )

    converged = []
    data = F.col("data")
    start = F.col("start")
    end = F.col("end")
    groups = stage(groups.distinct())
    while True:
        n_before = F.least(start, F.lit(step_size))
        before = F.reverse(F.hex(data.substr(start - n_before + 1, n_before)))
        after = F.hex(data.substr(end + 1, F.lit(step_size)))
        extensions = (
            sparse_join(texts, groups, KEY_COLUMNS)
            .select(_group_id(), before.alias("before"), after.alias("after"))
            .groupBy("group_id")
            .agg(
                common_prefix_length(F.col("before")).alias("left"),
                common_prefix_length(F.col("after")).alias("right"),
            )
        )
        extended = skew_join(
            groups.select("*", _group_id()),
            extensions,
            ["group_id"],
            [*KEY_COLUMNS, "start"],
        )
        extended = extended.withColumns(
            {"start": start - F.col("left"), "end": end + F.col("right")}
        )
        may_extend = F.greatest("left", "right") == step_size
        extended, metrics = write_with_metrics(
            stage, extended, n_open=F.count_if(may_extend)
        )
        converged.append(extended.filter(~may_extend).select(groups.columns))
        if not metrics["n_open"]:
            return (
                reduce(DataFrame.union, converged).distinct().select("*", _group_id())
            )
        groups = extended.filter(may_extend).select(groups.columns)
        step_size = 8 * step_size


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside `spans`.

    The gaps are cast to strings, which Spark concatenates without decoding.
    """
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    gaps = F.zip_with(
        starts, ends, lambda a, b: data.substr(a + 1, b - a).cast("string")
    )
    return F.array_join(gaps, "").cast("binary")

"""Set similarity joins that avoid all-pairs comparison.

`members` has distinct rows of `set_id` (numeric) and `token`. Both searches generate candidate
pairs and then verify each pair's overlap, so all returned counts and scores are exact.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.operators.joins import skew_join, with_group_totals
from spinledger.operators.ordering import add_group_position, top_per_group
from spinledger.session import checkpoint, shuffle_partitions, stage

SETS_PER_TILE = 512

# Probability that `find_similar_sets` misses a pair whose similarity is exactly at the threshold.
FALSE_NEGATIVE_RATE = 0.02

# Sets up to this size include their token arrays in the candidate join. Never affects results.
MAX_CARRIED_TOKENS = 512

_HASHES_PER_BAND = 4
_TOKENS_PER_PART = 4_096
_SETS_PER_PAGE = 64
_SEED_TOKENS = 8
_BITMAP_WORDS = 4
_PAIR_COLUMNS = ["set_a", "size_a", "set_b", "size_b"]


def find_similar_sets(
    members: DataFrame, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Return the pairs (`set_a` < `set_b`) that meet both thresholds. LSH may miss a few."""
    sized_members = add_set_sizes(members, min_shared)
    overlaps = count_shared_tokens(
        find_lsh_candidates(sized_members, min_jaccard, min_shared=min_shared),
        sized_members,
    )
    return overlaps.filter(
        (F.col("n_shared") >= min_shared) & (F.col("jaccard") >= min_jaccard)
    )


def find_nearest_sets(members: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Return the exact top `k` matches by `jaccard` per `set_a`, with `n_shared >= min_shared`.

    Ties are broken by the lowest `set_b`. Also returns `n_shared` and the 1-based rank, `place`.
    """
    sized_members = add_set_sizes(members, min_shared)
    return _top_k_matches(
        count_shared_tokens(
            find_top_k_candidates(sized_members, k, min_shared), sized_members
        ),
        k,
        min_shared,
    )


def add_set_sizes(members: DataFrame, min_size: int) -> DataFrame:
    """Add each set's `size` to its members and drop sets with fewer than `min_size` tokens."""
    sized_members = with_group_totals(
        members, ["set_id"], ["token"], size=(F.sum, F.lit(1))
    )
    return stage(sized_members.filter(F.col("size") >= min_size))


def find_lsh_candidates(
    sized_members: DataFrame,
    min_jaccard: float,
    sets_per_tile: int = SETS_PER_TILE,
    min_shared: int = 1,
) -> DataFrame:
    """Return size-compatible pairs whose MinHash signatures match in a full band (Broder, 1997).

    Each bucket is split into tiles, and a task joins two tiles at a time. A few frequent tokens
    put a fixed fraction of all sets into the same buckets, so a bitmap filter prunes pairs that
    cannot meet both thresholds during the join, before any pair is shuffled.
    """
    if not 0 < min_jaccard < 1:
        raise ValueError("min_jaccard must lie between 0 and 1.")
    n_bands = math.ceil(
        math.log(FALSE_NEGATIVE_RATE) / math.log1p(-(min_jaccard**_HASHES_PER_BAND))
    )
    minhashes = [
        F.min(F.xxhash64("hash", "band", F.lit(row))) for row in range(_HASHES_PER_BAND)
    ]
    # Co-locate each set's tokens so MinHashes are partially aggregated before bands are shuffled.
    buckets = stage(
        sized_members.select(
            "set_id",
            "size",
            F.xxhash64("token").alias("hash"),
            _token_part_index().alias("part"),
        )
        .repartition(shuffle_partitions(sized_members.sparkSession), "set_id", "part")
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(n_bands))))
        .groupBy("set_id", "size", "band")
        .agg(F.xxhash64(*minhashes).alias("bucket"))
    )
    collisions = with_group_totals(
        buckets, ["bucket"], ["set_id"], n_sets=(F.sum, F.lit(1))
    )
    collisions = stage(collisions.filter(F.col("n_sets") > 1).drop("band"))
    with_bitmaps = skew_join(
        collisions, _build_bitmaps(sized_members), ["set_id"], ["bucket"]
    )
    n_tiles = F.ceil(F.col("n_sets") / sets_per_tile)

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return with_bitmaps.select(
            "bucket",
            F.pmod(F.xxhash64("set_id"), n_tiles).alias(f"tile_{side}"),
            F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias(f"tile_{other_side}"),
            F.col("set_id").alias(f"set_{side}"),
            F.col("size").alias(f"size_{side}"),
            F.col("bitmap").alias(f"bitmap_{side}"),
        )

    is_candidate = (_overlap_upper_bound() >= min_shared) & (
        _jaccard(_overlap_upper_bound()) >= min_jaccard
    )
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), ["bucket", "tile_a", "tile_b"])
        .filter((F.col("set_a") < F.col("set_b")) & is_candidate)
        .select(_PAIR_COLUMNS)
        .distinct()
    )


def find_top_k_candidates(
    sized_members: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return all candidates for the `k` nearest neighbours of each `set_a`.

    A few seed candidates first establish a similarity threshold. Each set's tokens are then probed
    rarest first. A candidate first matched at a token can share at most the suffix starting there
    (Xiao et al., 2009), which bounds the size at which it can meet the threshold. Posting lists
    are sorted by set size and scanned only to that bound, so even a token present in every set
    yields few candidates per set. A bitmap filter prunes most of those (Sandes et al., 2020).

    Rows of small sets also include their suffix tokens, so two small sets are compared exactly at
    their first shared token, and only the top `k` such matches per set remain candidates.
    """
    with_frequency = with_group_totals(
        sized_members, ["token"], ["set_id"], frequency=(F.sum, F.lit(1))
    )
    ranked = add_group_position(with_frequency, ["set_id"], ["frequency", "token"])
    ranked = stage(
        ranked.selectExpr("set_id", "size", "token", "size - position AS rest")
    )
    posting_lists = add_group_position(
        ranked.filter(F.col("rest") >= min_shared), ["token"], ["size", "set_id"]
    )
    inverted_index = stage(
        skew_join(posting_lists, _build_bitmaps(sized_members), ["set_id"], ["token"])
    )
    probes = inverted_index.selectExpr(
        "set_id AS set_a",
        "size AS size_a",
        "rest AS rest_a",
        "bitmap AS bitmap_a",
        "token",
        "position AS own",
    )
    postings = inverted_index.selectExpr(
        "token",
        f"position DIV {_SETS_PER_PAGE} AS page",
        "position",
        "set_id AS set_b",
        "size AS size_b",
        "rest AS rest_b",
        "bitmap AS bitmap_b",
    )

    def can_meet_threshold(n_shared: Column, size_b: Column, set_b: Column) -> Column:
        max_jaccard = n_shared / (F.col("size_a") + size_b - n_shared)
        threshold = F.col("bar")
        return (
            threshold.isNull()
            | (max_jaccard > threshold)
            | ((max_jaccard == threshold) & (set_b <= F.col("bar_set")))
        )

    # Postings at power-of-two positions bound each list's scan length to within a factor of two.
    skip_pointers = (
        inverted_index.filter(F.bit_count(F.col("position") + 1) == 1)
        .groupBy("token", "group_size")
        .agg(F.collect_list(F.struct("position", "size", "set_id")).alias("milestones"))
    )
    suffix_length = F.col("rest_a")
    eligible_pointers = F.filter(
        "milestones",
        lambda entry: can_meet_threshold(suffix_length, entry["size"], entry["set_id"]),
    )
    scan_end = F.least(
        2 * F.zeroifnull(F.array_max(eligible_pointers["position"])),
        F.col("group_size") - 1,
    )
    thresholds = _compute_similarity_thresholds(
        probes, postings, sized_members, k, min_shared
    )
    prefix_probes = skew_join(probes, thresholds, ["set_a"], ["token"]).filter(
        "rest_a / size_a >= zeroifnull(bar)"
    )
    scan_ranges = skew_join(
        prefix_probes, skip_pointers, ["token"], ["set_a"], "inner"
    ).select(*prefix_probes.columns, F.lit(0).alias("first"), scan_end.alias("last"))
    max_overlap = F.least(suffix_length, "rest_b", _overlap_upper_bound())
    is_candidate = (max_overlap >= min_shared) & can_meet_threshold(
        max_overlap, F.col("size_b"), F.col("set_b")
    )

    small_sets = stage(
        ranked.filter(F.col("size") <= MAX_CARRIED_TOKENS)
        .groupBy("set_id")
        .agg(F.expr("sort_array(collect_list(struct(rest, token))).token AS tokens"))
    )
    candidates = _probe_inverted_index(
        checkpoint(_add_suffix_tokens(scan_ranges, small_sets, "a")),
        _add_suffix_tokens(postings, small_sets, "b"),
    )
    return _prune_candidates(candidates.filter(is_candidate), k, min_shared)


def count_shared_tokens(pairs: DataFrame, sized_members: DataFrame) -> DataFrame:
    """Compute `n_shared` and `jaccard` for the pairs that share at least one token.

    The smaller set's tokens are looked up in the larger set. To avoid skew, large sets are split
    into parts and sets that appear in many pairs are salted.
    """
    a_is_smaller = F.col("size_a") <= F.col("size_b")
    part_indices = F.sequence(F.lit(0), _n_parts(F.least("size_a", "size_b")) - 1)
    lookups = checkpoint(pairs).select(
        *_PAIR_COLUMNS,
        F.when(a_is_smaller, F.col("set_a")).otherwise(F.col("set_b")).alias("smaller"),
        F.when(a_is_smaller, F.col("set_b")).otherwise(F.col("set_a")).alias("set_id"),
        F.explode(part_indices).alias("part"),
    )
    tokens = sized_members.select(
        F.col("set_id").alias("smaller"), _token_part_index().alias("part"), "token"
    )
    return (
        skew_join(lookups, tokens, ["smaller", "part"], ["set_id"], "inner")
        .join(sized_members, ["set_id", "token"], "left_semi")
        .groupBy(_PAIR_COLUMNS)
        .agg(F.count("*").alias("n_shared"))
        .select(
            "set_a", "set_b", "n_shared", _jaccard(F.col("n_shared")).alias("jaccard")
        )
    )


def _add_suffix_tokens(rows: DataFrame, small_sets: DataFrame, side: str) -> DataFrame:
    """Add the token suffix starting at each row's token for small sets, or null for other sets."""
    join_key = f"set_{side}"
    tokens_column = f"tokens_{side}"
    joined = skew_join(
        rows, small_sets.toDF(join_key, tokens_column), [join_key], ["token"]
    )
    return joined.withColumn(
        tokens_column, F.slice(tokens_column, 1, F.col(f"rest_{side}").cast("int"))
    )


def _prune_candidates(candidates: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Keep each set's top `k` pairs scored from token arrays, plus all pairs missing an array."""
    n_shared = F.array_size(F.array_intersect("tokens_a", "tokens_b"))
    required_overlap = F.greatest(
        F.lit(min_shared), F.expr("bar * (size_a + size_b) / (1 + bar) - 1e-6")
    )
    # A pair's first shared token gives its full overlap; later tokens undercount it.
    pairs = stage(
        candidates.filter(F.coalesce(n_shared >= required_overlap, F.lit(True)))
        .groupBy(_PAIR_COLUMNS)
        .agg(F.max(n_shared).alias("n_shared"))
    )
    top_matches = _top_k_matches(
        pairs.withColumn("jaccard", _jaccard(F.col("n_shared"))), k, min_shared
    )
    return top_matches.select(_PAIR_COLUMNS).union(
        pairs.filter(F.isnull("n_shared")).select(_PAIR_COLUMNS)
    )


def _jaccard(n_shared: Column) -> Column:
    return n_shared / (F.col("size_a") + F.col("size_b") - n_shared)


def _compute_similarity_thresholds(
    probes: DataFrame,
    postings: DataFrame,
    sized_members: DataFrame,
    k: int,
    min_shared: int,
) -> DataFrame:
    """Return the similarity (`bar`) and id of each set's `k`th best seed candidate.

    Seeds are the similarly sized sets indexed under its rarest tokens, and the smallest sets
    under its last indexed token.
    """
    similar_size_ranges = probes.filter(f"size_a - rest_a < {_SEED_TOKENS}").selectExpr(
        "*", f"greatest(own - {2 * k}, 0) AS first", f"own + {2 * k} AS last"
    )
    smallest_set_ranges = probes.filter(f"rest_a = {min_shared}").selectExpr(
        "*", "0 AS first", f"{k} AS last"
    )
    estimated_score = (
        _overlap_upper_bound() / (F.col("size_a") + F.col("size_b"))
    ).alias("promise")
    candidates = _probe_inverted_index(
        similar_size_ranges.union(smallest_set_ranges), postings
    ).filter(_overlap_upper_bound() >= min_shared)
    scored_pairs = candidates.select(*_PAIR_COLUMNS, estimated_score).distinct()
    seeds = top_per_group(scored_pairs, ["set_a"], [F.desc("promise"), "set_b"], 2 * k)
    kth_matches = _top_k_matches(
        count_shared_tokens(seeds, sized_members), k, min_shared
    ).filter(F.col("place") == k)
    return kth_matches.selectExpr("set_a", "jaccard AS bar", "set_b AS bar_set")


def _overlap_upper_bound() -> Column:
    """Return an upper bound on the overlap of two sets, given their sizes and bitmaps."""
    hamming_distance = sum(
        F.expr(f"bit_count(bitmap_a[{n}] ^ bitmap_b[{n}])")
        for n in range(_BITMAP_WORDS)
    )
    return F.least(
        "size_a",
        "size_b",
        F.floor((F.col("size_a") + F.col("size_b") - hamming_distance) / 2),
    )


def _build_bitmaps(sized_members: DataFrame) -> DataFrame:
    """XOR one bit per token, so Hamming distance lower-bounds the symmetric difference size."""
    word, bit = (f"pmod(xxhash64(token, {n}), {n})" for n in (_BITMAP_WORDS, 64))
    masks = (
        F.expr(f"if({word} = {n}, shiftleft(1L, {bit}), 0)")
        for n in range(_BITMAP_WORDS)
    )
    return sized_members.groupBy("set_id").agg(
        F.array(*map(F.bit_xor, masks)).alias("bitmap")
    )


def _probe_inverted_index(scan_ranges: DataFrame, postings: DataFrame) -> DataFrame:
    """Join each probe to the other sets at positions `first` to `last` of its posting list."""
    pages = F.sequence(
        *(F.floor(F.col(bound) / _SETS_PER_PAGE) for bound in ("first", "last"))
    )
    page_probes = scan_ranges.withColumn("page", F.explode(pages))
    return skew_join(
        page_probes, postings, ["token", "page"], ["set_a"], "inner"
    ).filter("position BETWEEN first AND last AND set_a != set_b")


def _top_k_matches(overlaps: DataFrame, k: int, min_shared: int) -> DataFrame:
    eligible_pairs = overlaps.filter(F.col("n_shared") >= min_shared)
    return top_per_group(eligible_pairs, ["set_a"], [F.desc("jaccard"), "set_b"], k)


def _n_parts(size: Column) -> Column:
    return F.ceil(size / _TOKENS_PER_PART)


def _token_part_index() -> Column:
    return F.pmod(F.xxhash64("token"), _n_parts(F.col("size")))

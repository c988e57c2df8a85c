"""Partition an ordered corpus into shards, minimizing the size of the largest shard.

A cumulative sum of row sizes, ordered by group, maps each group to a range of offsets. A capacity
is feasible if greedily filling the shards in order covers every row. Binary search finds the
minimum feasible capacity, and its greedy boundaries define the shards.

Only DataFrame functions are used. Texts are read once and never shuffled, a group need not fit in
a single task, and the search collects only a few numbers per shard to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spinledger.llm import corpus
from spinledger.operators.joins import BROADCAST_BYTES, skew_join, with_group_totals
from spinledger.operators.ordering import (
    add_preceding_aggregates,
    assign_balanced_slices,
    long_array,
    range_index,
)
from spinledger.session import checkpoint, write_with_metrics, stage

# One pass evaluates every midpoint that this many bisections could visit, since a pass costs about
# the same for one capacity as for thousands. With many shards, the broadcast limit caps the count.
BISECTIONS_PER_PASS = 12

_STEPS_PER_CHECKPOINT = 10
_GROUPS_PER_CELL = 8
_BOUNDARIES_SCHEMA = "array<struct<offset: long, position: long>>"
_BYTES_PER_BOUNDARY = 32


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    group: Column | None = None,
    carry: Sequence[Column] = (),
    halvings_per_pass: int = BISECTIONS_PER_PASS,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a zero-based row index (`slot`) within it.

    Also returns `doc_id`, `size` (the text's UTF-8 bytes plus 1) and the columns in `carry`. Rows
    with the same `group`, by default the same text, share a shard; null forms its own group.
    Groups are ordered by their minimum id and their rows by id, nulls last. Duplicate rows each
    get a slot. Trailing shards stay empty if there are too few groups, or if one is so large that
    the others need fewer shards.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1.")
    rows = docs.select(
        corpus.doc_key(),
        _group_hash(group),
        (F.octet_length(corpus.text()).cast("long") + 1).alias("size"),
        F.struct(corpus.doc_id(), *carry).alias("carried"),
    )
    layout = _build_row_layout(stage(rows), n_shards)
    max_candidates = BROADCAST_BYTES // (_BYTES_PER_BOUNDARY * (n_shards + 1))
    n_bisections = max(min(halvings_per_pass, max_candidates.bit_length() - 1), 1)
    offsets, positions = zip(
        *_find_min_capacity(layout, n_shards, n_bisections)["cuts"][:-1]
    )

    shard = range_index(F.col("offset"), offsets)
    slot = F.col("position") - long_array(positions)[F.col("shard")]
    return layout.rows.withColumn("shard", shard).select(
        "carried.*", "size", "shard", slot.alias("slot")
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, group: Column | None = None
) -> None:
    """Write the rows as Parquet to `path/shard=<n>`, in the order of `shard_documents`.

    The number of tasks writing a shard scales with its size, and sorting its files by name gives
    the row order. An existing `shard` column in `docs` is replaced.
    """
    groups = (
        shard_documents(docs, n_shards, group, carry=[_group_hash(group)])
        .groupBy("group", "shard")
        .agg(F.min("slot").alias("slot"))
    )
    rows = docs.select(F.struct("*").alias("doc"), corpus.doc_key(), _group_hash(group))
    sort_keys = ["shard", "slot", "doc_key"]
    partitioned = skew_join(
        rows, groups, ["group"], spread_by=["doc_key"]
    ).repartitionByRange(*sort_keys)
    doc_with_shard = F.col("doc").withField("shard", F.col("shard")).alias("doc")
    sorted_docs = (
        partitioned.sortWithinPartitions(sort_keys)
        .select(doc_with_shard)
        .select("doc.*")
    )
    sorted_docs.write.parquet(path, partitionBy="shard")


def _group_hash(group: Column | None) -> Column:
    value = corpus.text() if group is None else group.cast("string")
    return F.unhex(F.coalesce(F.sha2(value, 256), F.lit(""))).alias("group")


@dataclass(frozen=True)
class _RowLayout:
    """Ordered rows, with the cumulative bytes (`offset`) and rows (`position`) preceding each.

    `largest_groups` holds the sizes of the `n_shards` largest groups, in descending order.
    """

    rows: DataFrame
    n_bytes: int
    n_rows: int
    n_groups: int
    largest_groups: list[int]

    def cell(self, offset: Column) -> Column:
        """Bucket an offset so that the group containing it can be found with an equi-join."""
        return F.floor(
            offset / (_GROUPS_PER_CELL * self.n_bytes // max(self.n_groups, 1) + 1)
        )

    def groups_between(self, low: int, high: int) -> DataFrame:
        """Return the groups overlapping an offset range, with one row per `cell` they span."""
        start, end = F.col("offset"), F.col("group_end")
        cells = F.sequence(self.cell(start), self.cell(end))
        return self.rows.filter((end > low) & (start <= high)).select(
            start, end, "position", F.explode(cells).alias("cell")
        )


def _build_row_layout(rows: DataFrame, n_shards: int) -> _RowLayout:
    aggregations = {"least_id": (F.min, "doc_key"), "group_size": (F.sum, "size")}
    sort_keys = ["least_id", "group", "doc_key"]
    group_key = F.struct("least_id", "group")
    with_offsets = add_preceding_aggregates(
        assign_balanced_slices(
            with_group_totals(rows, ["group"], ["doc_key"], **aggregations), sort_keys
        ),
        [],
        sort_keys,
        sums={"offset": F.col("size"), "position": F.lit(1)},
        maxima={"previous_group": group_key},
    )
    is_group_start = ~F.col("previous_group").eqNullSafe(group_key)
    group_end = F.when(is_group_start, F.col("offset") + F.col("group_size"))
    with_offsets, metrics = write_with_metrics(
        stage,
        with_offsets.select(
            "carried", "size", "offset", "position", group_end.alias("group_end")
        ),
        n_bytes=F.zeroifnull(F.sum("size")),
        n_rows=F.count("*"),
        n_groups=F.count("group_end"),
    )
    sizes = (
        with_offsets.selectExpr("group_end - offset AS size")
        .dropna()
        .orderBy(F.desc("size"))
    )
    return _RowLayout(
        with_offsets,
        largest_groups=[row["size"] for row in sizes.take(n_shards)],
        **metrics
    )


def _find_min_capacity(layout: _RowLayout, n_shards: int, n_bisections: int) -> Row:
    """Return the minimum feasible `capacity` and its shard boundaries (`cuts`), ends included."""
    avg_shard_size = -(-layout.n_bytes // n_shards)
    max_group_size = max(layout.largest_groups, default=0)
    low = max(avg_shard_size, max_group_size)
    high = avg_shard_size + max_group_size
    while True:
        step = ((high - low) >> n_bisections) + 1
        best = (
            _find_feasible_capacities(layout, n_shards, low, high, step)
            .orderBy("capacity")
            .first()
        )
        if step == 1:
            return best
        low = max(low, best["capacity"] - step + 1)
        high = best["capacity"]


def _find_feasible_capacities(
    layout: _RowLayout, n_shards: int, low: int, high: int, step: int
) -> DataFrame:
    """Greedily test every `step`th capacity from `high` to `low` and return the feasible ones."""
    initial_boundaries = F.array(F.struct(F.lit(0), F.lit(0))).cast(_BOUNDARIES_SCHEMA)
    candidates = layout.rows.sparkSession.range(high, low - 1, -step, 1).select(
        F.col("id").alias("capacity"), initial_boundaries.alias("cuts")
    )
    last_offset = F.element_at("cuts", -1)["offset"]
    limit = F.least(last_offset + F.col("capacity"), F.lit(layout.n_bytes))
    # A shard ends before the group containing its limit. A sentinel group marks the end of data.
    sentinel_group = layout.rows.sparkSession.range(
        layout.n_bytes, layout.n_bytes + 1, 1, 1
    ).select("id", F.col("id") + 1, F.lit(layout.n_rows), layout.cell(F.col("id")))
    contains_limit = (layout.cell(limit) == F.col("cell")) & limit.between(
        F.col("offset"), F.col("group_end") - 1
    )
    extended_boundaries = F.array_append("cuts", F.struct("offset", "position")).alias(
        "cuts"
    )
    for n_filled in range(1, n_shards + 1):
        # Each earlier shard's unused capacity is less than the size of the group that follows it,
        # and those groups are distinct.
        max_slack = sum(layout.largest_groups[: n_filled - 1])
        groups = layout.groups_between(n_filled * low - max_slack, n_filled * high)
        joined = groups.union(sentinel_group).join(
            F.broadcast(candidates), contains_limit
        )
        candidates = joined.select("capacity", extended_boundaries)
        if n_filled % _STEPS_PER_CHECKPOINT == 0:
            candidates = checkpoint(candidates)
    return candidates.filter(last_offset == layout.n_bytes)

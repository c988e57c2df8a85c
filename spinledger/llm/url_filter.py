"""Allow or block URLs by host and path rules using a sort-merge range join.

Reversing a host's labels (`org.example.www.`) makes each parent domain a prefix of the host,
just as each parent path is a prefix of a path. Keys that share a prefix form a contiguous range
in sort order, and any two such ranges are either nested or disjoint. Rules and URLs can therefore
be sorted together and scanned with a stack of active rules: first by host, then by path within
each matching host.

Only DataFrame functions are used. Rules are never broadcast, so their number is not limited,
and the scan runs in balanced slices, so it tolerates URLs that are heavily skewed by host.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.operators.joins import sparse_join
from spinledger.operators.ordering import (
    SEQUENCE_COLUMN,
    add_preceding_aggregates,
    assign_balanced_slices,
)
from spinledger.session import checkpoint, write_with_metrics

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Bytes that never occur in UTF-8: the host/path separator and the upper bound of a prefix range.
_BETWEEN, _BEYOND = b"\xfe", b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the best matching `rule` and the `verdict` for each `url`.

    The host follows the first `://` and is lowercased; the path follows it up to `?` or `#`. Both
    are empty for a null URL or one without `://`. A rule (`RULE_SCHEMA`) matches its host and all
    subdomains if its path is a prefix of the URL's. The longest rule takes precedence, then the
    longer host, then `block`. If no rule matches, `rule` is null and the verdict is `default`.

    Rules without a host or a valid verdict are ignored, and a null path matches every path.
    Duplicate pages and pages with a null ID each produce a row. Other columns are ignored.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    page = F.struct("page_id", _lower(host).alias("host"), path.alias("path"))
    rules = checkpoint(_normalize_rules(rules))

    host_matches = _match_prefixes(
        pages.select(page.alias("probe")).withColumn(
            "key", _host_key(F.col("probe.host"))
        ),
        rules.select(
            F.col("host_key").alias("key"), F.col("host_key").alias("value")
        ).distinct(),
    ).select(
        F.struct("probe.*", "serial").alias("probe"),
        F.explode_outer("stack").alias("domain"),
    )
    path_matches = _match_prefixes(
        host_matches.select(
            "probe", _path_key(F.col("domain"), F.col("probe.path")).alias("key")
        ),
        rules.select(_path_key(F.col("host_key"), F.col("path")).alias("key"), "value"),
    )
    return (
        path_matches.groupBy("probe")
        .agg(F.max(F.try_element_at("stack", F.lit(-1))).alias("best"))
        .select(
            "probe.page_id",
            "probe.host",
            "probe.path",
            "best.rule",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the pages whose `url` is not blocked by `apply_url_rules`, keeping all columns."""
    url_hash = F.unhex(F.md5(F.coalesce("url", F.lit("")))).alias("page_id")
    verdicts = apply_url_rules(pages.select(url_hash, "url").distinct(), rules, default)
    blocked = verdicts.filter(F.col("verdict") == BLOCK).select("page_id")
    keyed_pages = pages.select(F.struct("*").alias("page"), url_hash)
    return sparse_join(keyed_pages, blocked, ["page_id"], "left_anti").select("page.*")


def _lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _host_key(host: Column) -> Column:
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")
    ).cast("binary")


def _path_key(host_key: Column, path: Column) -> Column:
    return F.concat(host_key, F.lit(_BETWEEN), path.cast("binary"))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by `host_key` and `path`, adding a `value` that sorts by precedence."""
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    return (
        rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .select(
            _host_key(F.col("host")).alias("host_key"),
            "path",
            precedence.alias("value"),
        )
    )


def _match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each `probe` with a `serial` number and a `stack` of values for its `key`'s prefixes.

    Each prefix replaces the previous one at the stack level given by its depth, and is treated as
    popped once the scan leaves its range. The stack is ordered from shortest prefix to longest.
    """
    prefixes, metrics = write_with_metrics(
        checkpoint, _with_depths(prefixes), height=F.max("depth")
    )
    levels = {
        f"level_{depth}": F.when(F.col("depth") == depth, F.struct("key", "value"))
        for depth in range((metrics["height"] or 0) + 1)
    }
    is_probe = F.col("depth").isNull()
    sort_keys = ["key", is_probe, F.xxhash64("probe")]
    events = assign_balanced_slices(
        probes.unionByName(prefixes, allowMissingColumns=True), sort_keys
    )
    active_prefixes = F.filter(
        F.array(*levels), lambda entry: F.startswith(F.col("key"), entry["key"])
    )
    return (
        add_preceding_aggregates(events, [], sort_keys, maxima=levels)
        .filter(is_probe)
        .select(
            "probe",
            F.col(SEQUENCE_COLUMN).alias("serial"),
            active_prefixes["value"].alias("stack"),
        )
    )


def _with_depths(prefixes: DataFrame) -> DataFrame:
    """Add each distinct prefix's nesting `depth`: the number of prefix ranges that enclose it."""
    range_ends = prefixes.select(
        F.concat("key", F.lit(_BEYOND)).alias("key"), F.lit(-1).alias("step")
    )
    bounds = prefixes.withColumn("step", F.lit(1)).unionByName(
        range_ends, allowMissingColumns=True
    )
    sliced = assign_balanced_slices(bounds, ["key"])
    with_depth = add_preceding_aggregates(
        sliced, [], ["key"], sums={"depth": F.col("step")}
    )
    return with_depth.filter(F.col("step") == 1).select("key", "value", "depth")

"""Infer the owner of a raw file from its folder, since its contents have no listener id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.operators.joins import skew_join


def folder_owners(batches: DataFrame, exports: DataFrame) -> DataFrame:
    """Build `schemas.FOLDER_OWNERS` rows from poll batches and exports with known listeners.

    A folder is 'owned' if all its files belong to one listener, and 'disputed' otherwise. Files
    outside any folder are grouped under a null folder with status 'no_folder'.
    """
    files = batches.withColumn("is_batch", F.lit(True)).unionByName(
        exports.withColumn("is_batch", F.lit(False))
    )
    status = (
        F.when(F.col("folder").isNull(), "no_folder")
        .when(F.col("n_listeners") == 1, "owned")
        .otherwise("disputed")
    )
    counts = {
        "n_listeners": F.count_distinct("listener_id"),
        "n_batches": F.count_if("is_batch"),
        "n_exports": F.count_if(~F.col("is_batch")),
    }
    owner = F.when(status == "owned", F.col("least_id"))
    return (
        files.groupBy(_top_level_folder().alias("folder"))
        .agg(
            F.min("listener_id").alias("least_id"),
            *(c.alias(n) for n, c in counts.items())
        )
        .select("folder", owner.alias("listener_id"), status.alias("status"), *counts)
    )


def fill_missing_owners(objects: DataFrame, owners: DataFrame) -> DataFrame:
    """Fill each null `listener_id` with the owner of the object's folder, if known."""
    owner_lookup = owners.select("folder", F.col("listener_id").alias("owner")).dropna()
    with_folder = objects.withColumn("folder", _top_level_folder())
    # A streaming DataFrame cannot be scanned for hot keys in advance.
    hot_key_source = owner_lookup if objects.isStreaming else with_folder
    return (
        skew_join(
            with_folder, owner_lookup, ["folder"], ["object_key"], like=hot_key_source
        )
        .withColumn("listener_id", F.coalesce("listener_id", "owner"))
        .select(objects.columns)
    )


def _top_level_folder() -> Column:
    key = F.col("object_key")
    return F.when(key.contains("/"), F.substring_index(key, "/", 1))

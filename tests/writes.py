"""Test helpers for inspecting how a job writes its tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


@contextmanager
def shuffled_writes() -> Iterator[dict[str, bool]]:
    """Record whether each table written in the context required a shuffle, keyed by folder name."""
    shuffled_by_table = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        table_name = path.rpartition("/data/")[0].rpartition("/")[2]
        has_shuffle = "- Exchange" in plan.partition("InMemoryRelation")[0]
        shuffled_by_table[table_name] = (
            shuffled_by_table.get(table_name, False) or has_shuffle
        )
        return original_parquet(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", parquet_spy):
        yield shuffled_by_table

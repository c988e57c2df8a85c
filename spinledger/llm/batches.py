"""Helpers for applying Python functions to Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinledger.session import ship_package

# Limits memory use: intermediate arrays are many times larger than the input text.
CHUNK_SIZE = 2**20

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[list]], ddl: str
) -> DataFrame:
    """Apply `func` to each partition. It must yield lists of columns in the order of `ddl`."""
    ship_package(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if columns:
                yield pa.record_batch(columns, schema=schema)

    return df.mapInArrow(process_partition, ddl)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    ddl: str,
    payload: str = "data",
) -> DataFrame:
    """Apply `func` to chunks of whole rows with a total `payload` length of about `CHUNK_SIZE`."""
    return map_batches(
        df, lambda batches: map(func, split_batches(batches, payload)), ddl
    )


def split_batches(
    batches: Batches, payload: str = "data", chunk_size: int = CHUNK_SIZE
) -> Batches:
    """Split batches at row boundaries into chunks of about `chunk_size`.

    Size is measured by the cumulative length of the binary or list column `payload`.
    """
    for batch in batches:
        length_func = (
            pc.list_value_length if batch[payload].type.num_fields else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_func(batch[payload]).to_numpy() + 1, dtype=np.int64
        )
        chunk_starts = np.flatnonzero(np.diff(end_offsets // chunk_size, prepend=-1))
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str, n_rows: int) -> Iterator[pa.Table]:
    """Regroup batches sorted by `key` into tables of about `n_rows`, keeping each key together."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        keys, start = table[key].to_numpy(), 0
        while start + n_rows < len(keys) and keys[start + n_rows - 1] != keys[-1]:
            end = np.searchsorted(keys, keys[start + n_rows - 1], "right")
            yield table.slice(start, end - start)
            start = end
        buffered = table.slice(start).to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def as_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples."""
    return zip(*(column.to_pylist() for column in batch.columns))


def as_columns(rows: Iterable[tuple]) -> list[list]:
    """Transpose row tuples into a list of columns."""
    return [list(column) for column in zip(*rows)]

"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes it first, so an interrupted write loses data and a job
cannot overwrite its own input. Instead, every write goes to a new directory and is committed by
a small version file that references it:

    <root>/data/<write>/part=<label>/*.parquet
    <root>/_versions/0000000007.json

Files are never deleted; `unused_folders` lists what a retention job can remove. Concurrent
writers are not supported.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from spinledger.session import write_with_count, settings
from spinledger.sources.folder import Folder
from spinledger.sources.layout import PARTITION_COLUMN, Layout

VERSIONS_DIR = "_versions"

# Spark's default INT96 timestamps have no statistics, which prevents data skipping by time.
_PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Minimum row count at which tasks write reasonably sized files without a shuffle.
BULK_ROWS = 1_000_000

_MAX_PARTITIONS_PER_TASK = 32

# For unshuffled writes, keep input partitions small enough to sort without spilling.
_UNSHUFFLED_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}
_UNSHUFFLED_OPTIONS = {"maxRecordsPerFile": 1_000_000}


class BatchId(NamedTuple):
    """An idempotency key: a writer, such as a stream, and its increasing batch number."""

    writer: str
    number: int


@dataclass
class Version:
    """A manifest of each partition's directories and each writer's last committed batch.

    `generation` counts how many times the table has been reset for a fresh stream.
    """

    number: int = 0
    generation: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    layout: str | None = None

    def includes(self, batch: BatchId | None) -> bool:
        """Return whether `batch` has already been committed."""
        return batch is not None and batch.number <= self.applied.get(batch.writer, -1)


class Table:
    """A versioned Parquet table with a fixed schema under `root`, empty until first written.

    Writes match columns by name, cast them to the table's types and return the number of rows
    written. Writing a `batch` that has already been committed is a no-op.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, layout: Layout | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.layout = layout
        self._versions = Folder(spark, f"{self.root}/{VERSIONS_DIR}")
        self._newest_seen: int | None = None
        self._shuffles = True

    def version(self) -> Version:
        """Return the latest committed version."""
        if self._newest_seen is None:
            stems = (name.removesuffix(".json") for name in self._versions.names())
            self._newest_seen = max(map(int, filter(str.isdigit, stems)), default=0)
        version_number = self._newest_seen
        while self._versions.has(_version_file(version_number + 1)):
            version_number += 1
        self._newest_seen = version_number
        if version_number == 0:
            return Version()
        return Version(**json.loads(self._versions.read(_version_file(version_number))))

    def partitions(self) -> list[str]:
        """Return the labels of all non-empty partitions."""
        return list(self.version().folders)

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the data directories for the given partitions, or for the whole table."""
        current = self.version()
        if partitions is None:
            partitions = current.folders
        else:
            self._require_same_layout(current)
        paths = (
            path for label in partitions for path in current.folders.get(label, [])
        )
        return [f"{self.root}/{path}" for path in paths]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions, unaffected by later writes."""
        return self.read_folders(self.folders(partitions))

    def read_folders(self, paths: list[str]) -> DataFrame:
        """Read the rows in `paths`, a subset of the table's `folders`."""
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def prearranged(self) -> "Table":
        """Return a copy that writes without a shuffle, with each task sorting its own rows."""
        table = copy(self)
        table.layout = self.layout and replace(self.layout, shuffles=False)
        table._shuffles = False
        return table

    def suited_to(self, rows: DataFrame) -> "Table":
        """Return a `prearranged` copy for a bulk write to few partitions, otherwise this table.

        Each file is still sorted, but ranges may overlap within a partition, as after appends.
        """
        partition_expr = self.layout.partition if self.layout else F.lit("")
        n_rows, n_partitions = rows.agg(
            F.count("*"), F.count_distinct(partition_expr)
        ).first()
        is_bulk = n_rows >= BULK_ROWS and n_partitions <= _MAX_PARTITIONS_PER_TASK
        return self.prearranged() if is_bulk else self

    def partitions_of(self, rows: DataFrame) -> Counter[str]:
        """Count `rows` by target partition, with one entry per period or bucket.

        The count is skipped for an empty table, which has no partitions to read or replace.
        """
        if not self.partitions():
            return Counter()
        return Counter(dict(rows.groupBy(self.layout.partition).count().collect()))

    def replace(self, rows: DataFrame, batch: BatchId | None = None) -> int:
        """Overwrite the entire table with `rows`."""
        return self.replace_partitions(rows, self.partitions(), batch)

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> int:
        """Append `rows` without rewriting existing files."""
        return self.replace_partitions(rows, (), batch)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[str], batch: BatchId | None = None
    ) -> int:
        """Atomically drop the given partitions and append `rows`, keeping all other files."""
        with self.writing(rows, partitions, batch) as n_rows:
            return n_rows

    @contextmanager
    def writing(
        self, rows: DataFrame, partitions: Iterable[str], batch: BatchId | None = None
    ) -> Iterator[int]:
        """Write like `replace_partitions`, but commit only if the `with` block succeeds."""
        current = self.version()
        replaced = set(partitions)
        if current.includes(batch):
            yield 0
            return
        folders = {
            label: paths
            for label, paths in current.folders.items()
            if label not in replaced
        }
        if folders:
            self._require_same_layout(current)

        write_dir = f"data/{uuid.uuid4().hex}"
        with settings(
            rows.sparkSession, {} if self._shuffles else _UNSHUFFLED_SETTINGS
        ):
            n_rows = self._write_files(self.conform(rows), f"{self.root}/{write_dir}")
        yield n_rows

        if n_rows:
            for label, path in self._partition_folders(write_dir).items():
                folders[label] = [*folders.get(label, []), path]
        applied = current.applied | ({batch.writer: batch.number} if batch else {})
        layout = self.layout and self.layout.name
        self._publish(
            Version(current.number + 1, current.generation, folders, applied, layout)
        )

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: BatchId | None = None,
    ) -> int:
        """Rewrite the affected partitions as `combine(existing rows + updates_df)`."""
        affected_partitions = self.partitions_of(updates_df)
        merged_df = combine(
            self.read(affected_partitions).unionByName(self.conform(updates_df))
        )
        return self.replace_partitions(merged_df, affected_partitions, batch)

    def compact(self) -> int:
        """Compact partitions that appends have fragmented across multiple directories."""
        fragmented = [
            label for label, paths in self.version().folders.items() if len(paths) > 1
        ]
        return (
            self.replace_partitions(self.read(fragmented), fragmented)
            if fragmented
            else 0
        )

    def reset(self, keep_rows: bool = False) -> None:
        """Start a new generation of the table so that its streams restart from scratch."""
        old = self.version()
        folders = old.folders if keep_rows else {}
        self._publish(
            Version(
                old.number + 1, old.generation + 1, folders, old.applied, old.layout
            )
        )

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories. Delete them only when no job is running."""
        referenced = {
            path.split("/")[1]
            for paths in self.version().folders.values()
            for path in paths
        }
        write_ids = Folder(self.spark, f"{self.root}/data").names()
        return sorted(
            f"{self.root}/data/{name}" for name in write_ids if name not in referenced
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select, order and cast the columns of `rows` to match the table schema."""
        return rows.selectExpr(
            *(
                f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
                for c in self.schema
            )
        )

    def _require_same_layout(self, version: Version) -> None:
        """Raise on a layout mismatch. Labels depend on the layout; only `replace` may change it."""
        if version.folders and version.layout != (self.layout and self.layout.name):
            raise ValueError(
                f"{self.root} is stored as '{version.layout}'; open it that way."
            )

    def _partition_folders(self, write_dir: str) -> dict[str, str]:
        if self.layout is None:
            return {"": write_dir}
        prefix = f"{PARTITION_COLUMN}="
        names = Folder(self.spark, f"{self.root}/{write_dir}").names()
        return {
            n.removeprefix(prefix): f"{write_dir}/{n}"
            for n in names
            if n.startswith(prefix)
        }

    def _publish(self, version: Version) -> None:
        self._versions.create(
            _version_file(version.number), json.dumps(asdict(version)).encode()
        )

    def _packed(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance") if self._shuffles else rows

    def _write_files(self, rows: DataFrame, path: str) -> int:
        layout = self.layout
        options = {"compression": "zstd"} | (
            {} if self._shuffles else _UNSHUFFLED_OPTIONS
        )

        def write_parquet(df: DataFrame) -> None:
            if layout is None:
                df.write.options(**options).parquet(path)
            else:
                writer = df.sortWithinPartitions(PARTITION_COLUMN, *layout.order).write
                writer.options(**options | layout.options).partitionBy(
                    PARTITION_COLUMN
                ).parquet(path)

        with settings(rows.sparkSession, _PARQUET_SETTINGS):
            _, n_rows = write_with_count(
                layout.distribute(rows) if layout else self._packed(rows), write_parquet
            )
        return n_rows


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    null_columns = (
        f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")


def literal_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from JSON-serializable rows without using a Python worker."""
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def _version_file(version_number: int) -> str:
    return f"{version_number:010d}.json"

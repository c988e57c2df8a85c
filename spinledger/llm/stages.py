"""Run pipeline stages over a corpus, resuming interrupted runs after the last completed stage.

Each stage attempt writes Parquet to a new folder, then commits a small record pointing to it.
Partial output is therefore never read, and retries need no cleanup.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from spinledger.session import write_with_count
from spinledger.sources.folder import Folder

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


@dataclass(frozen=True)
class StageRecord:
    """Commit record of a stage: its input (`source`), output folder (`result`) and row count."""

    source: str
    result: str
    n_rows: int


@dataclass(frozen=True)
class StageStore:
    """Stage outputs of one run, stored under `root`, which must be accessible to all executors."""

    spark: SparkSession
    root: str

    def run(self, stages: Sequence[Stage], docs: DataFrame, data_dir: str) -> DataFrame:
        """Run each pending stage on the previous stage's stored output and return the last output.

        The tables in `data_dir` must not change between attempts. Raises `ValueError` if a stage
        was completed with a different `data_dir` or upstream stage.
        """
        source = data_dir.rstrip("/")
        for name, transform in stages:
            record = self.record(name) or self._store(
                name, source, transform(self.spark, docs, data_dir)
            )
            if record.source != source:
                raise ValueError(
                    f"{name} in {self.root} came from {record.source}, not {source}."
                )
            log.info("%s kept %d rows", name, record.n_rows)
            source = record.result
            docs = self.spark.read.parquet(f"{self.root}/{record.result}")
        return docs

    def record(self, name: str) -> StageRecord | None:
        """Return a stage's commit record, or `None` if it has not completed."""
        folder = Folder(self.spark, self.root)
        filename = f"{name}.json"
        return (
            StageRecord(**json.loads(folder.read(filename)))
            if folder.has(filename)
            else None
        )

    def _store(self, name: str, source: str, rows: DataFrame) -> StageRecord:
        output_dir = f"{name}-{uuid.uuid4().hex}"
        _, n_rows = write_with_count(
            rows, lambda df: df.write.parquet(f"{self.root}/{output_dir}")
        )
        record = StageRecord(source, output_dir, n_rows)
        Folder(self.spark, self.root).create(
            f"{name}.json", json.dumps(asdict(record)).encode()
        )
        return record

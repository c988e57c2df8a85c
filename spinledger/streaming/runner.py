"""Write a stream to tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spinledger.sources.table import BatchId, Table


@dataclass(frozen=True)
class TableStream:
    """A streaming job that uses `apply` to write `source` to `table` and any `side_tables`.

    After an interruption, Spark replays the in-flight micro-batch. `apply` passes the batch id to
    each write, and a table skips batches it has already committed. The checkpoint is stored in
    `table`'s directory, per generation, so it always stays in sync with the table.
    """

    name: str
    source: DataFrame
    apply: Callable[[DataFrame, BatchId], object]
    table: Table
    side_tables: Sequence[Table] = ()
    owns_rows: bool = True
    refill: Callable[[], object] | None = None

    def start(
        self, interval: str | None = None, restart: bool = False
    ) -> StreamingQuery:
        """Start the query with a trigger `interval`, e.g. '1 minute', or `availableNow` if unset.

        With `restart`, the whole source is reprocessed. The table is truncated first if
        `owns_rows` is true; set it to false to preserve rows from other writers. `refill` then
        backfills the rows that the truncated table had from other sources.
        """
        if restart:
            self.table.reset(keep_rows=not self.owns_rows)
        generation = self.table.version().generation
        for side_table in self.side_tables:
            while side_table.version().generation < generation:
                side_table.reset()
        if restart and self.refill:
            self.refill()

        writer_id = f"{self.name}-{generation}"
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source.writeStream.trigger(**trigger)
            .option("checkpointLocation", f"{self.table.root}/_progress/{writer_id}")
            .foreachBatch(
                lambda df, batch_id: self.apply(df, BatchId(writer_id, batch_id))
            )
            .start()
        )

    def catch_up(self, restart: bool = False) -> DataFrame:
        """Process all available data, stop, and return the table's contents."""
        self.start(restart=restart).awaitTermination()
        return self.table.read()

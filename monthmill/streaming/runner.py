"""Stream files from a landing directory into table sinks."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from monthmill.tables.catalog import repair_partitions
from monthmill.tables.commits import is_built
from monthmill.tables.table import Table

# Limits a micro-batch to about 128 GB when processing a backlog, assuming well-sized files.
FILES_PER_BATCH = 1000


class Sink(Protocol):
    """A sink that merges micro-batches into tables. Implementations must be idempotent."""

    @property
    def tables(self) -> list[Table]:
        """All tables that the sink writes to."""

    def absorb(self, batch: DataFrame) -> None:
        """Merge one micro-batch into the sink's tables."""


def read_landing_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files in a directory and its subdirectories."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(schema).parquet(folder)


def start_stream(
    stream_df: DataFrame, sink: Sink, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that writes to ``sink``.

    ``every`` is the trigger interval, such as ``"10 minutes"``. If omitted, the query processes
    all available data and stops.

    The checkpoint must be on shared storage. On restart, Spark replays the unfinished batch from
    the checkpoint, which gives exactly-once semantics because sinks are idempotent.
    """
    recovered = False

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal recovered
        if not recovered:
            _recover_sink(batch_df.sparkSession, sink, batch_id)
            recovered = True
        sink.absorb(batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()


def run_until_caught_up(stream_df: DataFrame, sink: Sink, checkpoint: str) -> None:
    """Process all data that has arrived since the last run, then stop."""
    start_stream(stream_df, sink, checkpoint).awaitTermination()
    spark = stream_df.sparkSession
    for table in sink.tables:
        if is_built(spark, table):
            # The stream wrote through its own session, so this session's file listings are stale.
            spark.catalog.refreshTable(table.full_name)


def _recover_sink(spark: SparkSession, sink: Sink, batch_id: int) -> None:
    """Register files written just before an interruption so a replayed batch sees their rows."""
    for table in sink.tables:
        if is_built(spark, table):
            repair_partitions(spark, table.full_name)
        elif batch_id > 0:
            raise ValueError(
                f"{table.full_name} is gone, but the checkpoint is past its first batch; "
                "restore the table or start over with a new checkpoint"
            )

"""File stream readers and helpers for running a job on each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from smeltery.locations import Location
from smeltery.runtime import bounded_scans
from smeltery.sinks.formats import BINARY_FILE_TYPES
from smeltery.sources.csv_table import FILE_TABLE_TYPES
from smeltery.sources.deliveries import delivery_path, with_file_timestamp
from smeltery.tables import TABLE_NAMES, ColumnTypes, Table, ddl

# Cap the input per micro-batch so that a backlog is processed in restartable steps.
MAX_BYTES_PER_MICRO_BATCH = 64 * 1024**3

# By default Spark ignores files modified more than a week before the newest file. A late file that
# is moved into place keeps its original modification time and must still be ingested.
MAX_FILE_AGE = "36500d"

MicroBatchJob = Callable[[DataFrame, int], None]
"""A ``foreachBatch`` callback that takes a micro-batch's DataFrame and ID."""


@dataclass(frozen=True)
class Schedule:
    """Checkpoint and trigger settings for a streaming job.

    Attributes:
        checkpoint: The job's dedicated checkpoint directory on shared storage, used to resume after a restart.
        interval: The trigger interval, such as ``"5 minutes"``. If unset, the job processes all
            available files and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream: DataFrame, job: MicroBatchJob, output_mode: str = "append"
    ) -> StreamingQuery:
        """Run ``job`` on every micro-batch. A failed micro-batch is replayed on restart."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(job).start()


def run_stream(spark: SparkSession, start_query: Callable[[], StreamingQuery]) -> None:
    """Run a query until it terminates, capping scan partition size so that large micro-batches use more tasks.

    Spark plans each micro-batch's file splits before the job is called, so the cap must apply to the whole run.
    """
    with bounded_scans(spark):
        start_query().awaitTermination()


def stream_deliveries(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Stream rows from the Parquet files in ``<folder>/<table>.parquet/``, adding the file timestamp."""
    return with_file_timestamp(
        _reader(spark, table.delivered_types).parquet(delivery_path(folder, table)),
        table,
    )


def stream_file_table(spark: SparkSession, path: str) -> DataFrame:
    """Stream the rows appended to a Parquet table of CSV files."""
    return _reader(spark, FILE_TABLE_TYPES).parquet(path)


def stream_csv_folders(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ``path`` (relative to ``root``) and ``size_bytes`` of the four tables' files without opening them."""
    root = Location(spark, root).absolute_path().rstrip("/")
    reader = (
        _reader(spark, BINARY_FILE_TYPES)
        .format("binaryFile")
        .option("recursiveFileLookup", True)
    )
    files_df = reader.load(f"{root}/{{{','.join(TABLE_NAMES)}}}")
    return files_df.selectExpr(
        f"substr(path, {len(root) + 2}) AS path", "length AS size_bytes"
    )


def _reader(spark: SparkSession, column_types: ColumnTypes) -> DataStreamReader:
    options = {
        "maxBytesPerTrigger": MAX_BYTES_PER_MICRO_BATCH,
        "maxFileAge": MAX_FILE_AGE,
    }
    return spark.readStream.schema(ddl(column_types)).options(**options)

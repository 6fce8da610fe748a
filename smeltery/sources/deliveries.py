"""Read deliveries that are already typed: one Parquet dataset per table, with ``batch`` and ``file_name``."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.stamps import file_stamp
from smeltery.locations import Location
from smeltery.sinks.ledger import ProgressFile
from smeltery.sinks.partitioned import gathered
from smeltery.sources.base import Delivery, SchemaDrift, filter_versions, filter_batches
from smeltery.tables import Frames, Table, Versions, ddl


def delivery_path(folder: str, table: Table) -> str:
    """Return the path of the Parquet file or directory that holds a table's deliveries."""
    return f"{folder}/{table.name}.parquet"


def read_delivered(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table's delivered rows using the declared schema."""
    return spark.read.schema(ddl(table.delivered_types)).parquet(
        delivery_path(folder, table)
    )


def with_file_timestamp(df: DataFrame, table: Table) -> DataFrame:
    """Replace ``file_name`` with the timestamp parsed from it. Also supports streaming DataFrames."""
    return df.select(
        *table.columns, file_stamp("file_name").alias("timestamp"), "batch"
    )


def read_timestamped(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table's delivered rows and convert them to the bronze schema."""
    return with_file_timestamp(read_delivered(spark, folder, table), table)


class FrameSource:
    """A batch source backed by arbitrary timestamped DataFrames."""

    def __init__(self, frames: Frames) -> None:
        self.frames = frames

    def versions(
        self, table: Table, batches: Collection[str] | None = None
    ) -> Versions:
        """Return each non-empty batch's row count as its version, which is suitable for append-only data."""
        return {
            batch: f"{count} rows"
            for batch, count in self.read(table, batches)
            .groupBy("batch")
            .count()
            .collect()
        }

    def read(self, table: Table, batches: Collection[str] | None = None) -> DataFrame:
        """Read the timestamped rows of the given batches (default: all)."""
        return filter_batches(self.frames[table], batches)


class _FileSnapshot(NamedTuple):
    """A snapshot of a table's files. Fingerprints are hashes of file paths, sizes and modification times.

    Attributes:
        until: The latest file modification time, in epoch milliseconds.
        mark: The combined fingerprint of all files.
        batches: For each batch, the combined fingerprint of the files containing its rows.
    """

    until: int
    mark: int
    batches: dict[str, int]


_EMPTY_SNAPSHOT = _FileSnapshot(-(2**62), 0, {})
_FILE_TIME = "unix_millis(_metadata.file_modification_time)"
_FILE_FINGERPRINT = f"xxhash64(_metadata.file_path, _metadata.file_size, {_FILE_TIME})"


class ParquetDeliveries:
    """A batch source for typed deliveries stored as ``<folder>/<table>.parquet``.

    Args:
        spark: The Spark session.
        folder: The directory containing the tables.
        notes: Where to persist file snapshots, so that later runs only need to open new files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, notes: Location | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._notes = notes
        self._censuses: dict[Table, _FileSnapshot] = {}

    def versions(
        self, table: Table, batches: Collection[str] | None = None
    ) -> Versions:
        """Return a version per non-empty batch that changes when a file containing its rows is added or replaced."""
        if self._notes is None:
            fingerprints = _batch_fingerprints(
                filter_batches(read_delivered(self.spark, self.folder, table), batches)
            )
        else:
            fingerprints = self._census(table).batches
        return filter_versions(
            {
                batch: f"files {value % 2**64:016x}"
                for batch, value in fingerprints.items()
            },
            batches,
        )

    def save_notes(self) -> None:
        """Persist the file snapshots computed by :meth:`versions` for later runs."""
        for table, snapshot in self._censuses.items():
            ProgressFile(self._notes, table.name).update(snapshot._asdict())

    def read(self, table: Table, batches: Collection[str] | None = None) -> DataFrame:
        """Read the timestamped rows of the given batches (default: all)."""
        return filter_batches(read_timestamped(self.spark, self.folder, table), batches)

    def open(self, table: Table, batches: Collection[str] | None = None) -> Delivery:
        """Open the given batches (default: all) with a schema drift check. Source rows may be in any order."""
        df = self.read(table, batches)
        is_single_batch = batches is not None and len(batches) == 1
        return Delivery(
            df if is_single_batch else gathered(df, "batch"), lambda: self._drift(table)
        )

    def delivered_files(self, table: Table) -> DataFrame:
        """Return the row count of each source file listed in the ``file_name`` column."""
        files = (
            read_delivered(self.spark, self.folder, table)
            .groupBy("batch", "file_name")
            .count()
        )
        return files.select(
            "batch",
            file_stamp("file_name").alias("timestamp"),
            F.col("count").alias("n_rows"),
        )

    def _census(self, table: Table) -> _FileSnapshot:
        """Refresh the snapshot incrementally from newer files, or rescan all files if known ones have changed."""
        previous = self._censuses.get(table) or _EMPTY_SNAPSHOT._replace(
            **ProgressFile(self._notes, table.name).load()
        )
        listing = self.spark.read.load(
            delivery_path(self.folder, table), "binaryFile", recursiveFileLookup=True
        )
        watermark, fingerprint, known_files_fingerprint = listing.selectExpr(
            f"coalesce(max({_FILE_TIME}), 0)",
            f"coalesce(bit_xor({_FILE_FINGERPRINT}), 0)",
            f"coalesce(bit_xor({_FILE_FINGERPRINT}) FILTER (WHERE {_FILE_TIME} <= {previous.until}), 0)",
        ).first()
        previous = (
            previous if known_files_fingerprint == previous.mark else _EMPTY_SNAPSHOT
        )
        is_new = F.expr(_FILE_TIME).between(previous.until + 1, watermark)
        new_df = read_delivered(self.spark, self.folder, table).filter(is_new)
        deltas = _batch_fingerprints(new_df) if fingerprint != previous.mark else {}
        batches = previous.batches | {
            batch: previous.batches.get(batch, 0) ^ delta
            for batch, delta in deltas.items()
        }
        self._censuses[table] = _FileSnapshot(watermark, fingerprint, batches)
        return self._censuses[table]

    def _drift(self, table: Table) -> SchemaDrift:
        actual = frozenset(
            self.spark.read.parquet(delivery_path(self.folder, table)).columns
        )
        return SchemaDrift(
            frozenset(table.columns) - actual,
            actual - {*table.delivered_types, "timestamp"},
        )


def _batch_fingerprints(df: DataFrame) -> dict[str, int]:
    files = df.selectExpr("batch", f"{_FILE_FINGERPRINT} AS mark").distinct()
    return dict(files.groupBy("batch").agg(F.bit_xor("mark")).collect())

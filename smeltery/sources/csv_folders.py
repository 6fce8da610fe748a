"""Read CSV files of any size, each with a header, from ``<root>/<table>/<batch>/<name>.csv``.

``<name>.csv`` may also be a directory of plain or compressed part files, as written by Spark.

Executors list the files and read them in chunks, which form a regular file table. One parser therefore
handles every size, compression codec and entry point, and the driver collects only one row per batch.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.locations import Location, open_store
from smeltery.runtime import (
    repartition_with_salt,
    materialize,
    scan_task_bytes,
    ship_library,
)
from smeltery.sources.base import Delivery
from smeltery.sources.csv_pieces import read_file_chunks, read_range_chunks
from smeltery.sources.csv_records import to_typed_rows
from smeltery.sources.csv_table import (
    open_delivery,
    parse_files,
    records,
    count_rows_per_file,
)
from smeltery.sources.inventory import list_store
from smeltery.sources.listing import RAW, is_raw_file, raw_files
from smeltery.tables import Table, Versions

CHUNK_BYTES = 4 * 1024**2

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 16 * 1024
_PART_FILE_PATTERN = r"^([^/]+/[^/]+/[^/]+\.csv)/[^/._][^/]*\z"
_CHUNK_SCHEMA = pa.schema(
    {"path": pa.string(), "content": pa.binary(), "repeated_bytes": pa.int32()}
)


class CsvFolders:
    """A batch source backed by CSV delivery directories. Each file is parsed using its own header.

    Args:
        spark: The Spark session.
        root: The parent directory of the four table directories.
        single_line_records: Whether cells are free of line breaks, so a large file can be split across tasks.
        piece_bytes: Approximate size of each chunk in bytes. Does not affect results.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        single_line_records: bool = False,
        piece_bytes: int = CHUNK_BYTES,
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self._single_line_records = single_line_records
        self._piece_bytes = piece_bytes

    def versions(
        self, table: Table, batches: Collection[str] | None = None
    ) -> Versions:
        """Return a version for each batch with non-empty files, using only the file listing."""
        checksum = F.bit_xor(F.xxhash64("file", "size_bytes", "modified_at"))
        files = raw_files(_with_delivered_path(self._listing(table, batches))).filter(
            "size_bytes > 0"
        )
        return dict(
            files.groupBy("batch")
            .agg(F.format_string("%d files, %016x", F.count("*"), checksum))
            .collect()
        )

    def read(self, table: Table, batches: Collection[str] | None = None) -> DataFrame:
        """Read the given batches (default: all) as typed, timestamped rows."""
        return to_typed_rows(
            records(parse_files(self._pieces(self._listing(table, batches)))), table
        )

    def open(self, table: Table, batches: Collection[str] | None = None) -> Delivery:
        """Open the given batches (default: all) with a schema drift check on their headers."""
        return self.open_listed(self._listing(table, batches), table)

    def open_listed(self, listing: DataFrame, table: Table) -> Delivery:
        """Like :meth:`open`, for the table's files in a listing with a root-relative ``path`` and ``size_bytes``."""
        return open_delivery(
            self._pieces(listing.filter(F.col("path").startswith(f"{table.name}/"))),
            table,
        )

    def delivered_files(self, table: Table) -> DataFrame:
        """Return the row count of each file that has records."""
        return count_rows_per_file(self._pieces(self._listing(table, None)))

    def files(self) -> DataFrame:
        """Return all files under the root as a file table for the audits. Only delivery files are opened."""
        listing = materialize(list_store(self.spark, self.root.uri, shared_levels=2))
        skipped = (
            _with_delivered_path(listing)
            .filter(~is_raw_file())
            .selectExpr("path", "size_bytes AS unread_bytes")
        )
        chunks = self._pieces(listing).select("path", "content", "repeated_bytes")
        return chunks.unionByName(skipped, allowMissingColumns=True)

    def _listing(self, table: Table, batches: Collection[str] | None) -> DataFrame:
        folders = (
            [table.name]
            if batches is None
            else [f"{table.name}/{batch}" for batch in sorted(batches)]
        )
        return list_store(
            self.spark,
            self.root.uri,
            shared_levels=int(batches is None),
            folders=folders,
        )

    def _pieces(self, listing: DataFrame) -> DataFrame:
        """Read the delivery files in a listing as one row per text chunk, clustered by batch."""
        root = self.root.absolute_uri()
        chunk_bytes = self._piece_bytes

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store = open_store(root)
            buffer = []
            buffered_bytes = 0
            for split in (split for batch in batches for split in batch.to_pylist()):
                if split["stop"] - split["start"] == split["size_bytes"]:
                    chunks = read_file_chunks(store, split["file"], chunk_bytes)
                else:
                    chunks = read_range_chunks(
                        store, split["file"], split["start"], split["stop"], chunk_bytes
                    )
                for chunk in chunks:
                    buffer.append({"path": split["path"], **chunk._asdict()})
                    buffered_bytes += len(chunk.content)
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
                        buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)

        ship_library(self.spark)
        ranges = materialize(
            self._byte_ranges(raw_files(_with_delivered_path(listing)))
        )
        tasks, has_oversized_file = _plan_tasks(ranges)
        splits = repartition_with_salt(
            ranges, "batch", tasks, F.xxhash64("file", "start")
        )
        chunks = splits.mapInArrow(
            read_splits, "path string, content binary, repeated_bytes int"
        )
        if has_oversized_file:
            # A single task must chunk an oversized file, but parsing costs far more and can be parallelized.
            chunks = repartition_with_salt(
                raw_files(chunks), "batch", tasks, F.xxhash64("path", "content")
            )
        return raw_files(chunks.withColumn("content", F.col("content").cast("string")))

    def _byte_ranges(self, files: DataFrame) -> DataFrame:
        """Return one row per input split. Only uncompressed files with single-line records are splittable."""
        size = F.col("size_bytes")
        can_split = F.col("file").endswith(".csv") & F.lit(self._single_line_records)
        step = F.when(can_split, scan_task_bytes(self.spark)).otherwise(size + 1)
        start = F.explode(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), step))
        stop = F.least(F.col("start") + step, size).alias("stop")
        return files.withColumn("start", start).select(
            "batch", "path", "file", "size_bytes", "start", stop
        )


def _with_delivered_path(listing: DataFrame) -> DataFrame:
    """Copy ``path`` to ``file``, then prefix ``path`` with the layer and strip any part file name from it."""
    logical_path = F.regexp_replace("path", _PART_FILE_PATTERN, "$1")
    return listing.withColumns(
        {"file": F.col("path"), "path": F.concat(F.lit(f"{RAW}/"), logical_path)}
    )


def _plan_tasks(ranges: DataFrame) -> tuple[dict[str, range], bool]:
    """Return each batch's task range and whether any single split exceeds the target task size.

    Large batches span several tasks and small batches share one, which limits the file count in bronze.
    """
    spark = ranges.sparkSession
    cost = F.col("stop") - F.col("start") + _FILE_OPEN_COST_BYTES
    batches = sorted(
        ranges.groupBy("batch")
        .agg(F.sum(cost).alias("cost"), F.max(cost).alias("largest"))
        .collect()
    )
    bytes_per_core = (
        sum(row.cost for row in batches) // spark.sparkContext.defaultParallelism
    )
    task_bytes = min(scan_task_bytes(spark), max(bytes_per_core, CHUNK_BYTES))
    tasks, offset = {}, 0
    for row in batches:
        tasks[row.batch] = range(
            offset // task_bytes,
            offset // task_bytes + math.ceil(row.cost / task_bytes),
        )
        offset += row.cost
    return tasks, any(
        row.largest > task_bytes + _FILE_OPEN_COST_BYTES for row in batches
    )

"""Read CSV files from a table with one row per file: ``path``, ``modified_at`` and ``content``.

A file may also span several rows, each starting with its header. ``repeated_bytes`` is then the
header length in all rows but the first. An unopened file has ``unread_bytes`` and no content.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.csv_text import parse_header, split_file
from smeltery.functions.stamps import file_stamp
from smeltery.runtime import repartition_small_scan
from smeltery.sources.base import Delivery, SchemaDrift, filter_batches
from smeltery.sources.csv_records import extra_names, to_typed_rows
from smeltery.sources.listing import RAW, raw_files
from smeltery.tables import Table, Versions, ddl

FILE_TABLE_TYPES = {
    "path": "string",
    "modified_at": "timestamp_ntz",
    "content": "string",
}


def read_file_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a file table stored as Parquet."""
    files = spark.read.schema(ddl(FILE_TABLE_TYPES)).parquet(path)
    return files.withColumns(
        {"repeated_bytes": F.lit(0), "unread_bytes": F.lit(None).cast("bigint")}
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's ``header`` without parsing the rest of it."""
    return files.withColumn("header", parse_header(F.col("content")))


def repartition_by_batch(files: DataFrame) -> DataFrame:
    """Rebalance files by batch into reasonably sized partitions.

    A scan assigns small files to tasks arbitrarily, so each would otherwise become a small file in bronze too.
    """
    return files.hint("rebalance", "batch")


def parse_files(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its ``timestamp``, ``header`` and ``lines`` of cells."""
    parsed_columns = {
        "timestamp": file_stamp("path"),
        "lines": split_file(F.col("content")),
    }
    header = F.coalesce(F.get("lines", 0), F.array())
    return (
        files.withColumns(parsed_columns).drop("content").withColumn("header", header)
    )


def records(parsed_df: DataFrame, keep_headers: bool = False) -> DataFrame:
    """Explode the output of :func:`parse_files` into one row per record, with ``record_number`` and ``cells``.

    With ``keep_headers``, each header line is included as record 0.
    """
    # A non-outer explode would make Spark parse each file again just to check whether it is empty.
    lines = parsed_df.select(
        "*", F.posexplode_outer("lines").alias("record_number", "cells")
    ).drop("lines")
    return lines.filter(F.col("record_number") >= (0 if keep_headers else 1))


def parse_file_records(files: DataFrame, keep_headers: bool = False) -> DataFrame:
    """Parse a file scan into :func:`records`, parallelized across all cores."""
    return records(parse_files(repartition_small_scan(files, "path")), keep_headers)


def open_delivery(files: DataFrame, table: Table) -> Delivery:
    """Open a table's files for ingestion, observing missing and extra header columns during parsing."""
    parsed_df = parse_files(files)
    header_metrics = Observation()
    key_metrics = Observation()
    diffs = {
        "missing": F.array_except(F.lit(table.columns), "header"),
        "extra": extra_names(table),
    }
    observed_df = parsed_df.observe(
        header_metrics,
        *(
            F.array_distinct(F.flatten(F.collect_set(cols))).alias(name)
            for name, cols in diffs.items()
        ),
    )

    def get_drift() -> SchemaDrift:
        return SchemaDrift(
            **{name: frozenset(cols) for name, cols in header_metrics.get.items()},
            **key_metrics.get,
        )

    return Delivery(
        to_typed_rows(records(observed_df), table, key_metrics),
        get_drift,
        records(parsed_df),
    )


def count_rows_per_file(files: DataFrame) -> DataFrame:
    """Return the ``batch``, ``timestamp`` and ``n_rows`` of each file that has records."""
    return (
        records(parse_files(files))
        .groupBy("batch", "timestamp", "path")
        .agg(F.count("*").alias("n_rows"))
        .drop("path")
    )


class CsvFileTable:
    """A batch source backed by a table of CSV files. The table is reopened on each use to pick up new files."""

    def __init__(self, open_files: Callable[[], DataFrame]) -> None:
        self._open_files = open_files

    def versions(
        self, table: Table, batches: Collection[str] | None = None
    ) -> Versions:
        """Return a version for each batch that has files, without reading their content."""
        version = F.concat_ws(" files until ", F.count("*"), F.max("modified_at"))
        return dict(self._of(table, batches).groupBy("batch").agg(version).collect())

    def read(self, table: Table, batches: Collection[str] | None = None) -> DataFrame:
        """Read the given batches (default: all) as typed, timestamped rows."""
        return to_typed_rows(parse_file_records(self._of(table, batches)), table)

    def open(self, table: Table, batches: Collection[str] | None = None) -> Delivery:
        """Open the given batches (default: all) with a schema drift check on their headers."""
        return open_delivery(repartition_by_batch(self._of(table, batches)), table)

    def delivered_files(self, table: Table) -> DataFrame:
        """Return the row count of each file that has records."""
        return count_rows_per_file(self._of(table))

    def files(self) -> DataFrame:
        """Return the entire file table for the CSV audits."""
        return self._open_files()

    def _of(self, table: Table, batches: Collection[str] | None = None) -> DataFrame:
        files = self.files().filter(F.col("path").startswith(f"{RAW}/{table.name}/"))
        return filter_batches(raw_files(files), batches)

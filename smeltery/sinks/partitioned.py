"""A partitioned table that supports partition-level reads and overwrites.

Existing rows are only removed by being overwritten. A replaced partition that receives no new rows is
archived in the table's hidden ``_superseded`` directory, where it stays until the owner deletes it.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from itertools import accumulate, pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from smeltery.locations import NO_CHECKSUM_FILES, Location
from smeltery.runtime import (
    bounded_tasks,
    repartition_with_salt,
    is_small,
    map_concurrently,
    session_default,
    small_file_settings,
    create_small_df,
)
from smeltery.sinks.formats import BINARY_FILE_TYPES, PARQUET, Options
from smeltery.sinks.ledger import ProgressFile
from smeltery.tables import ColumnTypes, ddl

SUPERSEDED = "_superseded"
TARGET_FILE_BYTES = 128 * 1024**2

# Skip the shuffle if the current layout averages this few files per partition or this many rows per file.
FEW_FILES_PER_FOLDER = 1.5
MANY_ROWS_PER_FILE = 50_000

# Maximum concurrent output writers per task. Beyond this, the task falls back to sorting its remaining rows.
MAX_OPEN_FILES = 16

_EMPTY_VALUE_FOLDER = "__HIVE_DEFAULT_PARTITION__"

Transform = Callable[[DataFrame], DataFrame]
"""A function that takes stored rows and returns their replacements."""


def folder_value(folder: Location) -> str:
    """Parse the partition value from a ``column=value`` directory written by Spark."""
    value = unquote(folder.name.partition("=")[2])
    return "" if value == _EMPTY_VALUE_FOLDER else value


def rebalance_for_write(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows so that small partitions get one file and large ones are split across tasks.

    Use this before writing rows shuffled by a join; otherwise every task adds a file to every partition.
    It is unnecessary if the rows all belong to one partition or still have their source layout.
    """
    return rows.hint("rebalance", *columns)


def gathered(scan: DataFrame, *columns: str) -> DataFrame:
    """Apply :func:`rebalance_for_write` unless the rows are already clustered by ``columns``.

    Checking the layout takes an extra pass, so ``scan`` should be cheap to read twice.
    """
    if is_small(scan):
        return rebalance_for_write(scan, *columns)
    file_stats = (
        scan.select(*columns, F.spark_partition_id().alias("_task"))
        .groupBy(*columns, "_task")
        .count()
    )
    stats = file_stats.groupBy(*columns).agg(
        F.count("*").alias("n_files"), F.sum("count").alias("n_rows")
    )
    has_few_files = F.avg("n_files") <= FEW_FILES_PER_FOLDER
    has_large_files = F.sum("n_rows") >= F.sum("n_files") * MANY_ROWS_PER_FILE
    with small_file_settings(scan.sparkSession), bounded_tasks(scan.sparkSession):
        return (
            scan
            if stats.agg(has_few_files | has_large_files).first()[0]
            else rebalance_for_write(scan, *columns)
        )


def new_change_id() -> str:
    """Generate a unique directory name for the data superseded by one write."""
    return f"change={uuid.uuid4().hex}"


def write_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: Options,
    mode: str = "overwrite",
) -> None:
    """Overwrite or append to the partitions present in ``rows``, leaving all others unchanged."""
    spark = rows.sparkSession
    writer = rows.write.partitionBy(*partition_by).options(
        partitionOverwriteMode="dynamic", **NO_CHECKSUM_FILES
    )
    # Creating a file has a fixed cost regardless of row count, so prevent Spark from coalescing
    # hundreds of small partitions into a single task.
    with (
        session_default(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k"
        ),
        session_default(
            spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
        ),
        small_file_settings(spark),
        bounded_tasks(spark),
    ):
        writer.save(path, mode=mode, **file_format)


class PartitionedTable:
    """A table stored under ``path/<column>=<value>/...`` with a declared schema.

    ``parts`` refers to values of the top-level partition column, usually batches. The declared schema
    prevents Spark from inferring a batch such as ``2024-02-05`` as a date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: ColumnTypes,
        partition_by: Sequence[str] = ("batch",),
        file_format: Options = PARQUET,
    ) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self.types = types
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        self._rewriting = ProgressFile(self.location, "_rewrite")

    @property
    def superseded(self) -> PartitionedTable:
        """The table of archived partitions, partitioned by the ``change`` that superseded them."""
        types = {**self.types, "change": "string"}
        partition_by = ("change", *self.partition_by)
        return PartitionedTable(
            self.spark,
            (self.location / SUPERSEDED).uri,
            types,
            partition_by,
            self.file_format,
        )

    def parts(self) -> set[str]:
        """Return the top-level partition values that have a directory."""
        return set(map(folder_value, self._part_folders(None)))

    def read(self, parts: Collection[object] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without listing the files of any others."""
        checkpoint = self._rewriting.load()
        if not (staged := set(checkpoint.get("parts", ()))):
            return self._scan(parts, self.types, self.file_format)
        requested = self.parts() | staged if parts is None else set(map(str, parts))
        committed_df = self._scan(requested - staged, self.types, self.file_format)
        return committed_df.union(
            self._within(checkpoint["staging"]).read(requested & staged)
        )

    def file_sizes(self) -> DataFrame:
        """Return ``n_files`` and ``n_bytes`` per top-level partition, using only the file listing."""
        types = {
            **BINARY_FILE_TYPES,
            **{name: self.types[name] for name in self.partition_by},
        }
        files = self._scan(None, types, {"format": "binaryFile"})
        return files.groupBy(self.partition_by[0]).agg(
            F.count("*").alias("n_files"), F.sum("length").alias("n_bytes")
        )

    def write(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others unchanged."""
        self.finish_rewrite()
        self._write(rows, "overwrite")

    def append(self, rows: DataFrame) -> None:
        """Append rows to their partitions."""
        self.finish_rewrite()
        self._write(rows, "append")

    def replace(self, rows: DataFrame, parts: Collection[object]) -> None:
        """Replace the entire contents of the given partitions with ``rows``."""
        self.finish_rewrite()
        self._replace(rows, parts)

    def set_aside(
        self, parts: Collection[object], keep: Iterable[Sequence[str]]
    ) -> None:
        """Archive the directories of the given partitions, except those whose partition values are in ``keep``."""
        retained_prefixes = {
            tuple(values[: depth + 1])
            for values in keep
            for depth in range(len(values))
        }

        def archive(
            folder: Location, parent_values: tuple[str, ...], target: Location
        ) -> None:
            values = (*parent_values, folder_value(folder))
            if values not in retained_prefixes:
                target.make_folder()
                folder.move_to(target / folder.name)
            elif len(values) < len(self.partition_by):
                for child in folder.children():
                    archive(child, values, target / folder.name)

        archive_dir = self.location / SUPERSEDED / new_change_id()
        map_concurrently(
            self.spark,
            lambda folder: archive(folder, (), archive_dir),
            self._part_folders(parts),
        )

    def rewrite(
        self,
        parts: Collection[str],
        transform: Transform,
        preserves_partitioning: bool = False,
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their rows.

        The new rows are staged before they overwrite the old ones. If the overwrite is interrupted, reads
        use the staged rows and the next write completes it, so no rows are lost or duplicated.
        Set ``preserves_partitioning`` to skip the shuffle if every row stays in the task that read it.
        """

        def transform_for_write(rows: DataFrame) -> DataFrame:
            return (
                transform(rows)
                if preserves_partitioning
                else rebalance_for_write(transform(rows), *self.partition_by)
            )

        self.finish_rewrite()
        if parts:
            self._rewrite(parts, transform_for_write, lambda staged: {})

    def finish_rewrite(self) -> None:
        """Complete an interrupted rewrite, if there is one."""
        checkpoint = self._rewriting.load()
        if checkpoint.get("parts"):
            self._write_staged(**checkpoint)
            (self.location / SUPERSEDED).make_folder()
            (self.location / checkpoint["staging"]).move_to(
                self.location / SUPERSEDED / new_change_id()
            )

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Compact partitions with more than ``ceil(n_bytes / file_bytes)`` files and return their values."""
        if len(self.partition_by) > 1:
            raise ValueError("only a table with one partition column can be compacted")
        self.finish_rewrite()
        compacted: dict[str, int] = {}

        def estimate_files(sizes: DataFrame) -> dict[str, int]:
            return {
                part: math.ceil(n_bytes / file_bytes)
                for part, _, n_bytes in sizes.collect()
            }

        # Merged files take less space, so a partition may need fewer files than first estimated.
        def plan_files(staged: PartitionedTable) -> dict[str, int]:
            return {
                part: min(count, compacted[part])
                for part, count in estimate_files(staged.file_sizes()).items()
            }

        while fragmented := estimate_files(
            self.file_sizes().filter(f"n_files > ceil(n_bytes / {file_bytes})")
        ):
            compacted |= fragmented
            # Stage the rows without repartitioning. The only shuffle distributes them across the output files.
            self._rewrite(fragmented, lambda rows: rows, plan_files)
        return sorted(compacted)

    def _scan(
        self, parts: Collection[object] | None, types: ColumnTypes, file_format: Options
    ) -> DataFrame:
        paths = [folder.uri for folder in self._part_folders(parts)]
        if not paths:
            return create_small_df(self.spark, types)
        reader = self.spark.read.schema(ddl(types)).option(
            "basePath", self.location.uri
        )
        with small_file_settings(self.spark):
            return reader.load(paths, **file_format).selectExpr(
                *map(self._restored, types)
            )

    def _write(self, rows: DataFrame, mode: str) -> None:
        write_partitions(
            rows.select(*self.types),
            self.location.uri,
            self.partition_by,
            self.file_format,
            mode,
        )

    def _replace(self, rows: DataFrame, parts: Collection[object]) -> None:
        if not self._part_folders(parts):
            self._write(rows, "overwrite")
            return
        observation = Observation()
        partition_values = F.array(
            *(
                F.coalesce(F.col(name).cast("string"), F.lit(""))
                for name in self.partition_by
            )
        )
        self._write(
            rows.observe(observation, F.collect_set(partition_values).alias("folders")),
            "overwrite",
        )
        self.set_aside(parts, keep=observation.get["folders"])

    def _rewrite(
        self,
        parts: Collection[str],
        transform: Transform,
        plan_files: Callable[[PartitionedTable], Mapping[str, int]],
    ) -> None:
        with self.location.staging_folder(outlives_failure=True) as staging:
            staged = self._within(staging.name)
            staged.write(transform(self.read(parts)))
            checkpoint = {
                "staging": staging.name,
                "parts": sorted(parts),
                "n_files": plan_files(staged),
            }
            self._rewriting.update(checkpoint)
            self._write_staged(**checkpoint)

    def _write_staged(
        self, staging: str, parts: Collection[str], n_files: Mapping[str, int]
    ) -> None:
        """Overwrite partitions with their staged rows, using the target file counts in ``n_files``, if any."""
        rows = self._within(staging).read()
        if n_files:
            task_ranges = (
                range(*bounds)
                for bounds in pairwise(accumulate(n_files.values(), initial=0))
            )
            salt = F.xxhash64(
                *(
                    name
                    for name, sql_type in self.types.items()
                    if not sql_type.startswith("map")
                )
            )
            rows = repartition_with_salt(
                rows,
                self.partition_by[0],
                dict(zip(n_files, task_ranges, strict=True)),
                salt,
            )
        self._replace(rows, parts)
        self._rewriting.update({"parts": [], "n_files": {}})

    def _within(self, folder: str) -> PartitionedTable:
        path = (self.location / folder).uri
        return PartitionedTable(
            self.spark, path, self.types, self.partition_by, self.file_format
        )

    def _part_folders(self, parts: Collection[object] | None) -> list[Location]:
        folders = [
            child
            for child in self.location.children()
            if child.name.startswith(f"{self.partition_by[0]}=")
        ]
        if parts is None:
            return folders
        requested = set(map(str, parts))
        return [folder for folder in folders if folder_value(folder) in requested]

    def _restored(self, column: str) -> str:
        """Build a select expression that restores empty partition values, which Spark reads back as null.

        This is safe because partition values are never null here.
        """
        if column in self.partition_by and self.types[column] == "string":
            return f"coalesce(`{column}`, '') AS `{column}`"
        return f"`{column}`"

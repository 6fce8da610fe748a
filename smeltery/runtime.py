"""Spark runtime utilities for jobs: scratch space, parallelism and scoped session settings."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from operator import itemgetter
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.locations import NO_CHECKSUM_FILES, Location
from smeltery.tables import ColumnTypes, ddl

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

# Parquet data expands 10x or more in a sort, so input per task is kept well below Spark's default.
SCAN_BYTES_PER_TASK = 16 * 1024**2
SHUFFLE_BYTES_PER_TASK = 32 * 1024**2
ROWS_PER_TASK = 500_000
MIN_INITIAL_PARTITIONS = 512

# Up to this size, shuffling is cheaper than running a job to check whether the shuffle can be skipped.
SMALL_INPUT_BYTES = 4 * 1024**2

# A row group cannot be split across tasks, so cap its size at the scan size per task.
COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.block.size": str(SCAN_BYTES_PER_TASK),
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_defaults_lock = threading.Lock()
_defaults_in_use: dict[tuple[int, str], list[str | int]] = {}
_shipping_lock = threading.Lock()
_shipped_to: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data that all executors can access.

    Only a local session may fall back to a temporary directory; on a cluster it must be configured.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="smeltery-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the shared directory. It is kept until the application exits."""
    scratch_dir = (
        Location(spark, get_shared_dir(spark)) / f"smeltery-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    return scratch_dir.uri


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers, wherever the driver loaded it from."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _shipping_lock:
        # If the package is not a directory, it was loaded from an archive that Spark has already distributed.
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_location = (
            Location(spark, create_scratch_dir(spark))
            / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        zip_location.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_location.absolute_uri())
        _shipped_to.add(sc.applicationId)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a scratch table that survives executor loss, and read it back.

    Downstream steps benefit from column pruning, and their joins are planned using the table's actual size.
    """
    spark = rows.sparkSession
    path = create_scratch_dir(rows.sparkSession)
    with small_file_settings(spark):
        rows.write.options(**NO_CHECKSUM_FILES, **options).parquet(path, mode="append")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bounded(rows: DataFrame) -> DataFrame:
    """Run :func:`materialize` under :func:`bounded_tasks` with compact Parquet options, for full sales tables."""
    with bounded_tasks(rows.sparkSession):
        return materialize(rows, **COMPACT_PARQUET)


def is_small(rows: DataFrame) -> bool:
    """Return whether plan statistics show the source tables of ``rows`` to be small. Does not trigger a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(
            int(leaves.apply(index).stats().sizeInBytes())
            for index in range(leaves.size())
        )
        <= SMALL_INPUT_BYTES
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def session_default(
    spark: SparkSession,
    key: str,
    value: str | int,
    choose: Callable[[list], str | int] = itemgetter(-1),
) -> Iterator[None]:
    """Apply a tuning setting for the duration of the context, unless the session has its own value.

    Contexts may overlap, within or across threads. ``choose`` selects among the active values, by default
    the latest. The setting is unset when the last context exits.
    """
    session_key = (id(spark), key)
    with _defaults_lock:
        should_apply = (
            session_key in _defaults_in_use or spark.conf.get(key, None) is None
        )
        if should_apply:
            active_values = [*_defaults_in_use.get(session_key, ()), value]
            spark.conf.set(key, choose(active_values))
            _defaults_in_use[session_key] = active_values
    try:
        yield
    finally:
        if should_apply:
            with _defaults_lock:
                _defaults_in_use[session_key].remove(value)
                if _defaults_in_use[session_key]:
                    spark.conf.set(key, choose(_defaults_in_use[session_key]))
                else:
                    del _defaults_in_use[session_key]
                    spark.conf.unset(key)


@contextmanager
def small_file_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune the session for listing or reading thousands of small files.

    By default, Spark starts a task to list each directory and another for every 32 files, yet reads a file
    of a few megabytes in a single task. With these settings both get about one task per core. Large scans
    are unaffected.
    """
    cores = str(spark.sparkContext.defaultParallelism)
    with (
        session_default(
            spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
        ),
        session_default(spark, "spark.sql.files.openCostInBytes", "512k"),
    ):
        yield


def bounded_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the scan partition size, for tasks that hold their input in memory."""
    return session_default(
        spark, "spark.sql.files.maxPartitionBytes", str(SCAN_BYTES_PER_TASK)
    )


@contextmanager
def bounded_tasks(spark: SparkSession, n_buffers: int = 1) -> Iterator[None]:
    """Temporarily limit task size for sorting or grouping many narrow rows, so task count scales with input.

    Shuffles start with many partitions, which adaptive execution coalesces up to a target size.
    The target is divided by ``n_buffers``, the number of sort buffers or tables each task fills. When
    contexts overlap, the smallest target applies.
    """
    aqe_prefix = "spark.sql.adaptive"
    n_partitions = max(shuffle_partitions(spark), MIN_INITIAL_PARTITIONS)
    target_bytes = SHUFFLE_BYTES_PER_TASK // n_buffers
    with (
        bounded_scans(spark),
        session_default(
            spark,
            f"{aqe_prefix}.coalescePartitions.initialPartitionNum",
            str(n_partitions),
        ),
        session_default(
            spark, f"{aqe_prefix}.advisoryPartitionSizeInBytes", target_bytes, min
        ),
        session_default(
            spark,
            f"{aqe_prefix}.skewJoin.skewedPartitionThresholdInBytes",
            2 * target_bytes,
            min,
        ),
    ):
        yield


@contextmanager
def coarse_joins(spark: SparkSession) -> Iterator[bool]:
    """Temporarily let joins reuse existing partitioning on a subset of the join keys.

    By default, Spark reshuffles by all join keys. Yields ``False`` if the session explicitly requires that.
    """
    key = "spark.sql.requireAllClusterKeysForCoPartition"
    with session_default(spark, key, "false"):
        yield spark.conf.get(key).lower() == "false"


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently, so that one job's commit overlaps another's work.

    Waits for all jobs to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, types: ColumnTypes, rows: Sequence[Sequence[Any]] = ()
) -> DataFrame:
    """Create a small, possibly empty DataFrame of literal rows whose size is known to the optimizer."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(types)}
    return spark.createDataFrame(pa.table(columns), ddl(types))


def partition_values(rows: DataFrame, column: str = "batch") -> list[Any]:
    """Collect the sorted distinct values of a partition column, one per partition directory."""
    return sorted(row[column] for row in rows.select(column).distinct().collect())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scan_task_bytes(spark: SparkSession) -> int:
    """Return the session's maximum number of bytes per file scan task."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def repartition_with_salt(
    rows: DataFrame, column: str, id_ranges: Mapping[str, range], salt: Column
) -> DataFrame:
    """Spread the rows of each partition column value over its range of partition IDs, using an integer ``salt``."""
    types = {column: "string", "_first_task": "int", "_n_tasks": "int"}
    ranges_df = create_small_df(
        rows.sparkSession,
        types,
        [(value, ids.start, len(ids)) for value, ids in id_ranges.items()],
    )
    joined_df = rows.join(F.broadcast(ranges_df), column)
    partition_id = (F.col("_first_task") + F.pmod(salt, "_n_tasks")).cast("int")
    return joined_df.repartitionById(
        max((ids.stop for ids in id_ranges.values()), default=1), partition_id
    ).select(*rows.columns)


def repartition_for_fanout(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    The explicit count stops adaptive execution from coalescing partitions that are small only before the fan-out.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *columns)


def repartition_small_scan(scan_df: DataFrame, column: str) -> DataFrame:
    """Repartition a small scan across all cores by a unique ``column`` before expensive per-row work.

    A few Parquet row groups would otherwise leave most cores idle. A scan with more partitions than
    cores is not shuffled.
    """
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(cores, column)
        if scan_df.rdd.getNumPartitions() <= cores
        else scan_df
    )

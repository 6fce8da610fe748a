"""Streaming ingestion into the bronze, silver and gold layers.

A stream only appends to bronze and records the changed batches in the bronze ledger. The batch jobs
then reprocess those pending batches, so streaming and batch runs share the same logic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.operators.counting import union_tables
from smeltery.plans.gold import SilverView, GoldJob
from smeltery.plans.lake import Lake
from smeltery.plans.silver import SilverJob
from smeltery.runtime import cached, map_concurrently
from smeltery.settings import GoldRules, SettingsError
from smeltery.sinks.layers import BronzeLayer, GoldLayer, SilverLayer
from smeltery.sinks.partitioned import rebalance_for_write, gathered
from smeltery.sources.base import BatchSource, Delivery
from smeltery.sources.csv_table import CsvFileTable
from smeltery.streaming.runner import (
    MicroBatchJob,
    Schedule,
    stream_csv_folders,
    stream_deliveries,
    stream_file_table,
)
from smeltery.tables import TABLES, Frames, Table

Refresh = Callable[[], object]
"""Callback that updates the downstream layers after a micro-batch. Must be idempotent."""


def stream_lake(lake: Lake, schedule: Schedule) -> StreamingQuery:
    """Ingest each raw file once and refresh all layers after every micro-batch."""
    if lake.bronze is None:
        raise SettingsError("streaming needs a bronze_path")
    spark, settings = lake.spark, lake.settings
    if settings.raw_format == "parquet":
        streams = {
            table: stream_deliveries(spark, settings.raw_path, table)
            for table in settings.tables
        }
        return stream_to_bronze(streams, lake.bronze, schedule, lake.refresh)
    if settings.raw_format == "csv_table":
        files_df = stream_file_table(spark, settings.raw_path)
        return stream_csv_to_bronze(
            files_df, lake.bronze, schedule, lake.refresh, settings.tables
        )
    listing_df = stream_csv_folders(spark, settings.raw_path)
    return stream_csv_to_bronze(
        listing_df,
        lake.bronze,
        schedule,
        lake.refresh,
        settings.tables,
        lake.raw.open_listed,
    )


def stream_to_bronze(
    streams: Frames,
    bronze: BronzeLayer,
    schedule: Schedule,
    refresh: Refresh | None = None,
) -> StreamingQuery:
    """Append streams of timestamped rows to bronze.

    The tables are unioned into one query so that they share a checkpoint and a single refresh.
    """

    def append(rows: DataFrame, table: Table, micro_batch_id: int) -> None:
        bronze.append(table, rows, micro_batch_id)

    _claim_tables(bronze, streams, schedule)
    job = _for_each_table(list(streams), append, refresh, split=_split_by_table)
    return schedule.start(union_tables(streams, streams.get), job)


def stream_csv_to_bronze(
    files_df: DataFrame,
    bronze: BronzeLayer,
    schedule: Schedule,
    refresh: Refresh | None = None,
    tables: Sequence[Table] = TABLES,
    read_files: Callable[[DataFrame, Table], Delivery] | None = None,
) -> StreamingQuery:
    """Parse a stream of CSV files and append their records to the four bronze tables.

    If the stream has file paths but no contents, pass ``read_files`` to read the files in each micro-batch.
    """

    def append(df: DataFrame, table: Table, micro_batch_id: int) -> None:
        delivery = (
            read_files(df, table)
            if read_files
            else CsvFileTable(lambda: df).open(table)
        )
        if bronze.append(table, delivery.rows, micro_batch_id):
            delivery.drift().report(table)

    _claim_tables(bronze, tables, schedule)
    return schedule.start(files_df, _for_each_table(tables, append, refresh))


def stream_to_silver(
    rows: DataFrame,
    table: Table,
    bronze: BronzeLayer,
    silver: SilverLayer,
    schedule: Schedule,
    parents: BatchSource | None = None,
) -> StreamingQuery:
    """Update one table's silver, quarantined and orphaned rows as new rows and corrections arrive.

    ``parents`` is the source of the parent table if that table is not in ``bronze``.
    """
    return stream_to_bronze(
        {table: rows},
        bronze,
        schedule,
        SilverJob(bronze, silver, table, parents=parents).run,
    )


def stream_to_gold(
    streams: Frames,
    bronze: BronzeLayer,
    gold: GoldLayer,
    schedule: Schedule,
    rules: GoldRules = GoldRules(),
) -> StreamingQuery:
    """Update the sales fact table without materializing silver, rewriting only the affected batches."""
    return stream_to_bronze(
        streams, bronze, schedule, GoldJob(SilverView(bronze, gold), gold, rules).run
    )


def _for_each_table(
    tables: Sequence[Table],
    append: Callable[[DataFrame, Table, int], None],
    refresh: Refresh | None,
    split: Callable[[DataFrame, Sequence[Table]], Frames] | None = None,
) -> MicroBatchJob:
    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        # Filters are not pushed down to a micro-batch's scan, so without caching each table would reread all files.
        with cached(df) if len(tables) > 1 else nullcontext():
            table_dfs = split(df, tables) if split else dict.fromkeys(tables, df)
            map_concurrently(
                df.sparkSession,
                lambda table: append(table_dfs[table], table, micro_batch_id),
                tables,
            )
        if refresh is not None:
            refresh()

    return process_micro_batch


def _split_by_table(mixed: DataFrame, tables: Sequence[Table]) -> Frames:
    """Split a micro-batch into one DataFrame per table, distributed for a write partitioned by batch."""
    rows = {
        table: mixed.filter(F.col("table_name") == table.name).select(
            *table.stamped_types
        )
        for table in tables
    }
    # Only multi-table micro-batches are cached and therefore cheap to scan twice.
    if len(tables) == 1:
        return {table: rebalance_for_write(rows[table], "batch") for table in tables}
    # One scan over all tables also populates the cache. Concurrent jobs populating it would read some files twice.
    if gathered(mixed, "table_name", "batch") is mixed:
        return rows
    partitioned_dfs = map_concurrently(
        mixed.sparkSession, lambda table: gathered(rows[table], "batch"), tables
    )
    return dict(zip(tables, partitioned_dfs, strict=True))


def _claim_tables(
    bronze: BronzeLayer, tables: Iterable[Table], schedule: Schedule
) -> None:
    for table in tables:
        bronze.claim(
            table, f"the stream with the checkpoint {schedule.checkpoint.rstrip('/')}"
        )

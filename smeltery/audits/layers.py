"""Summaries and row count reconciliation for the bronze, silver and gold layers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.id_sets import count_packed, packed_id
from smeltery.functions.money import total
from smeltery.operators.cleaning import LATER_PARENT
from smeltery.operators.counting import (
    combine_counts,
    count_per_batch,
    union_by_name,
    union_tables,
)
from smeltery.sinks.layers import BronzeLayer, SilverLayer
from smeltery.sources.base import BatchSource
from smeltery.tables import ITEMS, ORDERS, TABLES, Table


def summarize_bronze(bronze: BatchSource) -> DataFrame:
    """Count rows, null keys and distinct keys per table, batch and file timestamp."""

    def select_keys(table: Table) -> DataFrame:
        return bronze.read(table).select(
            "batch", "timestamp", F.col(table.key).alias("key")
        )

    keys = union_tables(TABLES, select_keys)
    word, bit = packed_id(keys, "key")
    return (
        keys.groupBy("table_name", "batch", "timestamp", word)
        .agg(
            F.count("*").alias("n_rows"),
            F.count("key").alias("n_keyed"),
            F.bit_or(bit).alias("bits"),
        )
        .groupBy("table_name", "batch", "timestamp")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.col("n_rows") - F.col("n_keyed")).alias("n_null_keys"),
            count_packed("bits").alias("n_keys"),
        )
    )


def reconcile_row_counts(
    bronze: BatchSource, silver: SilverLayer, tables: Iterable[Table] = TABLES
) -> DataFrame:
    """Reconcile bronze row counts with the silver outputs, per table and batch.

    Rows, null keys and distinct keys are counted in bronze; orphaned, quarantined and silver rows in the
    written outputs. No count is derived as a remainder, so the totals match only if the job lost no rows.
    """

    def count_table_rows(table: Table) -> DataFrame:
        bronze_df = bronze.read(table)
        word, bit = packed_id(bronze_df, table.key)
        bronze_counts = (
            bronze_df.groupBy("batch", word)
            .agg(
                F.count("*").alias("n_bronze"),
                F.count(table.key).alias("n_keyed"),
                F.bit_or(bit).alias("bits"),
            )
            .groupBy("batch")
            .agg(
                F.sum("n_bronze").alias("n_bronze"),
                F.sum(F.col("n_bronze") - F.col("n_keyed")).alias("n_null_key"),
                (F.sum("n_keyed") - count_packed("bits")).alias("n_duplicate"),
            )
        )
        outputs = {
            "n_orphan": silver.orphans(table).read(),
            "n_quarantined": silver.quarantine(table).read(),
            "n_silver": silver.read(table),
        }
        return union_by_name(
            [
                bronze_counts,
                *(count_per_batch(df, name) for name, df in outputs.items()),
            ]
        )

    return combine_counts(
        [union_tables(tables, count_table_rows)], ["table_name", "batch"]
    )


def bronze_files(bronze: BronzeLayer) -> DataFrame:
    """Summarize bronze data files per table and batch."""
    return union_tables(TABLES, lambda table: bronze.stored(table).file_sizes())


def early_arrivals(bronze: BatchSource, silver: SilverLayer) -> DataFrame:
    """Count accepted orders and items, and those that arrived before their parent, per batch of a daily replay."""
    is_early = F.col("reason") == LATER_PARENT
    dfs_by_metric = {
        "n_orders": silver.read(ORDERS),
        "n_items": silver.read(ITEMS),
        "n_quarantined": silver.quarantine(ITEMS).read(),
        "n_early_orders": silver.orphans(ORDERS).read().filter(is_early),
        "n_early_items": silver.orphans(ITEMS).read().filter(is_early),
    }
    source_batches = [
        bronze.read(table).select("batch").distinct() for table in (ORDERS, ITEMS)
    ]
    return combine_counts(
        source_batches
        + [count_per_batch(df, name) for name, df in dfs_by_metric.items()],
        ["batch"],
    )


def rows_by_destination(silver: SilverLayer, table: Table) -> DataFrame:
    """Union a table's silver and quarantined rows, tagging each with its ``destination``."""
    outputs = {
        "silver": silver.read(table),
        "quarantine": silver.quarantine(table).read().drop("reason"),
    }
    return union_by_name(
        df.withColumn("destination", F.lit(name)) for name, df in outputs.items()
    )


def stored_orphans(silver: SilverLayer, tables: Iterable[Table]) -> DataFrame:
    """Return the key, parent key and reason for each row that failed the referential integrity check."""

    def select_orphan_keys(table: Table) -> DataFrame:
        orphans = silver.orphans(table).read()
        return orphans.selectExpr(
            "batch",
            f"{table.key} AS row_key",
            f"{table.parent.key} AS parent_key",
            "reason",
        )

    return union_tables(tables, select_orphan_keys)


def summarize_gold(facts: DataFrame) -> DataFrame:
    """Return the order count, item count and revenue for each gold partition."""
    return facts.groupBy("state", "batch").agg(
        F.count("*").alias("n_orders"),
        F.sum("order_count").alias("n_items"),
        total("order_total").alias("revenue"),
    )

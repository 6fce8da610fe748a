"""Deduplicate by key, keeping one complete row per key.

The row from the latest file is kept. Ties are broken by ascending values, column by column, so the
result is deterministic across row orders and task retries. Rows with a null key are dropped.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.id_sets import packed_id
from smeltery.runtime import ROWS_PER_TASK
from smeltery.tables import EXTRA_COLUMN, Table

_COUNTERS_PER_BATCH = 1024


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark plans this pattern with a ``WindowGroupLimit`` before the shuffle. Each map task emits at
    most ``n`` rows per group, so even a heavily skewed group is never shuffled to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def newest_per_batch(rows: DataFrame, table: Table) -> DataFrame:
    """Return the latest row for each batch and key."""
    return _deduplicate_by_key(rows, table, [table.key, "batch"], [])


def batch_slices(
    rows: DataFrame, table: Table, size: int = ROWS_PER_TASK
) -> Column | None:
    """Return an expression that hash-partitions each batch by key into slices of about ``size`` rows.

    Counts the rows eagerly. Returns ``None`` if a single key may have more than ``size`` rows in a batch.
    """
    key_hash = F.xxhash64(packed_id(rows, table.key).word)
    bucket_counts = (
        rows.dropna(subset=[table.key, "batch"])
        .groupBy("batch", F.pmod(key_hash, _COUNTERS_PER_BATCH))
        .count()
    )
    batch_stats = bucket_counts.groupBy("batch").agg(
        F.sum("count").alias("n_rows"), F.max("count").alias("most")
    )
    large_batches = batch_stats.filter(F.col("n_rows") > size).collect()
    if any(batch.most > size for batch in large_batches):
        return None
    n_slices = (
        F.when(F.col("batch") == batch, math.ceil(n_rows / size))
        for batch, n_rows, _ in large_batches
    )
    return F.pmod(key_hash, F.coalesce(*n_slices, F.lit(1)))


def latest_per_slice(rows: DataFrame, table: Table, slices: Column) -> DataFrame:
    """Like :func:`newest_per_batch`, but partition by :func:`batch_slices` so writing by batch needs no reshuffle."""
    repartitioned = rows.withColumn("_slice", slices).repartition("batch", "_slice")
    return _deduplicate_by_key(
        repartitioned, table, [table.key, "batch", "_slice"], []
    ).drop("_slice")


def latest_per_key(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row per key, from the latest batch that contains it."""
    return _deduplicate_by_key(rows, table, [table.key], [F.desc("batch")])


def earliest_per_key(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row per key, from the earliest batch that contains it."""
    return _deduplicate_by_key(rows, table, [table.key], [F.asc("batch")])


def _deduplicate_by_key(
    rows: DataFrame, table: Table, group_cols: list[str], batch_order: list[Column]
) -> DataFrame:
    order_by = [
        *batch_order,
        F.desc("timestamp"),
        *map(F.asc_nulls_last, table.attributes),
    ]
    if table.carries_extras:
        order_by.append(_extra_cells_order())
    # The batch is never null, but filtering explicitly stops downstream joins from pushing that
    # predicate into only some branches of the plan, which would prevent shuffle reuse.
    non_null_rows = rows.filter(f"{table.key} IS NOT NULL AND batch IS NOT NULL")
    return top_per_group(non_null_rows, group_cols, order_by, 1).drop("place")


def _extra_cells_order() -> Column:
    """Build a sort key over undeclared columns in name order. A trailing sentinel sorts rows missing one last."""
    entries_sql = f"transform(array_sort(map_entries({EXTRA_COLUMN})), cell -> array('0', cell.key, cell.value))"
    return F.expr(f"array_append({entries_sql}, array('1'))")

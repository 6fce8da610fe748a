"""Helpers for unioning tables and aggregating counts across them."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.id_sets import count_packed, packed_id
from smeltery.tables import Table


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tables(
    tables: Iterable[Table], get_df: Callable[[Table], DataFrame]
) -> DataFrame:
    """Union ``get_df(table)`` across all tables, adding ``table_name`` as the first column."""
    return union_by_name(
        get_df(table).select(F.lit(table.name).alias("table_name"), "*")
        for table in tables
    )


def combine_counts(counts: Iterable[DataFrame], group_cols: Sequence[str]) -> DataFrame:
    """Merge DataFrames with different count columns into one row per group, filling missing counts with 0."""
    unioned = union_by_name(counts)
    count_cols = [name for name in unioned.columns if name not in group_cols]
    return unioned.groupBy(*group_cols).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols)
    )


def count_per_batch(df: DataFrame, out_col: str) -> DataFrame:
    """Return the row count of each batch in ``out_col``."""
    return df.groupBy("batch").agg(F.count("*").alias(out_col))


def count_distinct_ids(
    df: DataFrame, id_col: str, out_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the exact count of distinct non-null ids, overall or per group, in ``out_col``."""
    word_index, bit_mask = packed_id(df, id_col)
    bitmap = df.groupBy(*group_cols, word_index).agg(F.bit_or(bit_mask).alias("bits"))
    return bitmap.groupBy(*group_cols).agg(count_packed("bits").alias(out_col))

"""Explode rows in chunks of bounded size to distribute large fan-outs across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup
from smeltery.runtime import repartition_for_fanout

CHUNK_SIZE = 256


def chunk_members(
    df: DataFrame, group_col: str, member_col: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Collect each group's members into arrays of about ``chunk_size``, as ``group_col``, ``chunk``, ``members``."""
    oversized = (
        df.groupBy(group_col)
        .agg(F.ceil(F.count("*") / chunk_size).alias("n_chunks"))
        .filter("n_chunks > 1")
    )
    chunk = F.pmod(F.xxhash64(member_col), F.coalesce("n_chunks", F.lit(1))).alias(
        "chunk"
    )
    return (
        lookup(df, oversized, [group_col])
        .groupBy(group_col, chunk)
        .agg(F.collect_list(member_col).alias("members"))
    )


def explode_pairs(chunk_pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Explode two array columns into their Cartesian product, with one row per pair."""
    repartitioned = repartition_for_fanout(chunk_pairs, *chunk_pairs.columns)
    return repartitioned.withColumn(left_col, F.explode(left_col)).withColumn(
        right_col, F.explode(right_col)
    )


def explode_range(
    df: DataFrame,
    start_col: str,
    end_col: str,
    out_col: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Repeat each row for every integer from ``start_col`` to ``end_col`` inclusive, stored in ``out_col``."""
    chunks = df.withColumn(
        start_col, F.explode(F.sequence(start_col, end_col, F.lit(chunk_size)))
    )
    values = F.sequence(
        start_col, F.least(F.col(start_col) + (chunk_size - 1), F.col(end_col))
    )
    return (
        repartition_for_fanout(chunks, *df.columns)
        .withColumn(out_col, F.explode(values))
        .drop(start_col, end_col)
    )

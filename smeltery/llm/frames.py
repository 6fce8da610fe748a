"""Helpers for adding columns to DataFrames with arbitrary existing column names."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.runtime import shuffle_partitions, create_small_df

_CELLS_PER_PARTITION = 8
_RANDOM_BITS = 31


def private_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{purpose}_{uuid.uuid4().hex[:8]}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    name = private_name("record")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null key of id and text hash that distinguishes documents even with null or duplicate ids."""
    return F.struct(
        F.col(id_column).alias("id"),
        F.xxhash64(F.coalesce(text_column, F.lit(""))).alias("text_hash"),
    )


def filter_documents_by_key(
    docs: DataFrame, keys: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one row of ``docs`` for each :func:`document_key` in the single column of ``keys``.

    The keys grow with the corpus, so they are not broadcast. The texts are shuffled once.
    """
    key = private_name("key")
    # Matching the join key types exactly lets the join and the deduplication share one shuffle.
    keyed_df = docs.withColumn(
        key, document_key(id_column, text_column).cast(keys.schema[0].dataType)
    )
    return (
        keyed_df.join(keys.toDF(key).hint("shuffle_hash"), key, "left_semi")
        .dropDuplicates([key])
        .drop(key)
    )


class Numbering(NamedTuple):
    """The numbered rows and the row count of each group."""

    rows: DataFrame
    sizes: dict[int, int]


def number_within_groups(
    df: DataFrame,
    group_column: str,
    keys: Sequence[Column | str],
    output_column: str,
    seed: int = 0,
) -> Numbering:
    """Number each group's rows consecutively from 0, in a pseudorandom order given by a hash of ``keys``.

    Each group's hash range is split into a number of buckets proportional to its size, so a skewed group
    is spread over many partitions. Each partition gets a contiguous range of buckets with roughly the
    same total row count. No sampling is used, so task retries are deterministic.

    Args:
        df: The rows to number.
        group_column: A non-null integer column with bounded cardinality. One row per group, plus
            eight per shuffle partition, is collected and broadcast.
        keys: Columns that identify a row. Rows with equal keys are adjacent, ordered by a hash of their content.
        output_column: Name of the column to add.
        seed: Hash seed that determines the order.
    """
    spark = df.sparkSession
    n_buckets, bucket, offset, partition_id = map(
        private_name, ("n_cells", "cell", "first", "task")
    )
    key_hash = F.xxhash64(F.lit(seed), *keys)
    row_hash = F.xxhash64(F.struct(df["*"]).cast("string"))

    group_sizes = dict(df.groupBy(group_column).count().collect())
    n_partitions = shuffle_partitions(spark)
    n_rows = max(sum(group_sizes.values()), 1)
    buckets_per_row = _CELLS_PER_PARTITION * n_partitions / n_rows
    bucket_counts = [
        (group_id, int(size * buckets_per_row) + 1)
        for group_id, size in group_sizes.items()
    ]
    bucketed_df = df.join(
        F.broadcast(
            create_small_df(
                spark, {group_column: "int", n_buckets: "bigint"}, bucket_counts
            )
        ),
        group_column,
    ).withColumn(
        bucket,
        F.shiftright(
            F.shiftrightunsigned(key_hash, 64 - _RANDOM_BITS) * F.col(n_buckets),
            _RANDOM_BITS,
        ),
    )

    offset_rows = []
    group_offsets = Counter()
    global_offset = 0
    for group_id, bucket_id, size in sorted(
        bucketed_df.groupBy(group_column, bucket).count().collect()
    ):
        offset_rows.append(
            (
                group_id,
                bucket_id,
                group_offsets[group_id],
                (global_offset + size // 2) * n_partitions // n_rows,
            )
        )
        group_offsets[group_id] += size
        global_offset += size
    offsets_df = create_small_df(
        spark,
        {group_column: "int", bucket: "bigint", offset: "bigint", partition_id: "int"},
        offset_rows,
    )

    partitioned_df = bucketed_df.join(
        F.broadcast(offsets_df), [group_column, bucket]
    ).repartitionById(n_partitions, F.col(partition_id))
    row_number = F.row_number().over(
        Window.partitionBy(partition_id, group_column, bucket).orderBy(
            key_hash, row_hash
        )
    )
    return Numbering(
        partitioned_df.withColumn(output_column, F.col(offset) + row_number - 1).drop(
            n_buckets, bucket, offset, partition_id
        ),
        group_sizes,
    )


def number_by_share(
    df: DataFrame,
    group_column: str,
    start: Column,
    share: Column,
    keys: Sequence[Column | str],
    output_column: str,
    seed: int = 0,
) -> DataFrame:
    """Number rows like :func:`number_within_groups`, for any number of groups with estimated sizes.

    ``share`` is a group's fraction of all rows, and ``start`` is the cumulative share of the preceding groups.
    They only balance the partitions and do not affect the numbering. Offsets are collected and broadcast
    only for groups with multiple buckets, which is at most sixteen rows per shuffle partition.
    """
    spark = df.sparkSession
    bucket, offset, partition_id = map(private_name, ("cell", "first", "task"))
    n_partitions = shuffle_partitions(spark)
    key_hash = F.xxhash64(F.lit(seed), *keys)
    row_hash = F.xxhash64(F.struct(df["*"]).cast("string"))
    n_buckets = F.floor(share * _CELLS_PER_PARTITION * n_partitions) + 1
    hash_prefix = F.shiftrightunsigned(key_hash, 64 - _RANDOM_BITS)
    bucketed_df = df.withColumn(
        bucket, F.shiftright(hash_prefix * n_buckets, _RANDOM_BITS)
    )

    offset_rows, group_offsets = [], Counter()
    for group_id, bucket_id, size in sorted(
        bucketed_df.filter(n_buckets > 1)
        .groupBy(group_column, bucket)
        .count()
        .collect()
    ):
        offset_rows.append((group_id, bucket_id, group_offsets[group_id]))
        group_offsets[group_id] += size
    offsets_df = create_small_df(
        spark, dict.fromkeys((group_column, bucket, offset), "bigint"), offset_rows
    )

    midpoint = start + share * (F.col(bucket) + 0.5) / n_buckets
    bucketed_df = bucketed_df.join(
        F.broadcast(offsets_df), [group_column, bucket], "left"
    ).withColumn(partition_id, (midpoint * n_partitions).cast("int"))
    partitioned_df = bucketed_df.repartitionById(n_partitions, F.col(partition_id))
    row_number = F.row_number().over(
        Window.partitionBy(partition_id, group_column, bucket).orderBy(
            hash_prefix, key_hash, row_hash
        )
    )
    return partitioned_df.withColumn(
        output_column, F.coalesce(offset, F.lit(0)) + row_number - 1
    ).drop(bucket, offset, partition_id)

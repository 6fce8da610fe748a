"""Global ranks and running totals without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Context, Decimal
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.money import TOTAL_TYPE, total
from smeltery.runtime import materialize, create_small_df

_DECIMAL_CONTEXT = Context(prec=38)


class Ranking(NamedTuple):
    """The ranked rows, with their row count and total amount."""

    rows: DataFrame
    n_rows: int
    total: Decimal


def rank_all(
    df: DataFrame, order_by: Sequence[Column | str], amount: str | None = None
) -> Ranking:
    """Add a 1-based global rank in ``place`` and, if ``amount`` is given, its ``running_total``.

    Rows are range-partitioned, numbered within each partition, and offset by the sizes of the
    preceding partitions. The partitioned data is checkpointed because Spark samples the range
    boundaries: a retried stage could otherwise produce partitions that no longer match the counts.

    Args:
        df: The rows to rank.
        order_by: A total ordering. Ending it with a unique key also lets ties be split across partitions.
        amount: A monetary column to accumulate.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    amounts = F.col(amount) if amount else F.lit(0)
    # The collected stats and broadcast offsets have one row per shuffle partition, regardless of input size.
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.count("*"), total(amounts)).collect()
    )
    row_offsets = list(accumulate((row[1] for row in partition_stats), initial=0))
    amount_offsets = list(
        accumulate(
            (row[2] for row in partition_stats),
            _DECIMAL_CONTEXT.add,
            initial=Decimal("0.00"),
        )
    )
    offsets = create_small_df(
        df.sparkSession,
        {"_range": "int", "_rows_before": "bigint", "_amount_before": TOTAL_TYPE},
        [
            (row[0], row_offsets[index], amount_offsets[index])
            for index, row in enumerate(partition_stats)
        ],
    )

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranking_cols = [
        (F.col("_rows_before") + F.row_number().over(window)).alias("place")
    ]
    if amount:
        ranking_cols.append(
            (F.col("_amount_before") + F.sum(amount).over(window)).alias(
                "running_total"
            )
        )
    ranked = partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, *ranking_cols
    )
    return Ranking(ranked, row_offsets[-1], amount_offsets[-1])

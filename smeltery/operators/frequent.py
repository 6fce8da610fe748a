"""Approximate the most frequent values of id columns using a fixed-size summary per task.

Each task builds a Misra-Gries summary, and the summaries are then merged (Agarwal et al., "Mergeable
summaries", PODS 2012). Unlike an exact count, this does not shuffle every distinct id.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.dedupe import top_per_group
from smeltery.operators.joins import lookup

COUNTERS = 4096


def most_frequent(
    df: DataFrame, columns: Sequence[str], n: int, counters: int = COUNTERS
) -> DataFrame:
    """Estimate the ``n`` most frequent non-null values in each of the bigint ``columns``.

    ``n_estimated`` never overestimates, and underestimates by at most ``n_values / counters``.

    Returns:
        ``column_name``, ``place``, ``key_value``, ``n_values`` (exact) and ``n_estimated``.
    """
    summaries = _task_summaries(df, columns, max(counters, n))
    totals = summaries.groupBy("column_name").agg(F.sum("n_values").alias("n_values"))
    estimates = (
        summaries.select("column_name", F.inline(F.arrays_zip("key_value", "weight")))
        .groupBy("column_name", "key_value")
        .agg(F.greatest(F.sum("weight"), F.lit(1)).alias("n_estimated"))
    )
    top_n = top_per_group(
        estimates, ["column_name"], [F.desc("n_estimated"), "key_value"], n
    )
    return lookup(top_n, totals, ["column_name"]).select(
        "column_name", "place", "key_value", "n_values", "n_estimated"
    )


def _task_summaries(df: DataFrame, columns: Sequence[str], counters: int) -> DataFrame:
    """Return one summary row per task and column, with at most ``counters`` values and their weights."""

    def update_summary(summary: pa.Table, values: pa.Array) -> pa.Table:
        value_counts = pc.value_counts(values)
        combined = pa.concat_tables(
            [summary, pa.table(value_counts.flatten(), names=summary.column_names)]
        )
        merged = combined.group_by("key", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        keys = merged["key"]
        weights = merged["weight_sum"]
        if len(merged) > counters:
            order = pc.array_sort_indices(weights, order="descending")
            cutoff_weight = weights[order[counters].as_py()]
            keys = keys.take(order[:counters])
            weights = pc.subtract(weights.take(order[:counters]), cutoff_weight)
        return pa.table({"key": keys, "weight": weights})

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        empty_array = pa.array([], pa.int64())
        summaries = dict.fromkeys(
            columns, pa.table({"key": empty_array, "weight": empty_array})
        )
        n_values = dict.fromkeys(columns, 0)
        for batch in batches:
            for name in columns:
                values = batch[name].drop_null()
                summaries[name] = update_summary(summaries[name], values)
                n_values[name] += len(values)
        for name, summary in summaries.items():
            if n_values[name]:
                array_cols = {
                    "key_value": [summary["key"].to_pylist()],
                    "weight": [summary["weight"].to_pylist()],
                }
                yield pa.record_batch(
                    {"column_name": [name], "n_values": [n_values[name]], **array_cols}
                )

    schema = "column_name string, n_values bigint, key_value array<bigint>, weight array<bigint>"
    return df.select(*columns).mapInArrow(summarize_partition, schema)

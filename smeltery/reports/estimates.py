"""Approximate aggregates from small, mergeable sketches, where exact results would rescan or sort all facts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup
from smeltery.runtime import materialize

BUYER_SKETCH_TYPES = {
    "state": "string",
    "n_orders": "bigint",
    "buyers": "binary",
    "batch": "string",
}

# 2^14 HyperLogLog registers: at most 16 kB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (25, 50, 75, 90, 99)


def build_buyer_sketches(facts: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customer IDs per state and batch."""
    return facts.groupBy("state", "batch").agg(
        F.count("*").alias("n_orders"),
        F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("buyers"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge any subset of :func:`build_buyer_sketches` rows into estimates per state and overall (null state)."""
    return sketches.rollup("state").agg(
        F.sum("n_orders").alias("n_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"),
    )


def order_total_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate order total percentiles per state. Each is an actual order total from that state.

    Spark's quantile summary stores doubles, which lose cent precision for very large amounts. A second
    pass over the two selected columns therefore maps each estimate back to its original decimal value.
    """
    totals = materialize(
        facts.filter("order_total IS NOT NULL").select("state", "order_total")
    )
    total_as_double = F.col("order_total").cast("double")
    quantiles = F.percentile_approx(
        total_as_double, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    estimates = totals.groupBy("state").agg(
        F.count("*").alias("n_orders"), quantiles.alias("value")
    )
    per_percentile = estimates.withColumn("pct", F.lit(list(percentiles))).select(
        "state", "n_orders", F.inline(F.arrays_zip("pct", "value"))
    )
    return (
        lookup(
            totals.withColumn("value", total_as_double),
            per_percentile,
            ["state", "value"],
            "inner",
        )
        .groupBy("state", "pct", "n_orders")
        .agg(F.min("order_total").alias("order_total"))
    )

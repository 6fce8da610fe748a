"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.frequent import most_frequent
from smeltery.queries.inputs import open_inputs
from smeltery.reports.estimates import (
    BUYER_SKETCH_TYPES,
    build_buyer_sketches,
    estimate_distinct_buyers,
    order_total_quantiles,
)
from smeltery.runtime import create_scratch_dir
from smeltery.sinks.id_filter import IdBloomFilter
from smeltery.sinks.partitioned import PartitionedTable, rebalance_for_write
from smeltery.tables import ITEMS, ORDERS

HOT_KEYS_PER_COLUMN = 10


def approx_distinct_buyers(spark: SparkSession, data: str) -> DataFrame:
    """Estimate distinct buyers per state and overall, from sketches stored per state and batch."""
    sketch_table = PartitionedTable(
        spark, create_scratch_dir(spark), BUYER_SKETCH_TYPES
    )
    sketch_table.write(
        rebalance_for_write(
            build_buyer_sketches(open_inputs(spark, data).facts()), "batch"
        )
    )
    return estimate_distinct_buyers(sketch_table.read())


def approx_order_total_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of order value per state."""
    return order_total_quantiles(open_inputs(spark, data).facts())


def approx_hot_keys(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the most frequent product, order and customer IDs in the raw data."""
    inputs = open_inputs(spark, data)
    item_hot_keys_df = most_frequent(
        inputs.bronze(ITEMS), ["product_id", "order_id"], HOT_KEYS_PER_COLUMN
    )
    order_hot_keys_df = most_frequent(
        inputs.bronze(ORDERS), ["customer_id"], HOT_KEYS_PER_COLUMN
    )
    return item_hot_keys_df.unionByName(order_hot_keys_df)


def approx_orphan_screen(spark: SparkSession, data: str) -> DataFrame:
    """Check the order IDs referenced by items against a stored Bloom filter of all known order IDs."""
    inputs = open_inputs(spark, data)
    bloom_filter = IdBloomFilter(spark, create_scratch_dir(spark))
    bloom_filter.add(inputs.bronze(ORDERS), "order_id")
    referenced_orders_df = (
        inputs.bronze(ITEMS)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.count("*").alias("n_rows"), F.min("batch").alias("first_batch"))
    )
    return bloom_filter.screen(referenced_orders_df, "order_id", "maybe_known")

"""Audits of rows dropped between silver and the sales fact table, and of sales that were later cancelled.

Items are pre-aggregated per order, so the order-level checks process far fewer rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.money import line_total, total
from smeltery.functions.text import is_missing
from smeltery.operators.cleaning import silver_rows, valid_rows
from smeltery.operators.counting import (
    combine_counts,
    count_distinct_ids,
    union_by_name,
)
from smeltery.operators.dedupe import latest_per_key, newest_per_batch
from smeltery.operators.joins import flag_matched, keep_matched, lookup
from smeltery.operators.sales import is_active, is_cancelled
from smeltery.tables import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, Frames

_ORDER_KEY = ["order_id", "batch"]
_STAGES = (
    "orders",
    "items",
    "products",
    "customers",
    "active_orders",
    "lines",
    "lines_no_state",
    "facts",
)


class SilverInputs(NamedTuple):
    """Silver inputs to the funnel audits, either read from storage or derived from bronze.

    Attributes:
        batches: Every source ``batch``. May contain duplicates.
        tables: DataFrames containing all product and customer keys. May contain duplicates.
        customers: Silver customers.
        orders: One row per order and batch, with a flag for whether it was ``accepted`` into silver.
        items: Silver items, possibly including orphans that fail the referential integrity check.
        parents: The orders to validate ``items`` against, or None if they are already validated.
    """

    batches: DataFrame
    tables: Frames
    customers: DataFrame
    orders: DataFrame
    items: DataFrame
    parents: DataFrame | None

    @classmethod
    def derived(cls, bronze: Frames) -> SilverInputs:
        """Derive the inputs from bronze using the default cleaning rules."""
        orders = flag_matched(
            newest_per_batch(bronze[ORDERS], ORDERS),
            bronze[CUSTOMERS],
            ["customer_id"],
            "accepted",
        )
        items = valid_rows(newest_per_batch(bronze[ITEMS], ITEMS), ITEMS)
        batches = union_by_name(df.select("batch").distinct() for df in bronze.values())
        return cls(
            batches,
            bronze,
            silver_rows(bronze, CUSTOMERS),
            orders,
            items,
            bronze[ORDERS],
        )

    @classmethod
    def stored(
        cls, batches: DataFrame, silver: Frames, orphaned_orders: DataFrame
    ) -> SilverInputs:
        """Build the inputs from stored silver tables, regardless of the rules that produced them."""
        rejected_orders = orphaned_orders.drop("reason").withColumn(
            "accepted", F.lit(False)
        )
        orders = (
            silver[ORDERS]
            .withColumn("accepted", F.lit(True))
            .unionByName(rejected_orders)
        )
        return cls(batches, silver, silver[CUSTOMERS], orders, silver[ITEMS], None)


def stage_counts(inputs: SilverInputs) -> DataFrame:
    """Count silver rows, active orders, sold line items and facts for every source batch."""
    states = inputs.customers.select("customer_id", "batch", "state")
    sales_counts = (
        lookup(_orders_with_items(inputs), states, ["customer_id", "batch"])
        .groupBy("batch")
        .agg(
            *_sales_counts(),
            F.sum(F.when(is_missing(F.col("state")), F.col("n_lines"))).alias(
                "n_lines_no_state"
            ),
        )
    )
    product_counts = count_distinct_ids(
        inputs.tables[PRODUCTS], "product_id", "n_products", ["batch"]
    )
    customer_counts = count_distinct_ids(
        inputs.tables[CUSTOMERS], "customer_id", "n_customers", ["batch"]
    )
    counts = combine_counts(
        [sales_counts, product_counts, customer_counts, inputs.batches], ["batch"]
    )
    return counts.select("batch", *(f"n_{stage}" for stage in _STAGES))


def batches_without_facts(inputs: SilverInputs) -> DataFrame:
    """Return source batches that produce no facts, with the first applicable reason."""
    sales_counts = _orders_with_items(inputs).groupBy("batch").agg(*_sales_counts())
    product_counts = (
        inputs.tables[PRODUCTS]
        .groupBy("batch")
        .agg(F.count("product_id").alias("n_products"))
    )
    required_stages = ("orders", "items", "products", "facts")
    reason = F.coalesce(
        *(F.when(F.col(f"n_{stage}") == 0, f"no_{stage}") for stage in required_stages)
    )
    counts = combine_counts([sales_counts, product_counts, inputs.batches], ["batch"])
    return counts.select("batch", reason.alias("reason")).filter("reason IS NOT NULL")


def item_outcomes(inputs: SilverInputs) -> DataFrame:
    """Return silver item counts and amounts per batch and outcome: ``in_gold`` or the reason for exclusion."""
    item_totals = _aggregate_silver_items(
        inputs, [*_ORDER_KEY, "has_product"], F.sum(line_total()).alias("amount")
    )
    outcome = (
        F.when(F.col("accepted").isNull(), "order_in_other_batch")
        .when(~F.col("accepted"), "order_rejected")
        .when(F.col("order_status").isNull(), "null_status")
        .when(is_cancelled(), "cancelled")
        .when(~F.col("has_product"), "no_product")
        .otherwise("in_gold")
    )
    return (
        lookup(
            item_totals,
            inputs.orders.select(*_ORDER_KEY, "order_status", "accepted"),
            _ORDER_KEY,
        )
        .groupBy("batch", outcome.alias("outcome"))
        .agg(F.sum("n_items").alias("n_items"), total("amount").alias("amount"))
    )


def cancelled_after_sale(facts: DataFrame, orders: DataFrame) -> DataFrame:
    """Report the count and revenue of facts whose latest order record is cancelled, per batch.

    Facts are built from a single batch, so gold still includes sales that a later batch cancels.
    """
    latest_status = latest_per_key(orders, ORDERS).select(
        "order_id", is_cancelled().alias("cancelled")
    )
    return (
        facts.join(latest_status.filter("cancelled"), "order_id", "left")
        .groupBy("batch")
        .agg(
            F.count("*").alias("n_facts"),
            F.count("cancelled").alias("n_cancelled"),
            total("order_total").alias("revenue"),
            total(F.when(F.col("cancelled"), F.col("order_total"))).alias(
                "cancelled_revenue"
            ),
        )
        .withColumn("net_revenue", F.col("revenue") - F.col("cancelled_revenue"))
    )


def _aggregate_silver_items(
    inputs: SilverInputs, group_keys: list[str], measure: Column
) -> DataFrame:
    """Aggregate ``n_items`` and ``measure`` by ``group_keys``, which must include the order key."""
    flagged_items = flag_matched(
        inputs.items, inputs.tables[PRODUCTS], ["product_id", "batch"], "has_product"
    )
    aggregated = flagged_items.groupBy(*group_keys).agg(
        F.count("*").alias("n_items"), measure
    )
    return (
        aggregated
        if inputs.parents is None
        else keep_matched(aggregated, inputs.parents, ["order_id"])
    )


def _orders_with_items(inputs: SilverInputs) -> DataFrame:
    """Return one row per batch and order id in silver orders or items. ``n_lines`` is set only for active orders."""
    item_counts = _aggregate_silver_items(
        inputs, _ORDER_KEY, F.count_if("has_product").alias("n_with_product")
    )
    joined = inputs.orders.filter("accepted").join(item_counts, _ORDER_KEY, "full")
    return joined.withColumn("n_lines", F.when(is_active(), F.col("n_with_product")))


def _sales_counts() -> list[Column]:
    """Return aggregates for :func:`_orders_with_items`, where a non-null ``customer_id`` identifies a silver order."""
    return [
        F.count("customer_id").alias("n_orders"),
        F.sum("n_items").alias("n_items"),
        F.count_if(is_active()).alias("n_active_orders"),
        F.sum("n_lines").alias("n_lines"),
        F.count_if(F.col("n_lines") > 0).alias("n_facts"),
    ]

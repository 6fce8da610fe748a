"""Queries that track changes to customers, orders and products across batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.merges import (
    ActiveOrders,
    AddressHistory,
    CurrentCustomers,
    MergedTable,
)
from smeltery.queries.inputs import open_inputs
from smeltery.reports.products import change_feed
from smeltery.runtime import create_scratch_dir
from smeltery.tables import PRODUCTS


def customers_upsert(spark: SparkSession, data: str) -> DataFrame:
    """Upsert customers into a stored table and return the current row for each."""
    return _build_merged_table(CurrentCustomers, spark, data)


def active_orders_merge(spark: SparkSession, data: str) -> DataFrame:
    """Return the orders that count as sales after merging all inserts, updates and cancellations."""
    return _build_merged_table(ActiveOrders, spark, data)


def customer_address_history(spark: SparkSession, data: str) -> DataFrame:
    """Store and return each customer's address history with validity periods (SCD Type 2)."""
    return _build_merged_table(AddressHistory, spark, data)


def product_changes(spark: SparkSession, data: str) -> DataFrame:
    """Return a change feed of new products and updates to names, categories and prices."""
    return change_feed(open_inputs(spark, data).bronze(PRODUCTS))


def _build_merged_table(
    kind: type[MergedTable], spark: SparkSession, data: str
) -> DataFrame:
    """Load the first half of the batches into a new table, then merge in the second half."""
    source = open_inputs(spark, data).source
    target = kind(spark, create_scratch_dir(spark))
    target.catch_up(source, step_size=math.ceil(len(target.pending(source)) / 2))
    return target.read()

"""Queries that run the layer jobs on the typed raw tables and expose the rows they process."""

import math

from pyspark.sql import DataFrame, SparkSession

from smeltery.audits.layers import (
    summarize_bronze,
    early_arrivals,
    reconcile_row_counts,
    stored_orphans,
)
from smeltery.operators.cleaning import standardize
from smeltery.operators.dedupe import newest_per_batch
from smeltery.operators.enrichment import enrich, with_list_price
from smeltery.operators.sales import build_facts_across_batches
from smeltery.queries.inputs import FolderInputs, open_inputs
from smeltery.runtime import map_concurrently
from smeltery.tables import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, Table


def raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four tables into bronze and count rows and keys per source file timestamp."""
    lake = FolderInputs(spark, data_dir).new_lake(with_bronze=True)
    lake.load_bronze()
    return summarize_bronze(lake.bronze)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver for all four tables and reconcile the row counts."""
    lake = FolderInputs(spark, data_dir).new_lake()
    lake.refine_silver()
    return reconcile_row_counts(lake.raw, lake.silver)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, build the sales facts from it, and read them back from gold."""
    lake = FolderInputs(spark, data_dir).new_lake()
    lake.refine_silver()
    lake.build_gold()
    return lake.gold.read()


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return silver customers: one row per customer and batch."""
    return _refined(spark, data_dir, CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return silver products: one row per product and batch."""
    return _refined(spark, data_dir, PRODUCTS)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return silver orders: one row per order and batch, for known customers only."""
    return _refined(spark, data_dir, ORDERS)


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return silver items: one row per item and batch, excluding orphans and negative quantities."""
    return _refined(spark, data_dir, ITEMS)


def quarantine_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table: items with a negative quantity, partitioned by source batch."""
    lake = FolderInputs(spark, data_dir).new_lake()
    lake.silver_job(ITEMS).write_quarantine()
    return lake.silver.quarantine(ITEMS).read()


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the orders and items that failed the referential integrity check, with the reason."""
    lake = FolderInputs(spark, data_dir).new_lake()
    map_concurrently(
        spark, lambda table: lake.silver_job(table).write_orphans(), (ORDERS, ITEMS)
    )
    return stored_orphans(lake.silver, (ORDERS, ITEMS))


def daily_runs_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver as if it had run daily, and count rows that arrived before their parent."""
    lake = FolderInputs(spark, data_dir).new_lake(silver={"replay_daily": True})
    lake.refine_silver([ORDERS, ITEMS])
    return early_arrivals(lake.raw, lake.silver)


def standardize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw customer row with strings trimmed and the state uppercased."""
    return standardize(FolderInputs(spark, data_dir).delivered(CUSTOMERS), CUSTOMERS)


def enrich_silver(spark: SparkSession, data: str) -> DataFrame:
    """Enrich silver items with their value, list price and category, and their order's date and customer."""
    inputs = open_inputs(spark, data)
    return enrich(inputs.all_silver(), inputs.all_bronze())[ITEMS]


def items_priced_as_of(spark: SparkSession, data: str) -> DataFrame:
    """Return each item with the list price as of its batch and its markdown from that price."""
    inputs = open_inputs(spark, data)
    items_df = inputs.bronze(ITEMS)
    priced_df = with_list_price(
        newest_per_batch(items_df, ITEMS), inputs.silver(PRODUCTS), uses=items_df
    )
    return priced_df.select(
        "batch",
        "order_item_id",
        "product_id",
        "unit_price",
        "price_batch",
        "list_price",
        "markdown",
    )


def sales_detail(spark: SparkSession, data: str) -> DataFrame:
    """Return every sales line joined to its order, product and customer."""
    return open_inputs(spark, data).lines()


def fact_sales(spark: SparkSession, data: str) -> DataFrame:
    """Return the sales facts. For a directory of tables, they are built in one plan without persisting any layer."""
    return open_inputs(spark, data).facts()


def fact_sales_across_batches(spark: SparkSession, data: str) -> DataFrame:
    """Return one fact row per order, accounting for late-arriving items and subsequent cancellations."""
    inputs = open_inputs(spark, data)
    return build_facts_across_batches(inputs.all_bronze(), inputs.rules.default_state)


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales lines into a star schema, half of the batches at a time, and join them to their dimensions."""
    lake = FolderInputs(spark, data_dir).new_lake(gold={"star_schema": True})
    lake.refine_silver()
    lake.star.catch_up(
        lake.silver, step_size=math.ceil(len(lake.star.pending(lake.silver)) / 2)
    )
    return lake.star.read()


def _refined(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    lake = FolderInputs(spark, data_dir).new_lake()
    lake.refine_silver([table])
    return lake.silver.read(table)

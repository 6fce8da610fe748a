"""Sales lines and order-level sales facts.

Orders, items, products and customers are joined within each batch. The batch is part of every join
key, so a single Spark job can process any number of batches.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import date_key, key_date, leading_date
from smeltery.functions.money import TOTAL_TYPE, line_total
from smeltery.functions.text import or_default
from smeltery.operators.cleaning import valid_rows
from smeltery.operators.dedupe import latest_per_key, newest_per_batch, latest_per_slice
from smeltery.operators.joins import join_in_slices, keep_matched, lookup
from smeltery.settings import DEFAULT_STATE
from smeltery.tables import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, Frames, Table

CANCELLED = "CANCELLED"

# Fact table schema. order_count is the number of items in an order; state and batch are the partition columns.
FACT_TYPES = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "customer_name": "string",
    "customer_city": "string",
    "customer_state": "string",
    "order_date": "string",
    "order_status": "string",
    "order_total": TOTAL_TYPE,
    "order_count": "bigint",
    "state": "string",
    "batch": "string",
}

LINE_COLUMNS = (
    "batch",
    "order_item_id",
    "order_id",
    "customer_id",
    "customer_name",
    "customer_city",
    "customer_state",
    "order_date",
    "order_status",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "total_sales",
)

ALL_DETAILS = (CUSTOMERS, PRODUCTS)

# Join scopes: the columns included in the join key alongside the id.
_SAME_BATCH = ("batch",)
_ANY_BATCH = ()


def is_cancelled() -> Column:
    """Return whether the order status is exactly ``CANCELLED``, or null if the status is null."""
    return F.col("order_status") == CANCELLED


def is_active() -> Column:
    """Return whether an order counts as a sale. As a filter, this also drops orders with a null status."""
    return ~is_cancelled()


def build_sales_lines(
    silver: Frames,
    details: Collection[Table] = ALL_DETAILS,
    also: Sequence[str] = (),
    slices: Column | None = None,
) -> DataFrame:
    """Return one row per item that has an active order and a product in the same batch.

    ``details`` lists the tables whose descriptive columns to include. Each requires a wide join.
    ``also`` lists extra order or product columns to add to each line.
    If ``slices`` partitions the batches by order, the orders are joined last and the result keeps that partitioning.
    """
    order_cols, product_cols = (
        [name for name in also if name in silver[table].columns]
        for table in (ORDERS, PRODUCTS)
    )
    orders = _active_orders(silver[ORDERS], *order_cols)
    if CUSTOMERS in details:
        orders = _with_customer(orders, silver[CUSTOMERS], _SAME_BATCH, "left")
    if PRODUCTS in details:
        product_cols += ["product_name", "category"]

    def join_products(items: DataFrame) -> DataFrame:
        join_keys = ["product_id", "batch"]
        if product_cols:
            return lookup(
                items,
                silver[PRODUCTS].select(*join_keys, *product_cols),
                join_keys,
                "inner",
            )
        return keep_matched(items, silver[PRODUCTS], join_keys)

    if slices is None:
        lines = join_products(
            lookup(silver[ITEMS], orders, ["order_id", "batch"], "inner")
        )
    else:
        lines = join_in_slices(join_products(silver[ITEMS]), orders, "order_id", slices)
    lines = lines.withColumn("total_sales", line_total())
    return lines.select(
        *(name for name in LINE_COLUMNS if name in lines.columns), *also
    )


def order_totals(
    silver: Frames, scope: Sequence[str] = _SAME_BATCH, uses: DataFrame | None = None
) -> DataFrame:
    """Return the sales facts without the customer's name, city and state.

    Items are aggregated before the join to orders, so no string columns are copied onto items and even a
    very large order is shuffled as one row per task. ``uses`` holds stored items, cleaned or not, used to
    find the missing products up front, so matching items to products does not shuffle the items.
    """
    product_keys = ["product_id", *scope]
    order_keys = ["order_id", *scope]
    totals = (
        keep_matched(silver[ITEMS], silver[PRODUCTS], product_keys, uses)
        .groupBy(*order_keys)
        .agg(
            F.sum(line_total()).alias("order_total"), F.count("*").alias("order_count")
        )
    )
    return _active_orders(silver[ORDERS]).join(totals, order_keys)


def build_sales_facts(
    silver: Frames, default_state: str = DEFAULT_STATE, uses: DataFrame | None = None
) -> DataFrame:
    """Return one row per batch and order with sales, equivalent to :func:`build_sales_lines` aggregated by order."""
    totals = order_totals(silver, uses=uses)
    return _with_state_partition(
        _with_customer(totals, silver[CUSTOMERS], _SAME_BATCH, "left"), default_state
    )


def build_facts_across_batches(
    bronze: Frames, default_state: str = DEFAULT_STATE
) -> DataFrame:
    """Build one fact per order from the latest record for each key across all batches.

    Unlike :func:`build_sales_facts`, this applies late-arriving items and cancellations to their order.
    """
    latest = {
        table: valid_rows(latest_per_key(bronze[table], table), table)
        for table in (CUSTOMERS, ORDERS, ITEMS)
    }
    totals = order_totals({**latest, PRODUCTS: bronze[PRODUCTS]}, _ANY_BATCH)
    return _with_state_partition(
        _with_customer(totals, latest[CUSTOMERS], _ANY_BATCH, "inner"), default_state
    )


def find_restatements(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return the facts that were added, removed or changed in any column, with their old and new state and total."""
    join_keys = ["batch", "order_id"]
    values = F.struct(*(name for name in old_facts.columns if name not in join_keys))
    old = old_facts.select(*join_keys, values.alias("old"))
    new = new_facts.select(*join_keys, values.alias("new"))
    return (
        old.join(new, join_keys, "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "batch",
            "order_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            "old.state AS old_state",
            "new.state AS new_state",
            "old.order_total AS old_total",
            "new.order_total AS new_total",
        )
    )


def with_sales_date(sales: DataFrame) -> DataFrame:
    """Add a ``sales_date`` date column to facts or lines, dropping rows without a valid order date."""
    return sales.filter("order_date IS NOT NULL").withColumn(
        "sales_date", key_date(F.col("order_date"))
    )


def clean_for_sales(
    rows: DataFrame,
    table: Table,
    details: Collection[Table] = (),
    slices: Column | None = None,
) -> DataFrame:
    """Apply only the cleaning that affects sales to a bronze table, excluding the orders' foreign key check.

    The items' foreign key check is skipped because the join to orders enforces it. Products are
    only checked for existence, so they are cleaned only if listed in ``details``. If ``slices``
    is given, the rows are shuffled by batch slice instead of by key.
    """
    if table == PRODUCTS and table not in details:
        return rows
    deduplicated = (
        newest_per_batch(rows, table)
        if slices is None
        else latest_per_slice(rows, table, slices)
    )
    return valid_rows(deduplicated, table)


def build_lines_from_bronze(
    bronze: Frames, details: Collection[Table] = ALL_DETAILS
) -> DataFrame:
    """Clean bronze and apply :func:`build_sales_lines` in one query plan, without writing silver."""
    return build_sales_lines(_clean_bronze_tables(bronze, details), details)


def build_totals_from_bronze(bronze: Frames) -> DataFrame:
    """Clean bronze and apply :func:`order_totals` in one query plan, without writing silver."""
    return order_totals(_clean_bronze_tables(bronze))


def build_facts_from_bronze(bronze: Frames) -> DataFrame:
    """Clean bronze and apply :func:`build_sales_facts` in one query plan, without writing silver."""
    return build_sales_facts(_clean_bronze_tables(bronze))


def _clean_bronze_tables(bronze: Frames, details: Collection[Table] = ()) -> Frames:
    cleaned = {
        table: clean_for_sales(df, table, details) for table, df in bronze.items()
    }
    return {
        **cleaned,
        ORDERS: keep_matched(cleaned[ORDERS], bronze[CUSTOMERS], ["customer_id"]),
    }


def _with_state_partition(facts: DataFrame, default_state: str) -> DataFrame:
    return facts.withColumn(
        "state", or_default(F.col("customer_state"), default_state)
    ).select(*FACT_TYPES)


def _active_orders(orders: DataFrame, *also: str) -> DataFrame:
    order_date = date_key(leading_date(F.col("order_date"))).alias("order_date")
    return orders.filter(is_active()).select(
        "order_id", "batch", "customer_id", order_date, "order_status", *also
    )


def _with_customer(
    orders: DataFrame, customers: DataFrame, scope: Sequence[str], how: str
) -> DataFrame:
    join_keys = ["customer_id", *scope]
    details = customers.selectExpr(
        *join_keys,
        "full_name AS customer_name",
        "city AS customer_city",
        "state AS customer_state"
    )
    return lookup(orders, details, join_keys, how)

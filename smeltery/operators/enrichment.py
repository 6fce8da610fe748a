"""Enrich the silver tables with derived and lookup columns. No rows are added or dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import leading_date, week_start
from smeltery.functions.money import line_total
from smeltery.functions.text import ascii_upper, match_form, trim_to_null
from smeltery.operators.joins import lookup_as_of
from smeltery.operators.sales import is_active
from smeltery.tables import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, Frames


def enrich(silver: Frames, bronze: Frames | None = None) -> Frames:
    """Add the attributes that analysts commonly need to all four silver tables.

    Lookups are point-in-time: values come from the row's own batch, or else from the most
    recent earlier one. They are null if no version existed yet.

    Args:
        silver: The cleaned tables.
        bronze: The tables before cleaning, which may be a cheaper source of the lookup keys.
    """
    uses = bronze or silver
    customers = _enrich_customers(silver[CUSTOMERS])
    products = silver[PRODUCTS].withColumn(
        "category_code", ascii_upper(trim_to_null(F.col("category")))
    )
    orders = _enrich_orders(silver[ORDERS], customers, uses[ORDERS])
    items = _enrich_items(silver[ITEMS], orders, products, uses[ITEMS])
    return {CUSTOMERS: customers, ORDERS: orders, ITEMS: items, PRODUCTS: products}


def with_list_price(
    items: DataFrame,
    products: DataFrame,
    *extra_cols: str,
    uses: DataFrame | None = None
) -> DataFrame:
    """Add the point-in-time ``list_price``, its source ``price_batch`` and the ``markdown`` from that price.

    Args:
        items: Order items; all are kept.
        products: One row per product and batch.
        *extra_cols: Additional product columns to take from the same row as the price.
        uses: The items before cleaning, as a cheaper source of the lookup keys.
    """
    columns = {
        "batch": "price_batch",
        "price": "list_price",
        **{name: name for name in extra_cols},
    }
    priced_items = lookup_as_of(items, products, "product_id", columns, uses)
    return priced_items.withColumn(
        "markdown", F.col("list_price") - F.col("unit_price")
    )


def _enrich_customers(customers: DataFrame) -> DataFrame:
    domain = F.regexp_extract(match_form(F.col("email")), r"^[^@]+@([^@]+)\z", 1)
    return customers.withColumns(
        {
            "state_code": ascii_upper(trim_to_null(F.col("state"))),
            "email_domain": F.nullif(domain, F.lit("")),
        }
    )


def _enrich_orders(
    orders: DataFrame, customers: DataFrame, uses: DataFrame
) -> DataFrame:
    enriched = orders.withColumn(
        "order_day", leading_date(F.col("order_date"))
    ).withColumns(
        {
            "order_week": week_start(F.col("order_day")),
            "delivery_lag_days": F.datediff(leading_date(F.col("batch")), "order_day"),
            "is_sale": F.coalesce(is_active(), F.lit(False)),
        }
    )
    customer_cols = {"city": "customer_city", "state_code": "customer_state"}
    return lookup_as_of(enriched, customers, "customer_id", customer_cols, uses)


def _enrich_items(
    items: DataFrame, orders: DataFrame, products: DataFrame, uses: DataFrame
) -> DataFrame:
    """Add order and product attributes. Products are joined last to avoid shuffling their strings with every item."""
    order_cols = ("customer_id", "customer_state", "order_day", "order_week", "is_sale")
    product_cols = ("product_name", "category_code")
    joined = lookup_as_of(
        items, orders, "order_id", {name: name for name in order_cols}, uses
    )
    enriched = with_list_price(joined, products, *product_cols, uses=uses).withColumn(
        "line_total", line_total()
    )
    return enriched.select(
        *items.columns,
        "line_total",
        "price_batch",
        "list_price",
        *product_cols,
        "markdown",
        *order_cols
    )

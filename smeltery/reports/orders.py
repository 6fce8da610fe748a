"""Order lifecycle reports: arrival lag, status transitions, cancellations and total reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import leading_date, week_start
from smeltery.functions.money import line_total, total
from smeltery.functions.text import or_default
from smeltery.operators.dedupe import earliest_per_key, latest_per_key, newest_per_batch
from smeltery.operators.history import changes
from smeltery.operators.joins import lookup
from smeltery.operators.sales import is_cancelled
from smeltery.settings import DEFAULT_STATE
from smeltery.tables import CUSTOMERS, ITEMS, ORDERS


def arrival_lags(orders: DataFrame) -> DataFrame:
    """Aggregate orders by the batch they first appear in and the lag in days since their order date."""
    lag_days = F.datediff(
        leading_date(F.col("batch")), leading_date(F.col("order_date"))
    )
    return (
        earliest_per_key(orders, ORDERS)
        .groupBy("batch", lag_days.alias("lag_days"))
        .agg(F.count("*").alias("n_orders"), total("total_amount").alias("amount"))
    )


def status_transitions(orders: DataFrame) -> DataFrame:
    """Aggregate order status transitions per batch. New orders have a null ``from_status``."""
    orders_with_status = newest_per_batch(orders, ORDERS).filter(
        "order_status IS NOT NULL"
    )
    return (
        changes(orders_with_status, "order_id", ["order_status"])
        .groupBy(
            "batch",
            F.col("previous.order_status").alias("from_status"),
            F.col("order_status").alias("to_status"),
        )
        .agg(F.count("*").alias("n_orders"), total("total_amount").alias("amount"))
    )


def weekly_cancellations(
    orders: DataFrame, customers: DataFrame, default_state: str = DEFAULT_STATE
) -> DataFrame:
    """Return the cancellation count, amount and rate per state and order week, using each order's latest status."""
    customer_states = latest_per_key(customers, CUSTOMERS).select(
        "customer_id", "state"
    )
    return (
        lookup(latest_per_key(orders, ORDERS), customer_states, ["customer_id"])
        .groupBy(
            or_default(F.col("state"), default_state).alias("state"),
            week_start(leading_date(F.col("order_date"))).alias("week_start"),
        )
        .agg(
            F.count("*").alias("n_orders"),
            F.count_if(is_cancelled()).alias("n_cancelled"),
            total(F.when(is_cancelled(), F.col("total_amount"))).alias(
                "cancelled_amount"
            ),
        )
        .withColumn("rate", F.col("n_cancelled") / F.col("n_orders"))
    )


def find_total_discrepancies(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find the orders whose stated total differs from the sum of their items or cannot be verified."""
    item_totals = (
        latest_per_key(items, ITEMS)
        .groupBy("order_id")
        .agg(
            F.sum(line_total()).alias("items_total"),
            F.count("*").alias("n_items"),
            F.count(line_total()).alias("n_priced"),
        )
    )
    difference = F.col("total_amount") - F.col("items_total")
    finding = (
        F.when(F.col("n_items").isNull(), "no_items")
        .when(
            F.col("total_amount").isNull() | (F.col("n_priced") < F.col("n_items")),
            "incomplete",
        )
        .when(difference != 0, "mismatch")
    )
    return (
        latest_per_key(orders, ORDERS)
        .join(item_totals, "order_id", "left")
        .withColumns(
            {
                "finding": finding,
                "difference": difference,
                "n_items": F.coalesce("n_items", F.lit(0)),
            }
        )
        .filter("finding IS NOT NULL")
        .select(
            "order_id",
            "finding",
            "total_amount",
            "items_total",
            "difference",
            "n_items",
        )
    )

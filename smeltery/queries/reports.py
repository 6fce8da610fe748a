"""Reports on sales, customers, orders and products."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.queries.inputs import open_inputs
from smeltery.reports import accounts, customers, orders, products, sales
from smeltery.tables import CUSTOMERS, ITEMS, ORDERS, PRODUCTS


def state_daily_sales(spark: SparkSession, data: str) -> DataFrame:
    """Return daily sales per state, with seven-day rolling and cumulative totals."""
    return sales.daily_by_state(open_inputs(spark, data).facts())


def sales_rollup(spark: SparkSession, data: str) -> DataFrame:
    """Roll up sales by month, state and city, with a grand total."""
    return sales.drill_down(open_inputs(spark, data).facts())


def top_products_by_state(spark: SparkSession, data: str) -> DataFrame:
    """Return the top ten products by revenue in each state."""
    inputs = open_inputs(spark, data)
    return sales.top_products(
        inputs.lines(details=[CUSTOMERS]), default_state=inputs.rules.default_state
    )


def category_weekly_sales(spark: SparkSession, data: str) -> DataFrame:
    """Return weekly sales per category, with its revenue share and the previous week's revenue."""
    return sales.weekly_by_category(open_inputs(spark, data).lines(details=[PRODUCTS]))


def customer_value(spark: SparkSession, data: str) -> DataFrame:
    """Return each customer's recency, frequency, spend and spend quintile."""
    return customers.spend_quintiles(open_inputs(spark, data).totals())


def cohort_retention(spark: SparkSession, data: str) -> DataFrame:
    """Return weekly customer retention, with cohorts defined by week of first purchase."""
    return customers.weekly_cohorts(open_inputs(spark, data).totals())


def customer_identity_clusters(spark: SparkSession, data: str) -> DataFrame:
    """Cluster the accounts of the same person, matching on email or on name and address."""
    return accounts.build_identity_clusters(open_inputs(spark, data).bronze(CUSTOMERS))


def fuzzy_customer_matches(spark: SparkSession, data: str) -> DataFrame:
    """Find account pairs whose name and address are within a small edit distance."""
    return accounts.find_likely_duplicates(open_inputs(spark, data).bronze(CUSTOMERS))


def cancellation_rates(spark: SparkSession, data: str) -> DataFrame:
    """Return the count, amount and rate of cancelled orders per state and week."""
    inputs = open_inputs(spark, data)
    return orders.weekly_cancellations(
        inputs.bronze(ORDERS), inputs.bronze(CUSTOMERS), inputs.rules.default_state
    )


def order_status_transitions(spark: SparkSession, data: str) -> DataFrame:
    """Summarize order status transitions per batch."""
    return orders.status_transitions(open_inputs(spark, data).bronze(ORDERS))


def order_arrival_lag(spark: SparkSession, data: str) -> DataFrame:
    """Summarize the lag in days between order date and first arrival."""
    return orders.arrival_lags(open_inputs(spark, data).bronze(ORDERS))


def order_total_reconciliation(spark: SparkSession, data: str) -> DataFrame:
    """Find the orders whose stated total does not reconcile with their items."""
    inputs = open_inputs(spark, data)
    return orders.find_total_discrepancies(inputs.bronze(ORDERS), inputs.bronze(ITEMS))


def products_bought_together(spark: SparkSession, data: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return products.bought_together(open_inputs(spark, data).bronze(ITEMS))


def product_revenue_classes(spark: SparkSession, data: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    return products.revenue_classes(open_inputs(spark, data).lines(details=[]))

"""Revenue reports by time, location and category.

Window functions here run over daily or weekly aggregates, never over the fact rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.dates import week_start
from smeltery.functions.money import total
from smeltery.functions.text import or_default
from smeltery.operators.dedupe import top_per_group
from smeltery.operators.sales import with_sales_date
from smeltery.settings import DEFAULT_STATE

DEFAULT_CATEGORY = "Unknown"


def daily_by_state(facts: DataFrame) -> DataFrame:
    """Aggregate orders, customers and revenue per state and day, with seven-day rolling and cumulative revenue."""
    state_window = Window.partitionBy("state").orderBy(F.unix_date("sales_date"))
    return (
        with_sales_date(facts)
        .groupBy("state", "sales_date")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_distinct("customer_id").alias("n_customers"),
            total("order_total").alias("revenue"),
        )
        .withColumns(
            {
                "revenue_7d": F.sum("revenue").over(
                    state_window.rangeBetween(-6, Window.currentRow)
                ),
                "revenue_to_date": F.sum("revenue").over(state_window),
            }
        )
    )


def drill_down(facts: DataFrame) -> DataFrame:
    """Roll up sales by month, state and city. ``level`` distinguishes total rows from null values in the data."""
    level = (
        F.when(F.grouping("sales_month") == 1, "total")
        .when(F.grouping("state") == 1, "month")
        .when(F.grouping("city") == 1, "state")
        .otherwise("city")
    )
    return (
        facts.withColumns(
            {
                "sales_month": F.substring("order_date", 1, 6),
                "city": F.col("customer_city"),
            }
        )
        .rollup("sales_month", "state", "city")
        .agg(
            level.alias("level"),
            F.count("*").alias("n_orders"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.sum("order_count").alias("n_items"),
            total("order_total").alias("revenue"),
        )
        .select(
            "level",
            "sales_month",
            "state",
            "city",
            "n_orders",
            "n_customers",
            "n_items",
            "revenue",
        )
    )


def top_products(
    line_items: DataFrame, n: int = 10, default_state: str = DEFAULT_STATE
) -> DataFrame:
    """Return the top ``n`` products by revenue in each state, breaking ties by ascending product ID."""
    sales = line_items.groupBy(
        or_default(F.col("customer_state"), default_state).alias("state"), "product_id"
    ).agg(
        total("total_sales").alias("revenue"),
        _units(),
        F.count_distinct("order_id").alias("n_orders"),
    )
    top_n = top_per_group(sales, ["state"], [F.desc("revenue"), "product_id"], n)
    return top_n.select("state", "place", "product_id", "revenue", "units", "n_orders")


def weekly_by_category(line_items: DataFrame) -> DataFrame:
    """Aggregate units and revenue per week and category, with previous-week revenue and share of the weekly total."""
    weekly_sales = (
        with_sales_date(line_items)
        .groupBy(
            week_start(F.col("sales_date")).alias("week_start"),
            or_default(F.col("category"), DEFAULT_CATEGORY).alias("category"),
        )
        .agg(_units(), total("total_sales").alias("revenue"))
    )
    previous_week_window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    weekly_total = F.sum("revenue").over(Window.partitionBy("week_start"))
    return weekly_sales.withColumns(
        {
            "previous_revenue": F.first("revenue").over(previous_week_window),
            "share": F.try_divide(
                F.col("revenue").cast("double"), weekly_total.cast("double")
            ),
        }
    )


def _units() -> Column:
    return F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")

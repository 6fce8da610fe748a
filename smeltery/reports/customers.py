"""Customer value and retention reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.dates import week_start
from smeltery.functions.money import total
from smeltery.operators.ranking import rank_all
from smeltery.operators.sales import with_sales_date
from smeltery.runtime import materialize


def recency_frequency_spend(facts: DataFrame) -> DataFrame:
    """Return each customer's order count, revenue, first and last order dates, and recency as of the latest sale."""
    customer_metrics = materialize(
        with_sales_date(facts)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_orders"),
            total("order_total").alias("revenue"),
            F.min("sales_date").alias("first_order"),
            F.max("sales_date").alias("last_order"),
        )
    )
    latest_day = customer_metrics.select(F.unix_date(F.max("last_order"))).first()[0]
    return customer_metrics.withColumn(
        "recency_days", F.lit(latest_day).cast("int") - F.unix_date("last_order")
    )


def spend_quintiles(facts: DataFrame) -> DataFrame:
    """Return :func:`recency_frequency_spend` with each customer's exact spend quintile (1 is the highest)."""
    ranking = rank_all(
        recency_frequency_spend(facts), [F.desc("revenue"), "customer_id"]
    )
    quintile = F.expr(f"CAST(1 + 5 * (place - 1) DIV {max(ranking.n_rows, 1)} AS INT)")
    return ranking.rows.withColumn("quintile", quintile).drop("place")


def weekly_cohorts(facts: DataFrame) -> DataFrame:
    """Return weekly customer retention, with cohorts defined by week of first purchase.

    Each window partition (a customer or a cohort) holds only one row per week.
    """
    customer_weeks = (
        with_sales_date(facts)
        .groupBy("customer_id", week_start(F.col("sales_date")).alias("week"))
        .agg(total("order_total").alias("revenue"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_size = F.first("n_active").over(
        Window.partitionBy("cohort_week").orderBy("week_number")
    )
    return (
        customer_weeks.groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        )
        .agg(F.count("*").alias("n_active"), total("revenue").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
        .select(
            "cohort_week",
            "week_number",
            "cohort_size",
            "n_active",
            "retention",
            "revenue",
        )
    )

"""Machine learning queries. Models train on earlier data so their results can be evaluated against later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.learning.cancellations import score_new_orders
from smeltery.learning.categories import predict_categories
from smeltery.learning.demand import forecast_orders
from smeltery.learning.recommendations import recommend
from smeltery.learning.segments import assign_segments
from smeltery.queries.inputs import open_inputs
from smeltery.reports.customers import recency_frequency_spend
from smeltery.tables import ORDERS, PRODUCTS

# Default holdout cutoff and training window.
FIRST_HELD_OUT_BATCH = "2024-03-18"
FIRST_TRAINING_DAY = "2024-02-05"
LAST_TRAINING_DAY = "2024-03-24"


def customer_segments(spark: SparkSession, data: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend (RFM)."""
    rfm_df = recency_frequency_spend(open_inputs(spark, data).totals())
    return assign_segments(
        rfm_df.select("customer_id", "recency_days", "n_orders", "revenue")
    )


def cancellation_risk(
    spark: SparkSession, data: str, *, held_out_from: str = FIRST_HELD_OUT_BATCH
) -> DataFrame:
    """Predict the cancellation probability of each new order.

    An order is new if it first appeared in batch ``held_out_from`` or later.
    """
    return score_new_orders(open_inputs(spark, data).bronze(ORDERS), held_out_from)


def state_demand_forecast(
    spark: SparkSession,
    data: str,
    *,
    first_day: str = FIRST_TRAINING_DAY,
    last_day: str = LAST_TRAINING_DAY
) -> DataFrame:
    """Return forecast and actual daily orders per state for the week after the training window.

    Training uses the orders dated ``first_day`` to ``last_day``.
    """
    facts_df = open_inputs(spark, data).facts()
    return forecast_orders(
        facts_df, date.fromisoformat(first_day), date.fromisoformat(last_day)
    )


def product_category_fill(spark: SparkSession, data: str) -> DataFrame:
    """Return each product's source category and the category predicted from its name."""
    return predict_categories(open_inputs(spark, data).bronze(PRODUCTS))


def product_recommendations(
    spark: SparkSession, data: str, *, held_out_from: str = FIRST_HELD_OUT_BATCH
) -> DataFrame:
    """Recommend ten products per customer that they have not bought yet.

    Only the batches before ``held_out_from`` are used.
    """
    return recommend(
        open_inputs(spark, data)
        .lines(details=[PRODUCTS])
        .filter(F.col("batch") < held_out_from)
    )

"""Predict order cancellation risk with logistic regression on order amount and customer history."""

from operator import mul

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.dedupe import earliest_per_key, latest_per_key
from smeltery.operators.joins import lookup
from smeltery.operators.sales import is_cancelled
from smeltery.runtime import materialize
from smeltery.tables import ORDERS

# Pseudo-count that smooths a customer's cancellation rate toward the base rate, so one cancellation has little effect.
PRIOR_ORDERS = 15


def score_new_orders(orders: DataFrame, first_new_batch: str) -> DataFrame:
    """Train on orders first seen before ``first_new_batch`` and score the rest.

    Features use only an order's first batch and its customer's orders in the training set.

    Returns:
        ``order_id``, ``risk``, and the ``cancelled`` flag from the order's latest record for evaluation.
    """
    initial_orders = earliest_per_key(orders, ORDERS).select(
        "order_id",
        "customer_id",
        "total_amount",
        (F.col("batch") >= first_new_batch).alias("is_new"),
    )
    outcomes = latest_per_key(orders, ORDERS).select(
        "order_id", is_cancelled().alias("cancelled")
    )
    examples = materialize(initial_orders.join(outcomes, "order_id"))
    new_orders = examples.filter("is_new")
    train_df = examples.filter("NOT is_new AND cancelled IS NOT NULL").selectExpr(
        "*", "int(cancelled) AS label"
    )

    n_orders, n_cancelled = train_df.select(
        F.count("*"), F.count_if("cancelled")
    ).first()
    base_rate = (n_cancelled + 1) / (n_orders + 2)
    if n_cancelled in (0, n_orders):
        return new_orders.select(
            "order_id", "cancelled", F.lit(base_rate).alias("risk")
        )

    history = train_df.groupBy("customer_id").agg(
        F.count("*").alias("n_placed"), F.sum("label").alias("n_cancelled")
    )
    # Leave-one-out encoding: exclude each training order from its customer's history to avoid target leakage.
    features = _features(
        F.col("n_placed") - 1, F.col("n_cancelled") - F.col("label"), base_rate
    )
    features_df = lookup(train_df, history, ["customer_id"]).withColumn(
        "features", array_to_vector(F.array(*features))
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-5).fit(
        features_df.select("label", "features")
    )

    features = _features(F.col("n_placed"), F.col("n_cancelled"), base_rate)
    log_odds = sum(
        map(mul, features, model.coefficients.tolist()), start=F.lit(model.intercept)
    )
    risk = 1 / (1 + F.exp(-log_odds))
    return lookup(new_orders, history, ["customer_id"]).select(
        "order_id", "cancelled", risk.alias("risk")
    )


def _features(n_placed: Column, n_cancelled: Column, base_rate: float) -> list[Column]:
    """Build features: log amount, a null or non-positive amount flag, and log(customer rate / base rate)."""
    amount = F.col("total_amount").cast("double")
    customer_rate = (F.zeroifnull(n_cancelled) + PRIOR_ORDERS * base_rate) / (
        F.zeroifnull(n_placed) + PRIOR_ORDERS
    )
    return [
        F.log1p(F.greatest(amount, F.lit(0.0))),
        F.when(amount > 0, 0.0).otherwise(1.0),
        F.log(customer_rate / base_rate),
    ]

"""Forecast daily orders per state as the overall trend and weekly seasonality times the state's share.

Small states have too few orders to estimate their own seasonality, so it is pooled across all states.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.sales import with_sales_date
from smeltery.runtime import materialize

SHARE_HALF_LIFE_DAYS = 42


def forecast_orders(
    facts: DataFrame, train_start: date, train_end: date, horizon: int = 7
) -> DataFrame:
    """Train on facts from ``train_start`` to ``train_end`` inclusive and forecast the next ``horizon`` days.

    Returns:
        ``state``, ``sales_date``, ``forecast_orders``, and ``actual_orders`` for evaluation.
    """
    n_days = (train_end - train_start).days + 1
    if n_days < 7:
        raise ValueError("training needs at least one whole week")
    start_date = F.lit(train_start.isoformat()).cast("date")
    day = F.col("day")
    order_days = with_sales_date(facts).select(
        "state", F.datediff("sales_date", start_date).alias("day")
    )
    daily_counts = materialize(
        order_days.filter(day.between(0, n_days + horizon - 1))
        .groupBy("state", "day")
        .count()
    )

    train_df = daily_counts.filter(day < n_days)
    weighted_orders = F.sum(
        F.col("count") * F.pow(F.lit(0.5), (n_days - day) / SHARE_HALF_LIFE_DAYS)
    )
    history = np.zeros(n_days)
    weighted_history = np.zeros(n_days)
    # Collects at most one row per training day, regardless of the size of the fact table.
    for day_index, n_orders, weighted_count in (
        train_df.groupBy("day").agg(F.sum("count"), weighted_orders).collect()
    ):
        history[day_index], weighted_history[day_index] = n_orders, weighted_count

    total_forecast = F.posexplode(F.lit(_extrapolate(history, horizon).tolist())).alias(
        "ahead", "all_states"
    )
    return (
        train_df.groupBy("state")
        .agg(
            F.try_divide(weighted_orders, F.lit(float(weighted_history.sum()))).alias(
                "share"
            )
        )
        .select("state", "share", total_forecast)
        .withColumn("day", F.col("ahead") + n_days)
        .join(daily_counts, ["state", "day"], "left")
        .select(
            "state",
            F.date_add(start_date, day).alias("sales_date"),
            F.zeroifnull("count").alias("actual_orders"),
            (F.col("share") * F.col("all_states")).alias("forecast_orders"),
        )
    )


def _extrapolate(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast daily totals using a Theil-Sen trend and weekly seasonality.

    Medians keep the fit robust to outliers such as a promotion or a missing batch.
    """
    weeks = history[len(history) % 7 :].reshape(-1, 7)
    active_weeks = np.flatnonzero(weeks.sum(axis=1))
    if not len(active_weeks):
        return np.zeros(horizon)
    weeks = weeks[active_weeks]
    seasonality = np.median(weeks / weeks.mean(axis=1, keepdims=True), axis=0)
    if not seasonality.any():
        return np.full(horizon, history.mean())

    levels = np.median(weeks[:, seasonality > 0] / seasonality[seasonality > 0], axis=1)
    earlier, later = np.triu_indices(len(active_weeks), 1)
    slopes = (levels[later] - levels[earlier]) / (
        active_weeks[later] - active_weeks[earlier]
    )
    slope = np.median(slopes) if len(slopes) else 0.0
    steps = np.arange(horizon)
    trend = np.median(levels - slope * active_weeks) + slope * (
        len(history) // 7 + steps // 7
    )
    return np.maximum(trend, 0.0) * seasonality[steps % 7]

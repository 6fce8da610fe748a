"""Test model quality on held-out data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest

from smeltery.learning.cancellations import score_new_orders
from smeltery.learning.categories import predict_categories
from smeltery.learning.demand import forecast_orders
from smeltery.learning.recommendations import PRIOR_PURCHASES, recommend
from smeltery.learning.segments import assign_segments
from smeltery.queries import predictions
from smeltery.queries.predictions import FIRST_HELD_OUT_BATCH
from smeltery.queries.statements import statement
from smeltery.runtime import create_small_df
from smeltery.tables import ORDERS, PRODUCTS
from tests.comparison import assert_matches_sql, run_sql
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    order_row,
    product_row,
    create_bronze_df,
    values,
)


@pytest.mark.parametrize(
    "query",
    [
        predictions.customer_segments,
        predictions.cancellation_risk,
        predictions.state_demand_forecast,
        predictions.product_category_fill,
        predictions.product_recommendations,
    ],
)
def test_models_return_valid_predictions_for_edge_case_data(spark, awkward_dir, query):
    result = query(spark, awkward_dir).collect()
    assert result and all(row[-1] is not None and row[-1] == row[-1] for row in result)


def test_segments_are_compact_and_non_empty(spark, medium_dir):
    result_df = predictions.customer_segments(spark, medium_dir)
    rfm_sql = f"SELECT customer_id, recency_days, n_orders, revenue FROM ({statement('customer_value')})"
    assert_matches_sql(result_df.drop("segment"), medium_dir, rfm_sql)

    rows = np.array(
        values(result_df, "recency_days", "n_orders", "revenue", "segment"), dtype=float
    )
    features = np.column_stack(
        [rows[:, 0], np.log1p(rows[:, 1]), np.log1p(rows[:, 2].clip(0))]
    )
    features, segments = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), rows[:, 3].astype(int)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(rows)), segments].sum()
        <= 0.45 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95


def test_identical_customers_share_one_segment(spark):
    schema = {"recency_days": "int", "n_orders": "bigint", "revenue": "decimal(38,2)"}
    customers_df = create_small_df(spark, schema, [(3, 2, Decimal("-0.10"))] * 7)
    assert values(assign_segments(customers_df), "segment") == [0] * 7


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, medium_dir):
    scored_df = predictions.cancellation_risk(spark, medium_dir)
    new_orders_sql = f"SELECT order_id FROM raw_orders GROUP BY 1 HAVING min(batch) >= '{FIRST_HELD_OUT_BATCH}'"
    labels_sql = f"SELECT order_id, order_status = 'CANCELLED' AS cancelled FROM ({statement('latest_orders')})"
    assert_matches_sql(
        scored_df.drop("risk"),
        medium_dir,
        f"{labels_sql} WHERE order_id IN ({new_orders_sql})",
    )

    cancelled, risk = np.array(values(scored_df.dropna(), "cancelled", "risk")).T
    assert (risk[cancelled == 1, None] > risk[cancelled == 0]).mean() >= 0.65
    assert risk.mean() == pytest.approx(cancelled.mean(), abs=0.04)


def test_risk_ignores_new_order_status_and_later_batches(spark):
    training_rows = [
        order_row(
            n, n % 5, "CANCELLED" if n % 3 == 0 else "SHIPPED", DAY_1, amount=f"{n}.00"
        )
        for n in range(40)
    ]

    def predict_risk(*new_rows):
        return values(
            score_new_orders(
                create_bronze_df(spark, ORDERS, [*training_rows, *new_rows]), DAY_2
            ),
            "risk",
        )

    risk_at_order_time = predict_risk(order_row(100, 1, "PENDING", DAY_2))
    risk_with_future_data = predict_risk(
        order_row(100, 1, "CANCELLED", DAY_2),
        order_row(100, 2, "CANCELLED", DAY_3, amount="900.00"),
    )
    assert risk_with_future_data == pytest.approx(risk_at_order_time)


def test_risk_defaults_to_50_percent_without_training_data(spark):
    orders_df = create_bronze_df(
        spark, ORDERS, [order_row(1, None, None, DAY_2, amount=None)]
    )
    assert values(score_new_orders(orders_df, DAY_1)) == [(1, None, 0.5)]


def test_forecast_outperforms_four_week_average(spark, medium_dir):
    dated_facts = run_sql(medium_dir, statement("dated_facts")).to_pylist()
    order_counts = Counter((row["state"], row["sales_date"]) for row in dated_facts)
    baseline_dates = [date(2024, 2, 26) + timedelta(days) for days in range(28)]
    error = baseline_error = 0
    for state, day, actual, forecast in values(
        predictions.state_demand_forecast(spark, medium_dir)
    ):
        assert actual == order_counts[state, day] and forecast >= 0
        error += abs(forecast - actual)
        baseline_error += abs(
            sum(order_counts[state, baseline_date] for baseline_date in baseline_dates)
            / 28
            - actual
        )
    assert 0 < error <= 0.95 * baseline_error


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    start_date = date(2024, 1, 1)
    weekly_pattern = [2, 2, 2, 4, 6, 8, 4]
    daily_counts = [
        *weekly_pattern,
        *weekly_pattern[:2],
        90,
        *weekly_pattern[3:],
        *weekly_pattern,
        *weekly_pattern,
        *[50] * 7,
    ]
    rows = [
        ("CA", f"{start_date + timedelta(day):%Y%m%d}")
        for day, n_orders in enumerate(daily_counts)
        for _ in range(n_orders)
    ]
    facts_df = create_small_df(
        spark,
        {"state": "string", "order_date": "string"},
        [*rows, ("TX", "20240130"), ("FL", None)],
    )
    result = values(forecast_orders(facts_df, start_date, date(2024, 1, 28)))
    assert [row[:3] for row in result] == [
        ("CA", start_date + timedelta(28 + day), 50) for day in range(7)
    ]
    assert [row[3] for row in result] == pytest.approx(weekly_pattern)


def test_category_predictions_meet_accuracy_threshold(spark, medium_dir):
    result = values(
        predictions.product_category_fill(spark, medium_dir),
        "known_category",
        "predicted_category",
    )
    assert {predicted for _, predicted in result} <= {known for known, _ in result} - {
        None
    }
    assert np.mean([known == predicted for known, predicted in result if known]) >= 0.8


def test_category_prediction_has_no_target_leakage(spark):
    other_products = [
        product_row(1, name="Rake", category="Garden"),
        product_row(2, name="Kite", category="Toys"),
    ]
    other_products += [
        product_row(3, name="Kite", category="Sports"),
        product_row(4, name=None, category=" toys"),
    ]
    predicted = set()
    for label in ("Garden", "Toys", "Sports", "Unique", None):
        result_df = predict_categories(
            create_bronze_df(
                spark,
                PRODUCTS,
                [*other_products, product_row(0, name="Special kite", category=label)],
            )
        )
        predicted.update(
            values(result_df.filter("product_id = 0"), "predicted_category")
        )
    assert len(predicted) == 1 and predicted < {"TOYS", "SPORTS"}


def test_recommendations_outperform_popularity_baseline(spark, medium_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in run_sql(medium_dir, statement("sales_detail")).to_pylist():
        (train if row["batch"] < FIRST_HELD_OUT_BATCH else holdout)[
            row["customer_id"]
        ].add(row["product_id"])
    buyer_counts = Counter(
        product_id for purchased in train.values() for product_id in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    baseline_hits = sum(
        len(
            holdout[customer_id].intersection(
                islice((p for p in best_sellers if p not in purchased), 10)
            )
        )
        for customer_id, purchased in train.items()
    )

    result = values(predictions.product_recommendations(spark, medium_dir))
    assert [row[:2] for row in result] == [
        (c, rank) for c in sorted(train) for rank in range(1, 11)
    ]
    assert len(
        {(c, p) for c, _, p in result if p in buyer_counts and p not in train[c]}
    ) == len(result)
    assert sum(p in holdout[c] for c, _, p in result) > baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(1)
    categories = [["all", "Toys", "Pets", None][i % 4] for i in range(30)]
    purchases = [
        set(rng.zipf(1.3, size).clip(max=30) - 1) for size in rng.integers(1, 15, 40)
    ]
    purchases += [set(range(30)), set(range(27))]
    rows = [
        (c, int(p), categories[p])
        for c, products in enumerate(purchases)
        for p in products
    ]
    buyer_counts = Counter(row[1] for row in rows)
    category_counts = Counter(row[2] for row in rows)

    def score(c, p):
        n_in_category = sum(
            categories[product_id] == categories[p] for product_id in purchases[c]
        )
        return (
            n_in_category / (category_counts[categories[p]] / len(rows))
            + PRIOR_PURCHASES
        ) * buyer_counts[p]

    expected = [
        (c, rank, p)
        for c, products in enumerate(purchases)
        for rank, p in enumerate(
            sorted(buyer_counts.keys() - products, key=lambda p: (-score(c, p), p))[
                :10
            ],
            1,
        )
    ]
    df = create_small_df(
        spark,
        {"customer_id": "bigint", "product_id": "bigint", "category": "string"},
        rows * 2,
    )
    assert values(recommend(df)) == expected

"""Tests that approximate results stay within their error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from smeltery.operators.frequent import most_frequent
from smeltery.queries import estimates
from smeltery.queries.statements import statement
from smeltery.reports.estimates import (
    PERCENTILES,
    build_buyer_sketches,
    estimate_distinct_buyers,
)
from smeltery.runtime import create_small_df
from smeltery.sinks.id_filter import IdBloomFilter
from tests.comparison import run_sql
from tests.rows import values


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def column(data_dir, table, column_name):
    return run_sql(
        data_dir, f"SELECT {column_name} FROM {table} WHERE {column_name} IS NOT NULL"
    )[column_name].to_pylist()


def test_approx_distinct_buyers_within_error_bounds(spark, data_dir):
    buyers_by_state = defaultdict(list)
    for fact in run_sql(data_dir, statement("fact_sales")).to_pylist():
        buyers_by_state[fact["state"]].append(fact["customer_id"])
        buyers_by_state[None].append(fact["customer_id"])
    result = values(estimates.approx_distinct_buyers(spark, data_dir))
    assert Counter(state for state, _, _ in result) == Counter(buyers_by_state.keys())
    for state, n_orders, estimate in result:
        assert n_orders == len(buyers_by_state[state])
        assert estimate == pytest.approx(
            len(set(buyers_by_state[state])), rel=0.05, abs=2
        )


def test_buyer_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    facts_df = spark.range(600_000).selectExpr(
        "id DIV 2 AS customer_id", "'CA' AS state", "string(id % 3) AS batch"
    )
    sketches_df = build_buyer_sketches(facts_df)
    assert max(map(len, values(sketches_df, "buyers"))) < 17_000
    assert values(estimate_distinct_buyers(sketches_df), "buyers") == pytest.approx(
        [300_000] * 2, rel=0.05
    )


def test_approx_order_total_quantiles_within_error_bounds(spark, data_dir):
    totals_by_state = defaultdict(list)
    for fact in (
        run_sql(data_dir, statement("fact_sales")).sort_by("order_total").to_pylist()
    ):
        if fact["order_total"] is not None:
            totals_by_state[fact["state"]].append(fact["order_total"])
    result = values(estimates.approx_order_total_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == [
        (state, pct) for state in sorted(totals_by_state) for pct in PERCENTILES
    ]
    assert result == sorted(result, key=lambda row: (row[0], row[3]))
    for state, pct, n_orders, estimate in result:
        n_below = bisect_left(totals_by_state[state], estimate)
        n_at_or_below = bisect_right(totals_by_state[state], estimate)
        assert n_orders == len(totals_by_state[state])
        assert n_below < n_at_or_below
        assert (
            n_at_or_below + 1 >= (pct - 0.5) / 100 * n_orders
            and n_below - 1 <= (pct + 0.5) / 100 * n_orders
        )


def test_approx_hot_keys_within_error_bounds(spark, data_dir):
    result = values(estimates.approx_hot_keys(spark, data_dir))
    table_by_column = {
        "product_id": "raw_order_items",
        "order_id": "raw_order_items",
        "customer_id": "raw_orders",
    }
    for column_name, table in table_by_column.items():
        exact_counts = Counter(column(data_dir, table, column_name))
        _, ranks, keys, n_values, estimated_counts = zip(
            *(row for row in result if row[0] == column_name)
        )
        assert ranks == tuple(range(1, 11)) and len(set(keys)) == 10
        assert set(n_values) == {exact_counts.total()}
        assert list(estimated_counts) == sorted(estimated_counts, reverse=True)
        assert estimated_counts == pytest.approx(
            [exact_counts[key] for key in keys], abs=0.001 * exact_counts.total()
        )
        max_excluded_count = max(
            count for key, count in exact_counts.items() if key not in keys
        )
        assert (
            max_excluded_count - min(exact_counts[key] for key in keys)
            <= 0.002 * exact_counts.total()
        )


def test_most_frequent_returns_full_top_k_within_error_bounds_when_keys_exceed_counters(
    spark,
):
    keys = [2**63 - 1] * 10_000 + [-1] * 3000 + list(range(17_000))
    random.Random(1).shuffle(keys)
    keys_df = create_small_df(
        spark, {"key": "bigint", "unused": "bigint"}, [(key, None) for key in keys]
    ).repartition(3)
    top_k = values(
        most_frequent(keys_df, ["key", "unused"], 5, counters=20),
        "place",
        "key_value",
        "n_estimated",
    )
    assert [key for _, key, _ in top_k[:2]] == [2**63 - 1, -1] and len(top_k) == 5
    for _, key, estimate in top_k:
        assert keys.count(key) - len(keys) / 20 <= estimate <= keys.count(key)


def test_approx_orphan_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    known_order_ids = set(column(data_dir, "raw_orders", "order_id"))
    referenced_orders_sql = """
        SELECT order_id, count(*), min(batch) FROM raw_order_items WHERE order_id IS NOT NULL GROUP BY 1 ORDER BY 1
    """
    result = values(estimates.approx_orphan_screen(spark, data_dir))
    assert [row[:3] for row in result] == [
        tuple(row.values())
        for row in run_sql(data_dir, referenced_orders_sql).to_pylist()
    ]
    assert all(row[3] for row in result if row[0] in known_order_ids)
    orphan_match_flags = [row[3] for row in result if row[0] not in known_order_ids]
    assert sum(orphan_match_flags) <= max(5, 0.03 * len(orphan_match_flags))


def test_bloom_filter_bounds_false_positive_rate_and_size_as_it_grows(spark, tmp_path):
    def create_keys_df(start, end):
        return spark.range(start, end).select("id", F.xxhash64("id").alias("key"))

    assert values(
        IdBloomFilter(spark, str(tmp_path)).screen(create_keys_df(0, 2), "key", "seen"),
        "seen",
    ) == [False, False]
    bounds = [0, 10, 1000, 3000, 12_000, 49_000, 98_000]
    for start, end in zip(bounds, bounds[1:]):
        IdBloomFilter(spark, str(tmp_path)).add(create_keys_df(start, end), "key")

    matched_df = (
        IdBloomFilter(spark, str(tmp_path))
        .screen(create_keys_df(0, 198_000), "key", "seen")
        .filter("seen")
    )
    assert matched_df.filter("id < 98000").count() == 98_000
    assert matched_df.filter("id >= 98000").count() < 1000
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 8 * 98_000

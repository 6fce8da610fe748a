"""Tests for silver-layer cleaning rules and sales fact logic, using minimal datasets."""

from decimal import Decimal

from smeltery.operators.cleaning import silver_rows, standardize, with_rejection_reason
from smeltery.operators.dedupe import earliest_per_key, latest_per_key, newest_per_batch
from smeltery.operators.enrichment import with_list_price
from smeltery.operators.sales import build_facts_across_batches, build_facts_from_bronze
from smeltery.sources.deliveries import read_delivered, read_timestamped
from smeltery.tables import CUSTOMERS, ITEMS, ORDERS, PRODUCTS
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    EVENING,
    bronze,
    customer_row,
    rows_by_table,
    item_row,
    order_row,
    product_row,
    create_bronze_df,
    values,
)


def test_dedupe_keeps_entire_row_from_latest_file_and_drops_null_keys(spark):
    rows = [
        customer_row(1, "CA"),
        customer_row(1, None, file=EVENING),
        customer_row(1, "AZ", file="unstamped.csv"),
        customer_row(None),
    ]
    assert values(
        newest_per_batch(create_bronze_df(spark, CUSTOMERS, rows), CUSTOMERS),
        "customer_id",
        "state",
    ) == [(1, None)]


def test_dedupe_breaks_ties_within_file_by_ascending_values_with_nulls_last(spark):
    rows = [
        customer_row(1, name=None),
        customer_row(1, name="🎁"),
        customer_row(1, name="ｚ", state="TX"),
        customer_row(1, name="ｚ"),
    ]
    assert values(
        newest_per_batch(create_bronze_df(spark, CUSTOMERS, rows), CUSTOMERS),
        "full_name",
        "state",
    ) == [("ｚ", "CA")]


def test_cross_batch_dedupe_orders_by_batch_before_file_timestamp(spark):
    orders_df = create_bronze_df(
        spark,
        ORDERS,
        [order_row(1, 1, "PENDING", DAY_1, EVENING), order_row(1, 1, "SHIPPED", DAY_2)],
    )
    assert values(latest_per_key(orders_df, ORDERS), "order_status") == ["SHIPPED"]
    assert values(earliest_per_key(orders_df, ORDERS), "order_status") == ["PENDING"]


def test_dedupe_is_idempotent_and_unaffected_by_partitioning_or_duplicates(
    spark, awkward_dir
):
    items_df = read_timestamped(spark, awkward_dir, ITEMS)
    deduped_df = newest_per_batch(items_df, ITEMS)
    assert values(
        newest_per_batch(items_df.union(items_df).repartition(5), ITEMS)
    ) == values(deduped_df)
    assert values(newest_per_batch(deduped_df, ITEMS)) == values(deduped_df)


def test_standardize_is_idempotent(spark, awkward_dir):
    standardized_df = standardize(
        read_delivered(spark, awkward_dir, CUSTOMERS), CUSTOMERS
    )
    assert values(standardize(standardized_df, CUSTOMERS)) == values(standardized_df)


def test_foreign_key_check_precedes_quarantine_and_does_not_duplicate_rows(spark):
    orders_df = create_bronze_df(
        spark,
        ORDERS,
        [
            order_row(1, 1),
            order_row(1, 1),
            order_row(1, 1, batch=DAY_2),
            order_row(2, 1, batch=DAY_2),
        ],
    )
    rows = [
        item_row(1, 1, 1, None),
        item_row(2, 1, 1, 0),
        item_row(3, 1, 1, -1),
        item_row(4, 9, 1, -1),
        item_row(5, None),
        item_row(6, 2),
    ]
    items_df = create_bronze_df(spark, ITEMS, rows)
    common_reasons = [
        (1, None),
        (2, None),
        (3, "negative_quantity"),
        (4, "unknown_parent"),
        (5, "null_parent"),
    ]
    assert values(
        with_rejection_reason(items_df, ITEMS, orders_df), "order_item_id", "reason"
    ) == [*common_reasons, (6, None)]
    as_of_df = with_rejection_reason(items_df, ITEMS, orders_df, as_of_batch=True)
    assert values(as_of_df, "order_item_id", "reason") == [
        *common_reasons,
        (6, "later_parent"),
    ]


def test_rejected_latest_record_does_not_fall_back_to_older_version(spark):
    tables = bronze(
        spark,
        rows_by_table(
            [customer_row(1)],
            [order_row(1, 1), order_row(1, 9, file=EVENING)],
            [item_row(1, 1)],
        ),
    )
    assert silver_rows(tables, ORDERS).count() == 0
    assert silver_rows(tables, ITEMS).count() == 1


def test_facts_sum_exactly_and_count_items_with_null_quantity(spark):
    items = [
        item_row(1, 1, price="0.10"),
        item_row(2, 1, price="0.20"),
        item_row(3, 1, quantity=None),
        item_row(4, 2, price=None),
    ]
    items += [item_row(5, 1, product_id=9), item_row(6, 1, quantity=-1)]
    facts_df = build_facts_from_bronze(
        bronze(
            spark,
            rows_by_table(
                [customer_row(1)],
                [order_row(1, 1), order_row(2, 1)],
                items,
                [product_row(1)],
            ),
        )
    )
    assert values(facts_df, "order_id", "order_total", "order_count") == [
        (1, Decimal("0.30"), 3),
        (2, None, 1),
    ]


def test_facts_exclude_only_null_and_exact_cancelled_statuses(spark):
    statuses = [None, "CANCELLED", "cancelled", ""]
    orders = [
        order_row(order_id, 1, status) for order_id, status in enumerate(statuses)
    ]
    tables = rows_by_table(
        [customer_row(1)], orders, [item_row(n, n) for n in range(4)], [product_row(1)]
    )
    assert values(build_facts_from_bronze(bronze(spark, tables)), "order_status") == [
        "",
        "cancelled",
    ]


def test_facts_use_default_state_when_customer_state_is_missing(spark):
    customers = [
        customer_row(0, None),
        customer_row(1, ""),
        customer_row(2, "Unknown"),
        customer_row(3, "CA", DAY_2),
        customer_row(4, " "),
    ]
    tables = rows_by_table(
        customers,
        [order_row(n, n) for n in range(5)],
        [item_row(n, n) for n in range(5)],
        [product_row(1)],
    )
    assert values(
        build_facts_from_bronze(bronze(spark, tables)),
        "order_id",
        "customer_state",
        "state",
    ) == [
        (0, None, "Unknown"),
        (1, "", "Unknown"),
        (2, "Unknown", "Unknown"),
        (3, None, "Unknown"),
        (4, " ", " "),
    ]


def test_late_arriving_items_and_cancellations_affect_only_cross_batch_facts(spark):
    orders = [order_row(1, 1), order_row(2, 1), order_row(2, 1, "CANCELLED", DAY_2)]
    items = [item_row(1, 1), item_row(2, 1, batch=DAY_2), item_row(3, 2)]
    tables = bronze(
        spark, rows_by_table([customer_row(1)], orders, items, [product_row(1)])
    )
    assert values(build_facts_from_bronze(tables), "order_id", "order_count") == [
        (1, 1),
        (2, 1),
    ]
    assert values(build_facts_across_batches(tables), "order_id", "order_count") == [
        (1, 2)
    ]


def test_list_price_is_resolved_as_of_item_batch_even_if_null(spark):
    products_df = create_bronze_df(
        spark,
        PRODUCTS,
        [
            product_row(1, DAY_2),
            product_row(2, DAY_1),
            product_row(2, DAY_2, price=None),
        ],
    )
    rows = [
        item_row(1, 1, 1, batch=DAY_1),
        item_row(2, 1, 1, batch=DAY_2),
        item_row(3, 1, 1, batch=DAY_3),
    ]
    rows += [item_row(4, 1, 2, batch=DAY_3)]
    priced_df = with_list_price(create_bronze_df(spark, ITEMS, rows), products_df)
    assert values(priced_df, "order_item_id", "price_batch", "markdown") == [
        (1, None, None),
        (2, DAY_2, 2),
        (3, DAY_2, 2),
        (4, DAY_2, None),
    ]

"""Test that merges are order-independent and that a failed merge leaves the table intact."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from smeltery.plans.merges import ActiveOrders, AddressHistory, CurrentCustomers
from smeltery.queries.statements import statement
from smeltery.runtime import create_small_df
from smeltery.sinks.keyed import IDS_PER_RUN, KeyedTable
from smeltery.sinks.ledger import ProgressFile
from smeltery.sources.deliveries import ParquetDeliveries
from smeltery.tables import ORDERS
from tests.comparison import assert_matches_sql
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    EVENING,
    customer_row,
    rows_by_table,
    get_file_mtimes,
    order_row,
    create_bronze_df,
    values,
)


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (CurrentCustomers, "customers_upsert"),
        (ActiveOrders, "active_orders_merge"),
        (AddressHistory, "customer_address_history"),
    ],
)
@pytest.mark.parametrize("delta_share", [0, 100], ids=["folded", "as deltas"])
def test_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, kind, expected, delta_share
):
    monkeypatch.setattr("smeltery.sinks.keyed.MAX_DELTA_SHARE", delta_share)
    source = ParquetDeliveries(spark, awkward_dir)
    target = kind(spark, str(tmp_path))
    batches = sorted(source.versions(kind.source_table))
    for batch_subset in (batches[1::2], batches[::2], batches[2:5]):
        target.merge(source.read(kind.source_table, batch_subset))
    assert_matches_sql(target.read(), awkward_dir, statement(expected))


def test_only_newer_record_reactivates_cancelled_order(spark, tmp_path):
    orders = ActiveOrders(spark, str(tmp_path))
    for status, batch, expected in [
        ("CANCELLED", DAY_2, []),
        ("PENDING", DAY_1, []),
        ("SHIPPED", DAY_3, ["SHIPPED"]),
    ]:
        orders.merge(create_bronze_df(spark, ORDERS, [order_row(1, 1, status, batch)]))
        assert values(orders.read(), "order_status") == expected


def test_catch_up_merges_only_changed_batches_and_correction_coalesces_periods(
    spark, inbox, tmp_path
):
    source = ParquetDeliveries(spark, inbox.path)
    history = AddressHistory(spark, str(tmp_path / "history"))
    inbox.deliver(
        rows_by_table(
            [
                customer_row(1, "CA", DAY_1),
                customer_row(1, "TX", DAY_2),
                customer_row(1, "CA", DAY_3),
            ]
        )
    )
    assert history.catch_up(source) == [DAY_1, DAY_2, DAY_3]
    assert values(history.read(), "version", "valid_to") == [
        (1, DAY_2),
        (2, DAY_3),
        (3, None),
    ]
    assert history.catch_up(source) == []

    inbox.deliver(rows_by_table([customer_row(1, "CA", DAY_2, EVENING)]))
    assert history.catch_up(source) == [DAY_2]
    assert values(history.read(), "version", "valid_from", "valid_to") == [
        (1, DAY_1, None)
    ]


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = KeyedTable(spark, str(tmp_path), {"id": "bigint"}, "id")
        table.merge(self.ids(spark, 1, IDS_PER_RUN, None), self.toggle)
        return table

    @staticmethod
    def ids(spark, *ids):
        return create_small_df(spark, {"id": "bigint"}, [(value,) for value in ids])

    @staticmethod
    def toggle(existing_df, updates_df):
        return (
            existing_df.union(updates_df)
            .groupBy("id")
            .count()
            .filter(F.col("count") == 1)
            .drop("count")
        )

    def test_unchanged_buckets_are_not_rewritten(self, spark, table, tmp_path):
        mtimes_before = get_file_mtimes(tmp_path / "folder=1a")
        table.merge(self.ids(spark, 2), self.toggle)
        assert values(table.read(), "id") == [1, 2, IDS_PER_RUN]
        assert (
            mtimes_before and get_file_mtimes(tmp_path / "folder=1a") == mtimes_before
        )

    def test_sparse_updates_write_small_deltas_until_compaction(
        self, spark, tmp_path, monkeypatch
    ):
        def get_table_bytes():
            return sum(Path(file).stat().st_size for file in get_file_mtimes(tmp_path))

        monkeypatch.setattr("smeltery.sinks.keyed.MAX_DELTAS", 2)
        initial_ids = range(0, 4 * IDS_PER_RUN, 40)
        path = str(tmp_path)
        KeyedTable(spark, path, {"id": "bigint"}, "id", n_buckets=3).merge(
            self.ids(spark, *initial_ids), self.toggle
        )
        table = KeyedTable(spark, path, {"id": "bigint"}, "id")
        initial_bytes = get_table_bytes()
        expected = set(initial_ids)
        for i, changed_ids in enumerate(
            [initial_ids[::100], [*initial_ids[::200], 1], [0, 2]]
        ):
            table.merge(self.ids(spark, *changed_ids), self.toggle)
            expected ^= set(changed_ids)
            assert sorted(table.read().toArrow()["id"].to_pylist()) == sorted(expected)
            assert (get_table_bytes() < 1.1 * initial_bytes) == (i < 2)
        assert {part[0] for part in table.files.parts()} == {"0", "1", "2", "d"}

    def test_emptied_bucket_does_not_return_stale_rows(self, spark, table):
        table.merge(self.ids(spark, 2), self.toggle)
        table.merge(self.ids(spark, 1, 2), self.toggle)
        assert values(table.read(), "id") == [IDS_PER_RUN]

    def test_uncommitted_merge_leaves_table_unchanged(self, spark, table, monkeypatch):
        with monkeypatch.context() as patch:
            patch.setattr(ProgressFile, "update", lambda progress_file, updates: None)
            table.merge(self.ids(spark, 1, 3), self.toggle)
        assert values(table.read(), "id") == [1, IDS_PER_RUN]
        table.merge(self.ids(spark, 2), self.toggle)
        assert values(table.read(), "id") == [1, 2, IDS_PER_RUN]

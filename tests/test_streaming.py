"""Tests for streaming jobs, covering restarts between deliveries and micro-batch replay."""

import gzip
import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from smeltery import Lake, Settings
from smeltery.audits.csv_files import build_file_manifest
from smeltery.audits.layers import rows_by_destination
from smeltery.plans.lake import Backlog
from smeltery.settings import SettingsError
from smeltery.sinks.layers import BronzeLayer, GoldLayer, SilverLayer
from smeltery.sinks.ledger import Ledger
from smeltery.sources.csv_table import FILE_TABLE_TYPES
from smeltery.sources.deliveries import FrameSource
from smeltery.streaming.layers import (
    stream_csv_to_bronze,
    stream_lake,
    stream_to_bronze,
    stream_to_gold,
    stream_to_silver,
)
from smeltery.streaming.matches import OrderItemMatches
from smeltery.streaming.monitors import ItemQualityMonitor, StalledOrdersMonitor
from smeltery.streaming.runner import Schedule, stream_deliveries, stream_file_table
from smeltery.tables import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, TABLES
from tests.awkward_data import arrow_table
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    EVENING,
    customer_row,
    rows_by_table,
    get_file_mtimes,
    item_row,
    single_sale_rows,
    order_row,
    write_text_file,
    corrupt_files,
    create_bronze_df,
    values,
)


class FailsBeforeCommit(Schedule):
    """Schedule that fails after the job's writes but before the commit, so a restart replays the micro-batch."""

    def start(self, stream, job, mode="append"):
        def run_job_then_fail(batch_df, batch_id):
            job(batch_df, batch_id)
            raise OSError("stopped")

        return super().start(stream, run_job_then_fail, mode)


@pytest.fixture
def streams(spark, inbox):
    return {table: stream_deliveries(spark, inbox.path, table) for table in TABLES}


@pytest.fixture
def bronze(spark, tmp_path):
    return BronzeLayer(spark, str(tmp_path / "bronze"))


@pytest.fixture
def drain(tmp_path):
    def run_to_completion(start_query, with_failure=False):
        checkpoint = str(tmp_path / "checkpoint")
        if with_failure:
            with pytest.raises(StreamingQueryException, match="stopped"):
                start_query(FailsBeforeCommit(checkpoint)).awaitTermination()
        start_query(Schedule(checkpoint)).awaitTermination()

    return run_to_completion


def timestamped_filename(timestamp):
    return f"web_{timestamp}.csv"


def test_bronze_appends_late_files_exactly_once(
    inbox, streams, bronze, drain, tmp_path
):
    def start_query(schedule):
        return stream_to_bronze({ORDERS: streams[ORDERS]}, bronze, schedule)

    inbox.deliver(
        rows_by_table(
            orders=[
                order_row(1, 1),
                order_row(1, 1),
                order_row(None, None, batch=DAY_2),
            ]
        )
    )
    drain(start_query)
    inbox.deliver(rows_by_table(orders=[order_row(2, 1, file=EVENING)]))
    drain(start_query, with_failure=True)
    assert values(bronze.read(ORDERS), "batch", "order_id") == [
        (DAY_1, 1),
        (DAY_1, 1),
        (DAY_1, 2),
        (DAY_2, None),
    ]

    mtimes = get_file_mtimes(tmp_path / "bronze")
    drain(start_query)
    assert get_file_mtimes(tmp_path / "bronze") == mtimes


@pytest.mark.parametrize("compacted_between", [False, True])
def test_interrupted_append_is_rolled_back_before_replay(
    spark, bronze, monkeypatch, compacted_between
):
    for batch_id in (0, 1):
        bronze.append(
            ORDERS, create_bronze_df(spark, ORDERS, [order_row(batch_id, 1)]), batch_id
        )
    orders_df = create_bronze_df(
        spark, ORDERS, [order_row(2, 1), order_row(3, 1, batch=DAY_2)]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Ledger, "record", lambda ledger, versions: 1 / 0)
        bronze.append(ORDERS, orders_df, 2)
    if compacted_between:
        bronze.compact(ORDERS)
    assert [bronze.append(ORDERS, orders_df, 2) for _ in range(2)] == [True, False]
    assert values(bronze.read(ORDERS), "order_id") == [0, 1, 2, 3]


def test_gzipped_part_file_is_fully_streamed_and_audited(spark, drain, tmp_path):
    lake = Lake(
        spark,
        Settings(
            **{
                f"{n}_path": str(tmp_path / f"{n} é")
                for n in ("raw", "bronze", "silver", "gold")
            }
        ),
    )
    csv_dir = tmp_path / f"raw é/raw_orders/{DAY_1}/a+b %20.csv"
    write_text_file(csv_dir, "_SUCCESS", "")
    (csv_dir / "part-0.csv.gz").write_bytes(
        gzip.compress("\n".join(map(str, ["order_id", *range(1000)])).encode())
    )
    drain(lambda schedule: stream_lake(lake, schedule), with_failure=True)
    assert values(lake.bronze.read(ORDERS), "order_id") == list(range(1000))
    assert values(build_file_manifest(lake.raw.files()), "status", "n_records") == [
        ("ignored", None),
        ("loaded", 1000),
    ]


def test_query_with_trigger_interval_stays_active(inbox, streams, bronze, tmp_path):
    query = stream_to_bronze(
        {ORDERS: streams[ORDERS]},
        bronze,
        Schedule(str(tmp_path / "checkpoint"), "0 seconds"),
    )
    try:
        query.processAllAvailable()
        inbox.deliver(rows_by_table(orders=[order_row(1, 1)]))
        for _ in range(2):
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert values(bronze.read(ORDERS), "order_id") == [1]


def test_csv_files_are_routed_by_table_and_parsed_with_per_file_headers(
    spark, bronze, drain, tmp_path, caplog
):
    def write_file_table(filename, files):
        rows = [
            (path, datetime(2024, 3, 1), content) for path, content in files.items()
        ]
        Path(tmp_path, "files").mkdir(exist_ok=True)
        pq.write_table(
            arrow_table(FILE_TABLE_TYPES, rows), tmp_path / "files" / filename
        )

    def start_query(schedule):
        return stream_csv_to_bronze(
            stream_file_table(spark, str(tmp_path / "files")), bronze, schedule
        )

    order_files = {
        "Raw/raw_orders/b/1.csv": "order_id,customer_id\n1,5\n",
        "Raw/raw_orders/b/1.txt": "order_id\n9",
    }
    write_file_table("1.parquet", order_files)
    drain(start_query)
    write_file_table(
        "2.parquet",
        {
            "Raw/raw_orders/b/2.csv": "coupon,order_id\nx,2\n",
            "Raw/raw_products/b/3.csv": "product_id\n3",
        },
    )
    drain(start_query, with_failure=True)
    assert values(bronze.read(ORDERS), "order_id", "customer_id") == [(1, 5), (2, None)]
    assert values(bronze.read(PRODUCTS), "product_id") == [3]
    assert "extra columns ['coupon']" in caplog.text


def test_lake_streams_from_csv_dirs_and_rejects_second_writer(spark, drain, tmp_path):
    paths = {
        f"{layer}_path": str(tmp_path / layer)
        for layer in ("raw", "bronze", "silver", "gold", "csv")
    }
    lake = Lake(spark, Settings(**paths))
    write_text_file(
        tmp_path, f"raw/raw_customers/{DAY_1}/a.csv", "customer_id,state\n1,CA\n"
    )
    write_text_file(
        tmp_path,
        f"raw/raw_orders/{DAY_1}/a.csv",
        "order_id,customer_id,order_status\n1,1,SHIPPED\n",
    )
    write_text_file(
        tmp_path,
        f"raw/raw_order_items/{DAY_1}/a.csv",
        "order_item_id,order_id,product_id\n1,1,1\n",
    )
    write_text_file(tmp_path, f"raw/raw_products/{DAY_1}/a.csv", "product_id\n1\n")
    drain(lambda schedule: stream_lake(lake, schedule))
    assert values(lake.export.read(), "state", "order_count") == [("CA", 1)]

    write_text_file(
        tmp_path,
        f"raw/raw_order_items/{DAY_1}/late.csv",
        "product_id,order_id,order_item_id\n1,1,2\n",
    )
    os.utime(tmp_path / f"raw/raw_order_items/{DAY_1}/late.csv", (1_000_000, 1_000_000))
    drain(lambda schedule: stream_lake(lake, schedule))
    assert values(lake.export.read(), "state", "order_count") == [("CA", 2)]

    with pytest.raises(SettingsError, match="not by the batch job"):
        lake.load_bronze()
    with pytest.raises(SettingsError, match="not by the batch job"):
        lake.redo([DAY_1])
    assert values(lake.bronze.read(ORDERS), "order_id") == [1]
    assert lake.backlog() == Backlog({}, {}, [], [])
    with pytest.raises(SettingsError, match="is fed by the stream"):
        stream_lake(lake, Schedule(str(tmp_path / "another checkpoint")))


def test_corrections_move_items_between_silver_and_quarantine(
    spark, inbox, streams, bronze, drain, tmp_path
):
    silver = SilverLayer(spark, str(tmp_path / "silver"))
    orders_df = create_bronze_df(spark, ORDERS, [order_row(1, 1)])

    def start_query(schedule):
        return stream_to_silver(
            streams[ITEMS],
            ITEMS,
            bronze,
            silver,
            schedule,
            parents=FrameSource({ORDERS: orders_df}),
        )

    inbox.deliver(
        rows_by_table(
            items=[
                item_row(1, 1),
                item_row(2, 1, quantity=-1),
                item_row(3, 1),
                item_row(4, 9, file=EVENING),
            ]
        )
    )
    drain(start_query)
    corrections = [
        item_row(1, 1, quantity=-1, file=EVENING),
        item_row(2, 1, file=EVENING),
        item_row(3, 9, file=EVENING),
    ]
    corrections += [item_row(4, 1)]
    inbox.deliver(rows_by_table(items=corrections))
    drain(start_query, with_failure=True)
    destinations = values(
        rows_by_destination(silver, ITEMS), "order_item_id", "destination"
    )
    assert destinations == [(1, "quarantine"), (2, "silver")]


def test_gold_applies_late_rows_and_rewrites_only_affected_batches(
    spark, inbox, streams, bronze, drain, tmp_path
):
    gold = GoldLayer(spark, str(tmp_path / "gold"))

    def start_query(schedule):
        return stream_to_gold(streams, bronze, gold, schedule)

    inbox.deliver(
        single_sale_rows(1),
        single_sale_rows(2),
        {**single_sale_rows(3, batch=DAY_2), CUSTOMERS: []},
        single_sale_rows(4, batch=DAY_3),
    )
    drain(start_query)
    corrupt_files(tmp_path.glob(f"bronze/table=raw_order*/batch={DAY_3}/*.parquet"))
    unaffected_mtimes = get_file_mtimes(
        tmp_path / "gold/table=fact_sales" / f"batch={DAY_3}"
    )
    late_customers = [customer_row(1, "TX", file=EVENING), customer_row(3)]
    inbox.deliver(
        rows_by_table(late_customers, [order_row(2, 2, "CANCELLED", file=EVENING)])
    )
    drain(start_query, with_failure=True)
    assert values(gold.read(), "order_id", "state") == [
        (1, "TX"),
        (3, "Unknown"),
        (4, "CA"),
    ]
    assert (
        unaffected_mtimes
        and get_file_mtimes(tmp_path / "gold/table=fact_sales" / f"batch={DAY_3}")
        == unaffected_mtimes
    )


def test_order_item_join_bounds_are_inclusive_in_either_arrival_order(
    spark, inbox, streams, drain, tmp_path
):
    matches = OrderItemMatches(spark, str(tmp_path / "matches"))

    def start_query(schedule):
        return matches.start(streams[ORDERS], streams[ITEMS], schedule)

    timestamps = [
        "20240309_115959",
        "20240309_120000",
        "20240313_120000",
        "20240313_120001",
        "20240230_120000",
    ]
    orders = [
        order_row(order_id, 1, file=timestamped_filename("20240310_120000"))
        for order_id in (1, 2)
    ]
    items = [
        [
            item_row(10 * order_id + i, order_id, file=timestamped_filename(ts))
            for i, ts in enumerate(timestamps)
        ]
        for order_id in (1, 2)
    ]
    inbox.deliver(
        rows_by_table(
            orders=[
                orders[0],
                order_row(3, 1, file=timestamped_filename("20300101_000000")),
            ],
            items=items[1],
        )
    )
    drain(start_query)
    inbox.deliver(
        rows_by_table(
            orders=orders,
            items=[
                *items[0],
                *items[1],
                item_row(None, 1, file=timestamped_filename("20240310_120000")),
            ],
        )
    )
    drain(start_query, with_failure=True)
    expected = [(11, -86400), (12, 259200), (21, -86400), (22, 259200)]
    assert values(matches.read(), "order_item_id", "lag_seconds") == expected


def test_quality_windows_stay_open_for_late_rows(
    spark, inbox, streams, drain, tmp_path
):
    monitor = ItemQualityMonitor(spark, str(tmp_path / "quality"))
    inbox.deliver(
        rows_by_table(
            items=[
                item_row(1, 1, file=timestamped_filename("20240301_055959")),
                item_row(2, 1, file=timestamped_filename("20250301_060000")),
            ]
        )
    )
    drain(lambda schedule: monitor.start(streams[ITEMS], schedule))
    invalid_item = item_row(
        None, 1, quantity=-1, price=None, file=timestamped_filename("20240301_000000")
    )
    inbox.deliver(
        rows_by_table(items=[invalid_item, item_row(3, 1, file="unstamped.csv")])
    )
    drain(lambda schedule: monitor.start(streams[ITEMS], schedule), with_failure=True)
    expected = [
        ("", 1, 0, 0, 0),
        ("20240301_000000", 2, 1, 1, 1),
        ("20250301_060000", 1, 0, 0, 0),
    ]
    assert values(monitor.read()) == expected


def test_order_update_clears_stalled_flag_and_stale_update_does_not_restore_it(
    spark, inbox, streams, drain, tmp_path
):
    monitor = StalledOrdersMonitor(spark, str(tmp_path / "stalled"))
    first_file = timestamped_filename("20240301_000000")
    second_file = timestamped_filename("20240301_000001")
    latest_file = timestamped_filename("20240304_000000")
    pending_orders = [
        order_row(order_id, 1, "PENDING", file=first_file) for order_id in (1, 2, 3, 4)
    ]
    inbox.deliver(
        rows_by_table(
            orders=[
                *pending_orders[:3],
                order_row(4, 1, file=latest_file),
                order_row(5, 1, "PENDING", file=second_file),
            ]
        )
    )
    drain(lambda schedule: monitor.start(streams[ORDERS], schedule))
    assert values(monitor.read(), "order_id") == [1, 2, 3]

    inbox.deliver(
        rows_by_table(
            orders=[
                order_row(2, 1, file=second_file),
                order_row(3, 1, None, file=first_file),
                pending_orders[3],
            ]
        )
    )
    drain(lambda schedule: monitor.start(streams[ORDERS], schedule), with_failure=True)
    assert values(monitor.read()) == [(1, "20240301_000000", 72)]

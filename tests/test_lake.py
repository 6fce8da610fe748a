"""Test batch jobs across multiple runs: new batches, late-arriving files, failures and reruns."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from smeltery import Lake, Settings
from smeltery.cli import main
from smeltery.plans import silver
from smeltery.plans.gold import GoldReport
from smeltery.plans.lake import Backlog
from smeltery.queries.statements import statement
from smeltery.settings import GoldRules, SilverRules
from smeltery.sinks.layers import SilverLayer
from smeltery.sinks.ledger import Ledger
from smeltery.sinks.partitioned import PartitionedTable
from smeltery.tables import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, TABLE_NAMES, TABLES
from tests import awkward_data
from tests.comparison import assert_matches_sql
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
    corrupt_files,
    values,
)


@pytest.fixture
def open_lake(spark, inbox, tmp_path):
    def create_lake(**options):
        paths = {
            f"{layer}_path": str(tmp_path / layer)
            for layer in ("bronze", "silver", "gold")
        }
        return Lake(
            spark, Settings(inbox.path, raw_format="parquet", **{**paths, **options})
        )

    return create_lake


def test_writes_only_pending_batches_and_rerun_is_noop(open_lake, inbox, tmp_path):
    inbox.deliver(single_sale_rows(1, batch=DAY_2))
    open_lake().run()
    mtimes_before = get_file_mtimes(tmp_path)
    assert open_lake().run().idle
    assert get_file_mtimes(tmp_path) == mtimes_before

    inbox.deliver(single_sale_rows(2, batch=DAY_1))
    report = open_lake().run()
    assert report.bronze == report.silver == dict.fromkeys(TABLE_NAMES, [DAY_1])
    assert report.gold.batches == [DAY_1]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert values(open_lake().gold.read(), "batch", "order_id") == [
        (DAY_1, 2),
        (DAY_2, 1),
    ]


def test_late_corrections_remove_stale_rows_and_partitions(
    spark, open_lake, inbox, tmp_path
):
    lake = open_lake(csv_path=str(tmp_path / "csv"))
    inbox.deliver(
        single_sale_rows(1, "CA"), rows_by_table(items=[item_row(2, 1, quantity=-1)])
    )
    lake.run()
    assert values(lake.silver.quarantine(ITEMS).read(), "order_item_id", "reason") == [
        (2, "negative_quantity")
    ]

    inbox.deliver(
        rows_by_table(
            [customer_row(1, "TX", file=EVENING)], items=[item_row(2, 1, file=EVENING)]
        )
    )
    assert lake.run().exported == [DAY_1]
    assert lake.silver.quarantine(ITEMS).read().count() == 0
    for facts_df in (
        spark.read.parquet(str(tmp_path / "gold/table=fact_sales")),
        lake.gold.read(),
        lake.export.read(),
    ):
        assert values(facts_df, "state", "order_count") == [("TX", 2)]
    assert not list(tmp_path.glob("silver/table=*_quarantine/batch=*"))
    assert [
        folder.name for folder in tmp_path.glob("gold/table=fact_sales/batch=*/*")
    ] == ["state=TX"]
    assert [folder.name for folder in tmp_path.glob("csv/fact_sales/[!_]*")] == ["TX"]


@pytest.mark.parametrize(
    "options", [{}, {"bronze_path": None}], ids=["with bronze", "without"]
)
def test_replaced_file_is_reloaded_and_removed_parent_creates_orphans(
    open_lake, inbox, options
):
    lake = open_lake(**options)
    inbox.deliver(rows_by_table([customer_row(1, batch=DAY_2)], [order_row(1, 1)]))
    lake.run()
    file = max(
        Path(inbox.path, "raw_customers.parquet").iterdir(),
        key=lambda path: path.stat().st_size,
    )
    pq.write_table(
        awkward_data.arrow_table(
            CUSTOMERS.delivered_types, [customer_row(2, batch=DAY_2)]
        ),
        file,
    )
    assert lake.run().silver == {CUSTOMERS.name: [DAY_2], ORDERS.name: [DAY_1]}
    assert values(lake.silver.orphans(ORDERS).read(), "order_id") == [1]


def test_batch_discovery_does_not_reopen_known_files(open_lake, inbox):
    inbox.deliver(single_sale_rows(1))
    open_lake().run()
    corrupt_files(Path(inbox.path).glob("*/*.parquet"))
    assert open_lake().run().idle
    inbox.deliver(single_sale_rows(2, batch=DAY_2))
    assert open_lake().backlog().bronze == dict.fromkeys(TABLE_NAMES, [DAY_2])


def test_mixed_batch_inputs_produce_one_bronze_file_per_batch(open_lake, inbox):
    inbox.deliver(
        *(
            rows_by_table(
                items=[item_row(n, 1, batch=batch) for batch in (DAY_1, DAY_2, DAY_3)]
            )
            for n in range(16)
        )
    )
    lake = open_lake()
    lake.load_bronze([ITEMS])
    assert len(lake.bronze.read(ITEMS).inputFiles()) == 3


def test_late_arriving_customer_resolves_orphans_in_earlier_batches(open_lake, inbox):
    lake = open_lake(bronze_path=None)
    inbox.deliver(
        {**single_sale_rows(1), CUSTOMERS: []},
        {**single_sale_rows(2, batch=DAY_2), CUSTOMERS: []},
    )
    assert lake.run().gold.skipped == [DAY_1, DAY_2]

    inbox.deliver(rows_by_table([customer_row(1, batch=DAY_3)]))
    assert lake.run().silver == {CUSTOMERS.name: [DAY_3], ORDERS.name: [DAY_1]}
    assert values(lake.gold.read(), "order_id", "state") == [(1, "Unknown")]
    assert values(lake.silver.orphans(ORDERS).read(), "order_id") == [2]
    assert lake.run().idle


def test_out_of_order_incremental_loads_match_full_load(open_lake, inbox, awkward_dir):
    lake = open_lake()
    rows = awkward_data.generate_tables(seed=1)
    rng = random.Random(0)
    run_by_file = {
        table: {row[-2:]: rng.randrange(3) for row in rows[table.name]}
        for table in TABLES
    }
    for run in range(3):
        inbox.deliver(
            {
                table: [
                    row
                    for row in rows[table.name]
                    if run_by_file[table][row[-2:]] == run
                ]
                for table in TABLES
            }
        )
        lake.run()
    assert_matches_sql(lake.gold.read(), awkward_dir, statement("fact_sales"))
    assert_matches_sql(
        lake.silver.read(ITEMS), awkward_dir, statement("silver_order_items")
    )
    assert_matches_sql(
        lake.silver.quarantine(ITEMS).read(),
        awkward_dir,
        statement("quarantine_order_items"),
    )


@pytest.mark.parametrize("layer", ["bronze", "silver", "gold"])
def test_recovers_from_failure_between_write_and_ledger_commit(
    open_lake, inbox, tmp_path, monkeypatch, layer
):
    def fail_commit_for_layer(ledger, versions, original_record=Ledger.record):
        if ledger.file.folder.uri.startswith(str(tmp_path / layer)):
            raise OSError("stopped")
        original_record(ledger, versions)

    inbox.deliver(single_sale_rows(1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Ledger, "record", fail_commit_for_layer)
        open_lake().run()
    assert open_lake().gold.read().count() == 0

    report = open_lake().run()
    assert (bool(report.bronze), bool(report.silver)) == (
        layer == "bronze",
        layer != "gold",
    )
    assert values(open_lake().gold.read(), "order_id", "order_count") == [(1, 1)]


def test_table_failure_fails_job_and_retry_resolves_orphans(
    open_lake, inbox, monkeypatch
):
    def fail_on_orders(layer, table, *args, original_replace=SilverLayer.replace):
        if table == ORDERS:
            raise OSError("disk full")
        original_replace(layer, table, *args)

    lake = open_lake(bronze_path=None)
    inbox.deliver(rows_by_table(orders=[order_row(1, 1)]))
    lake.refine_silver()
    inbox.deliver(rows_by_table([customer_row(1, batch=DAY_2)]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(SilverLayer, "replace", fail_on_orders)
        lake.refine_silver()
    assert lake.refine_silver() == {ORDERS.name: [DAY_1]}
    assert values(lake.silver.read(ORDERS), "order_id") == [1]


def test_backlog_resumes_after_last_completed_step(
    open_lake, inbox, tmp_path, monkeypatch
):
    def fail_on_last_batch(
        layer, table, df, batches, original_replace=SilverLayer.replace
    ):
        if DAY_3 in batches:
            raise OSError("disk full")
        original_replace(layer, table, df, batches)

    lake = open_lake(batches_per_step=2, csv_path=str(tmp_path / "csv"))
    inbox.deliver(
        single_sale_rows(1, batch=DAY_1),
        single_sale_rows(2, batch=DAY_2),
        single_sale_rows(3, None, DAY_3),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(SilverLayer, "replace", fail_on_last_batch)
        lake.run()
    report = lake.run()
    assert report.silver == dict.fromkeys(TABLE_NAMES, [DAY_3])
    assert report.gold == GoldReport([DAY_1, DAY_2, DAY_3], [], 3, 3, 1, 0)
    assert values(lake.export.read(), "order_id") == [1, 2, 3]


def test_gold_retains_facts_while_silver_table_is_incomplete(open_lake, inbox):
    lake = open_lake(bronze_path=None)
    inbox.deliver(single_sale_rows(1))
    lake.run()
    lake.silver.ledger(ITEMS).reopen([DAY_1])
    assert lake.build_gold().batches == []
    assert values(lake.gold.read(), "order_id") == [1]
    assert lake.run().gold.batches == [DAY_1]


def test_task_retries_do_not_duplicate_rows(spark, tmp_path):
    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(0, 60_000, 1, 2).mapInArrow(
        yield_then_fail_first_attempt, "id bigint"
    )
    table = PartitionedTable(spark, str(tmp_path), {"id": "bigint", "batch": "string"})
    table.replace(df.withColumn("batch", F.lit(DAY_1)), [DAY_1])
    assert values(table.read(), "id") == list(range(60_000))


def test_gold_reports_counts_and_completes_batches_without_sales(
    open_lake, inbox, caplog
):
    lake = open_lake(
        bronze_path=None, gold_rules=GoldRules(("CA", "FL"), default_state="Nowhere")
    )
    inbox.deliver(
        single_sale_rows(1, "CA"),
        single_sale_rows(2, ""),
        single_sale_rows(3, "N/Y"),
        {**single_sale_rows(4, batch=DAY_2), PRODUCTS: []},
    )
    assert lake.run().gold == GoldReport([DAY_1, DAY_2], [DAY_2], 3, 3, 1, 1)
    assert values(lake.gold.read(), "state") == ["CA", "N/Y", "Nowhere"]
    assert "1 facts have a state outside" in caplog.text
    assert lake.run().idle


@pytest.mark.parametrize(("configured", "silent"), [((), "TX"), (("CA", "WA"), "WA")])
def test_gold_records_expected_states_without_sales(
    open_lake, inbox, caplog, configured, silent
):
    lake = open_lake(
        bronze_path=None, gold_rules=GoldRules(configured, record_completeness=True)
    )
    inbox.deliver(single_sale_rows(1, "CA"), rows_by_table([customer_row(2, "TX")]))
    lake.run()
    assert values(lake.gold.completeness.read(), "state", "status") == [
        ("CA", "written"),
        (silent, "no_sales"),
    ]
    assert f"no sales in the expected states ['{silent}']" in caplog.text


def test_quarantine_creates_partitions_only_for_batches_with_invalid_rows(
    open_lake, inbox, tmp_path
):
    inbox.deliver(
        single_sale_rows(1),
        rows_by_table(items=[item_row(2, 1, quantity=-1, batch=DAY_2)]),
    )
    open_lake(bronze_path=None).refine_silver([ITEMS])
    assert [
        path.name for path in tmp_path.glob("silver/table=*_quarantine/batch=*")
    ] == [f"batch={DAY_2}"]


def test_optional_silver_rules(open_lake, inbox):
    lake = open_lake(
        bronze_path=None,
        silver_rules=SilverRules(standardize=True, dedupe_backlog=True),
    )
    inbox.deliver(
        rows_by_table([customer_row(1, "CA"), customer_row(1, " tx ", DAY_2)])
    )
    lake.refine_silver([CUSTOMERS])
    assert values(lake.silver.read(CUSTOMERS), "batch", "state") == [(DAY_2, "TX")]


def test_daily_replay_requires_parent_in_same_or_earlier_batch(open_lake, inbox):
    lake = open_lake(bronze_path=None, silver_rules=SilverRules(replay_daily=True))
    inbox.deliver(rows_by_table(orders=[order_row(1, 1, batch=DAY_2)]))
    steps = [
        ([], ["unknown_parent"]),
        ([customer_row(1, batch=DAY_3)], ["later_parent"]),
        ([customer_row(1)], []),
    ]
    for customers, expected_reasons in steps:
        inbox.deliver(rows_by_table(customers))
        lake.refine_silver([ORDERS])
        assert values(lake.silver.orphans(ORDERS).read(), "reason") == expected_reasons
    assert values(lake.silver.read(ORDERS), "order_id") == [1]


@pytest.mark.parametrize("max_keys", [0, 100], ids=["too many keys", "keys broadcast"])
@pytest.mark.parametrize("replay_daily", [False, True])
def test_incremental_run_looks_up_parents_across_all_batches(
    open_lake, inbox, monkeypatch, replay_daily, max_keys
):
    monkeypatch.setattr(silver, "MAX_BROADCAST_KEYS", max_keys)
    lake = open_lake(
        bronze_path=None, silver_rules=SilverRules(replay_daily=replay_daily)
    )
    historical_batches = [f"2024-02-{day}" for day in range(10, 25)]
    customers = [
        customer_row(1, batch=DAY_1),
        customer_row(1, batch=DAY_3),
        customer_row(2, batch=DAY_2),
        customer_row(3, batch=DAY_3),
    ]
    orders = [order_row(i, i, batch=DAY_2) for i in (1, 2, 3, 4)] + [
        order_row(5, None, batch=DAY_2)
    ]
    inbox.deliver(
        rows_by_table(
            customers,
            orders + [order_row(0, 1, batch=batch) for batch in historical_batches],
        )
    )
    assert lake.silver_job(ORDERS).run(skip=historical_batches) == [DAY_2]
    expected_orphans = [(3, "later_parent")] * replay_daily + [
        (4, "unknown_parent"),
        (5, "null_parent"),
    ]
    assert (
        values(lake.silver.orphans(ORDERS).read(), "order_id", "reason")
        == expected_orphans
    )
    assert values(lake.silver.read(ORDERS), "order_id") == (
        [1, 2] if replay_daily else [1, 2, 3]
    )


def test_jobs_log_row_counts_by_outcome(open_lake, inbox, caplog):
    caplog.set_level("INFO", "smeltery")
    items = [
        item_row(1, 1),
        item_row(1, 1),
        item_row(2, 1),
        item_row(3, 1),
        item_row(4, 1, quantity=-1),
        item_row(5, 9),
        item_row(6, None),
    ]
    inbox.deliver(
        rows_by_table(
            [customer_row(None)], [order_row(1, 1)], [*items, item_row(None, 1)]
        )
    )
    open_lake().run()
    assert "raw_order_items: loaded 8 rows, 1 without a key" in caplog.text
    assert "raw_order_items: wrote 3 cleaned, 1 quarantined, 2 orphaned" in caplog.text
    assert "raw_customers: no row has a customer_id of type bigint" in caplog.text


def test_backlog_reports_pending_batches_per_layer(open_lake, inbox, tmp_path):
    lake = open_lake()
    all_tables_pending = dict.fromkeys(TABLE_NAMES, [DAY_1])
    inbox.deliver(single_sale_rows(1))
    mtimes_before = get_file_mtimes(tmp_path)
    assert lake.backlog() == Backlog(all_tables_pending, {}, [], [])
    assert get_file_mtimes(tmp_path) == mtimes_before
    lake.load_bronze()
    assert lake.backlog() == Backlog({}, all_tables_pending, [], [])
    lake.refine_silver()
    assert lake.backlog() == Backlog({}, {}, [DAY_1], [])


def test_history_tables_are_updated_on_each_run(open_lake, inbox, tmp_path):
    lake = open_lake(history_path=str(tmp_path / "history"))
    inbox.deliver(single_sale_rows(1), single_sale_rows(2))
    assert lake.run().history == dict.fromkeys(lake.history, [DAY_1])

    inbox.deliver(
        rows_by_table(
            [customer_row(1, "TX", DAY_2)], [order_row(2, 2, "CANCELLED", DAY_2)]
        )
    )
    lake.load_bronze()
    assert (
        lake.backlog().history
        == lake.run().history
        == dict.fromkeys(lake.history, [DAY_2])
    )
    assert values(lake.history["current_customers"].read(), "customer_id", "state") == [
        (1, "TX"),
        (2, "CA"),
    ]
    assert values(lake.history["active_orders"].read(), "order_id") == [1]
    assert values(lake.history["address_history"].read(), "valid_to") == [
        DAY_2,
        None,
        None,
    ]
    assert lake.run().idle


def test_redo_applies_changed_rules_only_to_specified_batches(open_lake, inbox):
    inbox.deliver(single_sale_rows(1, "ca"), single_sale_rows(2, "ca", DAY_2))
    open_lake().run()
    lake = open_lake(silver_rules=SilverRules(standardize=True))
    assert lake.redo([DAY_2, "never delivered"]).gold.batches == [DAY_2]
    assert values(lake.gold.read(), "batch", "state") == [(DAY_1, "ca"), (DAY_2, "CA")]


def test_files_with_schema_drift_are_loaded_with_warning(open_lake, inbox, caplog):
    (file,) = Path(inbox.path, "raw_products.parquet").iterdir()
    pq.write_table(
        pa.table(
            {
                "batch": [DAY_1],
                "colour": ["red"],
                "product_id": [1],
                "file_name": ["p.csv"],
            }
        ),
        file,
    )
    lake = open_lake()
    lake.load_bronze([PRODUCTS])
    assert values(lake.bronze.read(PRODUCTS)) == [(1, None, None, None, "", DAY_1)]
    assert "lack the columns ['category', 'price', 'product_name']" in caplog.text
    assert "extra columns ['colour']" in caplog.text


def test_cli_runs_jobs_from_settings_file(spark, inbox, tmp_path, capsys):
    inbox.deliver(single_sale_rows(1))
    layer_settings = {
        layer: {f"{layer}_path": str(tmp_path / layer)} for layer in ("silver", "gold")
    }
    settings_file = tmp_path / "settings.json"
    settings_file.write_text(
        json.dumps(
            {"raw": {"raw_path": inbox.path, "format": "parquet"}, **layer_settings}
        )
    )
    main(["silver", str(settings_file)], spark)
    assert json.loads(capsys.readouterr().out) == dict.fromkeys(TABLE_NAMES, [DAY_1])
    main(["run", str(settings_file)], spark)
    assert json.loads(capsys.readouterr().out)["gold"]["n_facts"] == 1


def test_cli_lists_queries_and_writes_results(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert "pending_batches" in capsys.readouterr().out
    main(
        ["query", "pending_batches", small_dir, "--output", str(tmp_path / "out")],
        spark,
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        small_dir,
        statement("pending_batches"),
    )

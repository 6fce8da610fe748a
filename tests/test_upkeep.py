"""Tests for bronze compaction, file rollback, customer erasure and failure recovery. All personal data is fictional."""

import json

import pyarrow.parquet as pq
import pytest

from smeltery import Lake, Settings
from smeltery.cli import main
from smeltery.plans.withdrawals import erase_customers, roll_back_files
from smeltery.settings import BronzeRules
from smeltery.sinks.partitioned import PartitionedTable
from smeltery.tables import CUSTOMERS, ITEMS, ORDERS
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
    write_text_file,
    corrupt_files,
    values,
)


@pytest.fixture
def paths(tmp_path):
    return {
        f"{name}_path": str(tmp_path / "lake" / name)
        for name in ("bronze", "silver", "gold", "csv", "history")
    }


@pytest.fixture
def fragmented(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), {"payload": "bigint", "batch": "string"}
    )
    ids_df = spark.range(0, 50_000, 1, 20)
    table.append(
        ids_df.selectExpr(
            "xxhash64(id) AS payload", "if(id % 99 = 0, 'a', 'b') AS batch"
        )
    )
    return table


def read_all_data_files(root_dir):
    """Return the contents of all Parquet and CSV files under a directory, including hidden ones, as one string."""
    tables = [
        str(pq.ParquetFile(file).read().to_pylist())
        for file in root_dir.rglob("*.parquet")
    ]
    return " ".join(tables + [file.read_text() for file in root_dir.rglob("*.csv")])


def test_compaction_derives_file_count_from_target_size_and_is_idempotent(
    fragmented, tmp_path
):
    original_rows = values(fragmented.read())
    assert fragmented.compact(file_bytes=150_000) == ["a", "b"]
    assert values(fragmented.file_sizes(), "batch", "n_files") == [("a", 1), ("b", 3)]
    assert len(list(tmp_path.rglob("*.parquet"))) == 4
    assert values(fragmented.read()) == original_rows
    mtimes = get_file_mtimes(tmp_path)
    assert (
        fragmented.compact(file_bytes=150_000) == []
        and get_file_mtimes(tmp_path) == mtimes
    )


def test_compaction_interrupted_during_overwrite_loses_no_data(
    fragmented, tmp_path, monkeypatch
):
    def fail_during_overwrite(table, df, partitions):
        corrupt_files(tmp_path.glob("batch=a/*.parquet"))
        raise OSError("stopped")

    original_rows = values(fragmented.read())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(PartitionedTable, "_replace", fail_during_overwrite)
        fragmented.compact()
    assert values(fragmented.read()) == original_rows
    fragmented.compact()
    assert values(fragmented.read()) == original_rows
    assert values(fragmented.file_sizes(), "n_files") == [1, 1]


def test_file_rollback_reverts_changes_and_persists_across_runs(
    spark, inbox, paths, tmp_path
):
    lake = Lake(spark, Settings(inbox.path, raw_format="parquet", **paths))
    rows_to_roll_back = [
        customer_row(1, "TX", file=EVENING),
        customer_row(2, batch=DAY_3, file=EVENING),
    ]
    inbox.deliver(
        single_sale_rows(1),
        {**single_sale_rows(2, batch=DAY_2), CUSTOMERS: []},
        single_sale_rows(3, batch="other"),
    )
    inbox.deliver(
        rows_by_table(
            rows_to_roll_back, items=[item_row(9, 1, quantity=-1, file=EVENING)]
        )
    )
    lake.run()
    unaffected_mtimes = {
        file: mtime
        for file, mtime in get_file_mtimes(tmp_path / "lake").items()
        if "other" in file
    }

    assert roll_back_files(lake, ["20240301_20"]) == {
        CUSTOMERS.name: [DAY_1, DAY_3],
        ITEMS.name: [DAY_1],
    }
    assert values(lake.export.read(), "order_id", "state") == [(1, "CA"), (3, "CA")]
    assert values(lake.silver.orphans(ORDERS).read(), "order_id") == [2]
    assert values(lake.history["current_customers"].read(), "customer_id", "state") == [
        (1, "CA"),
        (3, "CA"),
    ]
    assert (
        lake.bronze.stored(CUSTOMERS).parts()
        == lake.gold.stored.parts()
        == {DAY_1, "other"}
    )
    assert not lake.silver.quarantine(ITEMS).parts()
    mtimes = get_file_mtimes(tmp_path / "lake")
    assert unaffected_mtimes.items() <= mtimes.items()
    assert (
        roll_back_files(lake, ["20240301_20"]) == {}
        and get_file_mtimes(tmp_path / "lake") == mtimes
    )

    inbox.deliver(rows_by_table([customer_row(4)]))
    assert lake.load_bronze() == {CUSTOMERS.name: [DAY_1]}
    assert values(lake.bronze.read(CUSTOMERS, [DAY_1]), "customer_id", "state") == [
        (1, "CA"),
        (4, "CA"),
    ]


def test_file_rollback_applies_to_bronze_extra_values_and_bad_records(
    spark, paths, tmp_path
):
    rules = BronzeRules(quarantine_bad_cells=True, keep_extra_values=True)
    lake = Lake(spark, Settings(str(tmp_path / "raw"), bronze_rules=rules, **paths))
    for filename, value in (("kept.csv", "few"), (EVENING, "many")):
        write_text_file(
            tmp_path,
            f"raw/raw_order_items/{DAY_1}/{filename}",
            f"order_item_id,quantity,note\n1,{value},{value}\n",
        )
    lake.load_bronze([ITEMS])
    roll_back_files(lake, ["20240301"])
    assert values(lake.bronze.extra_values(ITEMS).read(), "raw_value") == ["few"]
    assert values(lake.bronze.bad_records(ITEMS).read(), "cells") == [
        ["1", "few", "few"]
    ]


def test_erased_pii_is_removed_from_all_lake_files_and_not_reingested(
    spark, paths, tmp_path
):
    rules = BronzeRules(keep_extra_values=True, carry_extra_columns=True)
    lake = Lake(
        spark,
        Settings(str(tmp_path / "raw"), bronze_rules=rules, star_schema=True, **paths),
    )
    customers_csv = "customer_id,full_name,city,state,note\n1,Secret Sam,Secretville,{},Secret wish\n2,Plain Pat,Oak,CA,\n"
    csv_by_table = {
        "raw_customers": customers_csv.format("TX"),
        "raw_orders": "order_id,customer_id,order_status\n1,1,SHIPPED\n2,2,SHIPPED\n",
        "raw_order_items": "order_item_id,order_id,product_id,quantity,unit_price\n1,1,1,1,5\n2,2,1,1,7\n",
        "raw_products": "product_id\n1\n",
    }
    for table_name, content in csv_by_table.items():
        write_text_file(tmp_path, f"raw/{table_name}/{DAY_1}/first.csv", content)
    lake.run()
    write_text_file(
        tmp_path, f"raw/raw_customers/{DAY_1}/{EVENING}", customers_csv.format("WA")
    )
    lake.run()
    assert "Secret" in read_all_data_files(
        tmp_path / "lake/gold/table=fact_sales/_superseded"
    )

    customer_ids_df = spark.sql("SELECT 1L AS customer_id")
    erase_customers(lake, customer_ids_df)
    assert "Secret" not in read_all_data_files(tmp_path / "lake")
    exported_rows = values(lake.export.read(), "order_total", "state", "customer_name")
    assert exported_rows == [(5, "WA", None), (7, "CA", "Plain Pat")]
    mtimes = get_file_mtimes(tmp_path / "lake")
    erase_customers(lake, customer_ids_df)
    assert lake.run().idle and get_file_mtimes(tmp_path / "lake") == mtimes

    write_text_file(tmp_path, f"raw/raw_customers/{DAY_1}/late.csv", "customer_id\n3\n")
    assert lake.load_bronze([CUSTOMERS]) == {CUSTOMERS.name: [DAY_1]}
    assert "Secret" not in read_all_data_files(tmp_path / "lake")


def test_cli_runs_maintenance_commands(spark, inbox, tmp_path, capsys):
    inbox.deliver(
        rows_by_table(
            [
                customer_row(1),
                customer_row(2, batch=DAY_2),
                customer_row(3, batch=DAY_2, file=EVENING),
            ]
        )
    )
    layers = {
        layer: {f"{layer}_path": str(tmp_path / layer)}
        for layer in ("bronze", "silver", "gold")
    }
    write_text_file(
        tmp_path,
        "settings.json",
        json.dumps({"raw": {"raw_path": inbox.path, "format": "parquet"}, **layers}),
    )
    settings_path = str(tmp_path / "settings.json")
    for command, *args in (
        ["bronze"],
        ["erase", "--inactive", "1"],
        ["recall", "20240301_2"],
        ["compact"],
        ["audit"],
    ):
        main([command, settings_path, *args], spark)
    assert "n_unloaded_files" in capsys.readouterr().out
    customers_df = Lake.from_file(spark, settings_path).silver.read(CUSTOMERS)
    assert values(customers_df, "customer_id", "full_name") == [(1, None), (2, "Ann")]

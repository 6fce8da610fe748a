"""Tests for schema drift (undeclared columns) and type inference."""

import json
import re
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from smeltery import Lake, Settings
from smeltery.audits.lake import stored_extra_cells
from smeltery.cli import main
from smeltery.queries.inputs import CSV_FILE_TABLE
from smeltery.settings import BronzeRules
from smeltery.sources.csv_table import FILE_TABLE_TYPES
from smeltery.tables import PRODUCTS
from tests.awkward_data import arrow_table
from tests.rows import DAY_1, DAY_2, write_text_file, values

MIXED_TYPE_CSVS = {
    "raw_customers": "customer_id,city,state\nC-1,10115,CA\n2,75001,TX\n,,\n",
    "raw_orders": "order_id,order_date,customer_id,order_status\n1,2024-03-10 02:30:00,C-1,NEW\n2,2024-03-01,C-9,NEW\n",
    "raw_order_items": (
        "order_item_id,order_id,product_id,quantity,unit_price\n"
        f"{10**20},1,5,2,1.25\n2,1,5,many,1\n3,1,5,-1.5,1\n4,O-7,5,1,1\n"
    ),
    "raw_products": f"product_id,category\n5,true\n{2**40},FALSE\n",
}


def is_negative(text):
    return bool(re.fullmatch(r"-[0-9]+(\.[0-9]+)?", text or "")) and float(text) < 0


def is_bigint(text):
    return bool(re.fullmatch("-?[0-9]+", text)) and -(2**63) <= int(text) < 2**63


@pytest.fixture
def odd_files(tmp_path):
    rows = [
        (f"Raw/{name}/{DAY_1}/a.csv", datetime(2024, 3, 1), content)
        for name, content in MIXED_TYPE_CSVS.items()
    ]
    pq.write_table(arrow_table(FILE_TABLE_TYPES, rows), tmp_path / CSV_FILE_TABLE)
    return str(tmp_path)


def test_pipeline_runs_to_gold_with_inferred_settings(
    spark, odd_files, tmp_path, capsys
):
    config = {
        layer: {f"{layer}_path": str(tmp_path / layer)}
        for layer in ("bronze", "silver", "gold")
    }
    config["raw"] = {"raw_path": f"{odd_files}/{CSV_FILE_TABLE}", "format": "csv_table"}
    write_text_file(tmp_path, "settings.json", json.dumps(config))
    main(["infer", str(tmp_path / "settings.json")], spark)
    lake = Lake(spark, Settings.from_dict(config | json.loads(capsys.readouterr().out)))
    lake.run()
    facts = values(
        lake.gold.read(),
        "customer_id",
        "customer_city",
        "order_date",
        "order_total",
        "order_count",
    )
    assert facts == [("C-1", "10115", "20240310", 2.5, 2)]


def test_new_columns_are_preserved_and_older_batches_stay_readable(spark, tmp_path):
    def run_to_silver(settings):
        lake = Lake(spark, settings)
        lake.load_bronze([PRODUCTS])
        lake.refine_silver([PRODUCTS])
        return lake

    defaults = Settings(
        **{
            f"{layer}_path": str(tmp_path / layer)
            for layer in ("raw", "bronze", "silver", "gold")
        }
    )
    write_text_file(tmp_path, f"raw/raw_products/{DAY_1}/a.csv", "product_id\n1\n")
    run_to_silver(defaults)
    write_text_file(
        tmp_path,
        f"raw/raw_products/{DAY_2}/a.csv",
        "size,product_id,Size\n,2,\n,2,L\n m ,2,L\n m ,2,L\ns,2,\n",
    )
    lake = run_to_silver(
        replace(
            defaults,
            bronze_rules=BronzeRules(carry_extra_columns=True, drop_copies=True),
        )
    )
    extra_cells = values(
        stored_extra_cells(lake), "row_key", "column_name", "raw_value"
    )
    assert extra_cells == [(1, None, None), (2, "Size", "L"), (2, "size", " m ")]

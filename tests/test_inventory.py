"""Tests for building a storage inventory from files on disk and running folder audits on it."""

import os
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from smeltery.audits.folders import fragmented_folders, layer_completion_times
from smeltery.cli import main
from smeltery.queries.progress import pending_batches, unfinished_writes
from smeltery.runtime import create_small_df
from smeltery.sources.inventory import list_store
from smeltery.sources.listing import LISTING_TYPES
from tests.rows import DAY_1, DAY_2, write_text_file, values

STORE_NAME = "café store"
FILE_CONTENTS = {
    "notes.txt": "é",
    f"Raw/raw_orders/{DAY_1}/a b%20+[x].csv": "order_id\n1\n",
    f"Raw/raw_orders/{DAY_2}/a.csv": "order_id\n",
    f"Bronze/raw_orders/{DAY_1}/raw_orders.csv/_SUCCESS": "",
    f"Gold/fact_sales/CA/{DAY_1}/_temporary/0/.part": "1",
}


@pytest.fixture
def store(tmp_path):
    for path, content in FILE_CONTENTS.items():
        write_text_file(tmp_path / STORE_NAME, path, content)
        os.utime(tmp_path / STORE_NAME / path, (0, 1710037800.25))
    return str(tmp_path / STORE_NAME)


def listing(spark, objects):
    return create_small_df(
        spark,
        LISTING_TYPES,
        [(path, size, datetime_at_hour(hour)) for path, size, hour in objects],
    )


def datetime_at_hour(hour):
    return datetime(2024, 3, 1, hour)


@pytest.mark.parametrize("shared_levels", [0, 3])
def test_list_store_returns_each_file_once_with_size_and_utc_mtime(
    spark, store, shared_levels
):
    expected = [
        (path, len(content.encode()), datetime(2024, 3, 10, 2, 30, 0, 250_000))
        for path, content in FILE_CONTENTS.items()
    ]
    assert values(list_store(spark, store, shared_levels)) == sorted(expected)


def test_list_store_accepts_relative_path(spark, store):
    assert values(list_store(spark, os.path.relpath(store)), "path") == sorted(
        FILE_CONTENTS
    )


def test_list_store_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(PythonException, match="FileNotFoundError"):
        list_store(spark, str(tmp_path / "misspelt")).collect()


def test_folder_audits_read_inventory_command_output(spark, store, tmp_path):
    tables_dir = str(tmp_path / "tables")
    main(["inventory", f"file://{store}/", tables_dir], spark)
    assert values(pending_batches(spark, tables_dir), "layer", "batch") == [
        ("Bronze", DAY_2),
        ("Silver", DAY_1),
    ]
    assert values(unfinished_writes(spark, tables_dir), "folder") == [
        f"Gold/fact_sales/CA/{DAY_1}/"
    ]


def test_gold_latency_spans_first_raw_file_to_last_state_partition(spark):
    objects = [
        ("Raw/raw_orders/a/", 0, 0),
        ("Raw/raw_orders/a/1.csv", 1, 2),
        ("Raw/raw_products/a/1.csv", 1, 1),
    ]
    objects += [
        ("Gold/fact_sales/CA/a/_SUCCESS", 0, 3),
        ("Gold/fact_sales/TX/a/_SUCCESS", 0, 4),
    ]
    objects += [("Raw/raw_orders/b/1.csv", 1, 5)]
    expected = [
        ("a", datetime_at_hour(1), None, None, datetime_at_hour(4), 3 * 3600),
        ("b", datetime_at_hour(5), None, None, None, None),
    ]
    assert values(layer_completion_times(listing(spark, objects))) == expected


def test_layer_completion_time_is_null_when_folder_is_incomplete_or_missing(spark):
    paths = [
        f"Raw/{table}/{batch}/1.csv"
        for table in ("raw_orders", "raw_products")
        for batch in "ab"
    ]
    paths += [
        f"Bronze/{folder}/t.csv/_SUCCESS"
        for folder in ("raw_orders/a", "raw_products/a", "raw_orders/b")
    ]
    paths += ["Gold/fact_sales/CA/a/_temporary/0", "Gold/fact_sales/TX/b/_SUCCESS"]
    completion_times_df = layer_completion_times(
        listing(spark, [(path, 1, 1) for path in paths]), expected_states=["CA"]
    )
    assert values(completion_times_df, "batch", "bronze_at", "gold_at") == [
        ("a", datetime_at_hour(1), None),
        ("b", None, None),
    ]


def test_fragmentation_audit_counts_only_data_files(spark):
    files_by_batch = {
        "small": (["1", "2", "3"], 10),
        "large": (["1", "2", "3"], 90),
        "marked": (["", "1", "_a/2", ".3"], 1),
    }
    objects = [
        (f"Bronze/raw_orders/{batch}/{name}", size, 0)
        for batch, (names, size) in files_by_batch.items()
        for name in names
    ]
    assert values(fragmented_folders(listing(spark, objects), 100)) == [
        ("Bronze/raw_orders/small/", 3, 30, 1)
    ]

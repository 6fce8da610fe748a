"""Tests for CSV file I/O: ingesting raw folders and exporting the gold layer."""

import csv
import gzip
import io
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from smeltery import Lake, Settings
from smeltery.audits.csv_files import build_file_manifest
from smeltery.operators.sales import FACT_TYPES
from smeltery.queries.inputs import CSV_FILE_TABLE, FolderInputs
from smeltery.queries.statements import statement
from smeltery.runtime import create_small_df
from smeltery.settings import BronzeRules
from smeltery.sinks.csv_export import CsvExport
from smeltery.sources.base import SchemaDriftError
from smeltery.sources.csv_folders import CHUNK_BYTES, CsvFolders
from smeltery.sources.csv_pieces import split_at_record_boundaries
from smeltery.sources.csv_table import CsvFileTable, parse_files, records
from smeltery.sources.listing import raw_files
from smeltery.tables import ITEMS, ORDERS, TABLES
from tests.awkward_data import BOM, TEXTS
from tests.comparison import assert_matches_sql
from tests.rows import (
    DAY_1,
    DAY_2,
    get_file_mtimes,
    count_spark_jobs,
    write_text_file,
    values,
)


def create_raw_layout(data_dir, root):
    for file in pq.read_table(Path(data_dir, CSV_FILE_TABLE)).to_pylist():
        write_text_file(root, file["path"], file["content"])
    return str(root / "Raw")


def fact_row(order_id, state="CA", batch=DAY_1, name="Ann"):
    return (
        order_id,
        1,
        name,
        "Oak",
        state,
        "20240301",
        "SHIPPED",
        Decimal("0.00"),
        1,
        state,
        batch,
    )


def drift(source, table):
    delivery = source.open(table)
    delivery.rows.collect()
    return delivery.drift()


@pytest.fixture
def open_lake(spark, tmp_path):
    def create_lake(**options):
        paths = {
            f"{layer}_path": str(tmp_path / layer)
            for layer in ("bronze", "silver", "gold")
        }
        return Lake(spark, Settings(str(tmp_path / "Raw"), **paths, **options))

    return create_lake


def test_parsed_records_match_python_csv_reader(spark, awkward_dir):
    files_df = raw_files(FolderInputs(spark, awkward_dir).csv_files())
    expected = []
    for path, content in values(files_df, "path", "content"):
        rows = [
            cells
            for cells in csv.reader(io.StringIO(content.removeprefix(BOM), newline=""))
            if cells
        ]
        expected += [
            (path, record_number, rows[0], cells)
            for record_number, cells in enumerate(rows)
            if record_number
        ]
    assert (
        values(
            records(parse_files(files_df)), "path", "record_number", "header", "cells"
        )
        == expected
    )


@pytest.mark.parametrize("piece_bytes", [1, 500], ids=["all in pieces", "mixed"])
@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_folder_source_matches_file_table_source(
    spark, awkward_dir, tmp_path, table, piece_bytes
):
    source = CsvFolders(
        spark, create_raw_layout(awkward_dir, tmp_path), piece_bytes=piece_bytes
    )
    assert_matches_sql(
        source.read(table),
        awkward_dir,
        statement(table.name.replace("raw_", "bronze_")),
    )
    assert drift(source, table) == drift(
        CsvFileTable(FolderInputs(spark, awkward_dir).csv_files), table
    )


@pytest.mark.parametrize("piece_bytes", [1, CHUNK_BYTES])
def test_multiline_headers_and_cells_are_preserved_for_any_chunk_size_and_compression(
    spark, tmp_path, piece_bytes
):
    content = '"my\nnote",order_id,order_status,order_date\nx,1,"line\r",a\r\n\rx,2,5" wide,"b\r\n\n""c"""\n,3,\r,'
    write_text_file(tmp_path, f"raw_orders/{DAY_1}/parts.csv/plain.csv", content)
    Path(tmp_path, f"raw_orders/{DAY_1}/parts.csv/packed.csv.gz").write_bytes(
        gzip.compress(content.encode())
    )
    orders_df = CsvFolders(spark, str(tmp_path), piece_bytes=piece_bytes).read(ORDERS)
    expected = [(1, "line\r", "a"), (2, '5" wide', 'b\r\n\n"c"'), (3, "\r", None)]
    assert values(orders_df, "order_id", "order_status", "order_date") == sorted(
        expected * 2
    )


def test_record_splitting_bounds_chunk_size_and_raises_on_unclosed_quote(monkeypatch):
    monkeypatch.setattr("smeltery.sources.csv_pieces.MAX_RECORD_BYTES", 100)
    assert (
        max(
            len(chunk.content)
            for chunk in split_at_record_boundaries([b"id\n", *[b'"a\nb"\n'] * 1000])
        )
        < 20
    )
    with pytest.raises(ValueError, match="quote left open"):
        list(split_at_record_boundaries([b'id\n"', *[b"a\n"] * 1000]))


def test_loads_paths_that_spark_treats_as_hidden(spark, tmp_path):
    write_text_file(tmp_path, "raw_orders/_resent/_orders.csv", "order_id\n1\n")
    source = CsvFolders(spark, str(tmp_path))
    assert list(source.versions(ORDERS)) == ["_resent"]
    assert values(build_file_manifest(source.files()), "status", "n_records") == [
        ("loaded", 1)
    ]


def test_schema_drift_reports_all_extra_columns_and_unparseable_keys(spark):
    keys = ["1", "O-1", ""] * 400
    rows = [
        (f"Raw/raw_orders/{DAY_1}/{n}.csv", f"order_id,extra_{n}\n{key},x")
        for n, key in enumerate(keys)
    ]
    schema_drift = drift(
        CsvFileTable(
            lambda: create_small_df(
                spark, {"path": "string", "content": "string"}, rows
            )
        ),
        ORDERS,
    )
    assert schema_drift == (
        set(ORDERS.attributes),
        {f"extra_{n}" for n in range(1200)},
        400,
    )


def test_backlog_with_reordered_headers_loads_without_file_names_in_query_plan(
    spark, tmp_path
):
    for file_index in range(40):
        header, row_template = (
            ("order_id,order_status", "{},new")
            if file_index < 20
            else ("order_status,order_id", "new,{}")
        )
        lines = (
            row_template.format(100 * file_index + offset) for offset in range(100)
        )
        write_text_file(
            tmp_path,
            f"raw_orders/day{file_index // 4}/export{file_index}.csv",
            "\n".join([header, *lines]),
        )
    orders_df = CsvFolders(spark, str(tmp_path), piece_bytes=100).read(ORDERS)
    assert values(orders_df, "order_id", "order_status") == [
        (order_id, "new") for order_id in range(4000)
    ]
    assert "export" not in orders_df._jdf.queryExecution().toString()


def test_bronze_compacts_small_files_into_one_per_batch(open_lake, tmp_path):
    for order_id in range(80):
        write_text_file(
            tmp_path,
            f"Raw/raw_orders/{[DAY_1, DAY_2][order_id % 2]}/{order_id}.csv",
            f"order_id\n{order_id}\n",
        )
    lake = open_lake()
    lake.load_bronze([ORDERS])
    assert values(lake.bronze.read(ORDERS), "order_id") == list(range(80))
    assert len(lake.bronze.read(ORDERS).inputFiles()) == 2


def test_reads_folder_of_plain_and_compressed_part_files(spark, tmp_path):
    folder = f"raw_orders/{DAY_1}/export_20240301_080000.csv"
    write_text_file(tmp_path, f"{folder}/part-0.csv", "order_id,customer_id\n1,5\n")
    write_text_file(tmp_path, f"{folder}/_SUCCESS", "")
    write_text_file(tmp_path, f"{folder}/_temporary/part-2.csv", "order_id\n9\n")
    Path(tmp_path, folder, "part-1.csv.gz").write_bytes(
        gzip.compress(b"customer_id,order_id\n6,2\n")
    )
    orders_df = CsvFolders(spark, str(tmp_path)).read(ORDERS)
    assert values(orders_df, "order_id", "customer_id") == [(1, 5), (2, 6)]
    assert values(orders_df.select("batch", "timestamp").distinct()) == [
        (DAY_1, "20240301_080000")
    ]


def test_large_file_of_single_line_records_is_split_across_partitions(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    lines = "".join(f'"a, b",{order_id}\r\n' for order_id in range(2000))
    write_text_file(
        tmp_path,
        f"raw_orders/{DAY_1}/large.csv",
        f"{BOM}order_status,order_id\r\n{lines}",
    )
    orders_df = CsvFolders(
        spark, str(tmp_path), single_line_records=True, piece_bytes=100
    ).read(ORDERS)
    assert values(orders_df, "order_id", "order_status") == [
        (order_id, "a, b") for order_id in range(2000)
    ]
    assert orders_df.select(F.spark_partition_id()).distinct().count() > 3


def test_batch_of_only_large_files_runs_all_data_quality_checks(
    open_lake, tmp_path, caplog
):
    lines = "".join(
        f"{order_id},{'x' * 1024},\n" for order_id in range(2 * CHUNK_BYTES // 1024)
    )
    write_text_file(
        tmp_path,
        f"Raw/raw_orders/{DAY_1}/large.csv",
        f"order_id,order_status,gift\n{lines}oops,,yes\n",
    )
    lake = open_lake(
        bronze_rules=BronzeRules(quarantine_bad_cells=True, keep_extra_values=True)
    )
    lake.load_bronze([ORDERS])
    assert values(lake.bronze.read(ORDERS), "order_id") == [
        *range(2 * CHUNK_BYTES // 1024),
        None,
    ]
    assert values(lake.bronze.bad_records(ORDERS).read(), "reason") == [
        "unreadable order_id"
    ]
    assert values(
        lake.bronze.extra_values(ORDERS).read(), "record_key", "raw_value"
    ) == [("oops", "yes")]
    assert "extra columns ['gift']" in caplog.text
    assert "order_id is no bigint in 1 records" in caplog.text


def test_pipeline_supports_schema_overrides_and_csv_layer_format(open_lake, tmp_path):
    csv_by_table = {
        "raw_customers": "customer_id,state,tier\nC-1,CA,gold\n",
        "raw_orders": "order_id,customer_id,order_status\nO-1,C-1,SHIPPED\n",
        "raw_order_items": "order_item_id,order_id,product_id,quantity,unit_price\n1,O-1,1,3,0.125\n2,O-1,1,-1,1\n",
        "raw_products": "product_id\n1\n",
    }
    for table_name, content in csv_by_table.items():
        write_text_file(tmp_path, f"Raw/{table_name}/{DAY_1}/file.csv", content)
    schema_overrides = {
        "raw_customers": {"customer_id": "string", "tier": "string"},
        "raw_orders": {"order_id": "string", "customer_id": "string"},
        "raw_order_items": {"order_id": "string", "unit_price": "decimal(10,3)"},
    }
    output_paths = {
        "csv_path": str(tmp_path / "gold"),
        "history_path": str(tmp_path / "history"),
    }
    lake = open_lake(columns=schema_overrides, layer_format="csv", **output_paths)
    lake.run()
    assert values(lake.history["current_customers"].read(), "customer_id", "tier") == [
        ("C-1", "gold")
    ]
    assert values(lake.silver.read(lake.tables["raw_customers"]), "tier") == ["gold"]
    assert values(
        lake.silver.quarantine(lake.tables["raw_order_items"]).read(), "order_item_id"
    ) == [2]
    assert values(lake.export.read(), "order_id", "customer_id", "order_total") == [
        ("O-1", "C-1", Decimal("0.375"))
    ]
    assert {
        file.suffix
        for layer in ("bronze", "silver")
        for file in tmp_path.glob(f"{layer}/*/*/part-*")
    } == {".csv"}


def test_strict_columns_rejects_batch_until_schema_drift_is_fixed(open_lake, tmp_path):
    lake = open_lake(bronze_rules=BronzeRules(strict_columns=True))
    path = f"Raw/raw_orders/{DAY_1}/file.csv"
    write_text_file(tmp_path, path, "order_id,coupon\n1,x\n")
    with pytest.raises(
        SchemaDriftError, match="lack the columns .* and have the extra columns"
    ):
        lake.load_bronze([ORDERS])
    assert lake.bronze.read(ORDERS).count() == 0

    write_text_file(tmp_path, path, ",".join(ORDERS.columns) + "\n2\n")
    lake.load_bronze([ORDERS])
    assert values(lake.bronze.read(ORDERS), "order_id") == [2]


def test_bronze_can_drop_duplicates_and_quarantine_malformed_values(
    open_lake, tmp_path
):
    lake = open_lake(
        bronze_rules=BronzeRules(drop_copies=True, quarantine_bad_cells=True)
    )
    write_text_file(
        tmp_path,
        f"Raw/raw_order_items/{DAY_1}/file.csv",
        "order_item_id,quantity\n1,1\n1,1\n2,two\n",
    )
    lake.load_bronze([ITEMS])
    assert values(lake.bronze.read(ITEMS), "order_item_id", "quantity") == [
        (1, 1),
        (2, None),
    ]
    assert values(lake.bronze.bad_records(ITEMS).read(), "cells", "reason") == [
        (["2", "two"], "unreadable quantity")
    ]


def test_bronze_can_retain_values_of_undeclared_columns(open_lake, tmp_path):
    lake = open_lake(
        bronze_rules=BronzeRules(keep_extra_values=True),
        columns={"raw_orders": {"coupon": "string"}},
    )
    write_text_file(
        tmp_path,
        f"Raw/raw_orders/{DAY_1}/file.csv",
        "gift,order_id,coupon,timestamp\nyes,1,x,noon\n,2,y,noon\n",
    )
    lake.load_bronze([ORDERS])
    extra_values_df = lake.bronze.extra_values(ORDERS).read()
    assert values(
        extra_values_df, "batch", "record_key", "column_name", "raw_value"
    ) == [(DAY_1, "1", "gift", "yes")]


def test_missing_table_folder_is_read_as_empty(spark, tmp_path):
    source = CsvFolders(spark, str(tmp_path))
    assert source.versions(ORDERS) == {}
    assert source.read(ORDERS).count() == 0


def test_export_writes_header_and_value_only_partition_folders(spark, tmp_path):
    CsvExport(spark, str(tmp_path)).write(
        create_small_df(spark, FACT_TYPES, [fact_row(1), fact_row(2, "N/Y")])
    )
    files = sorted(tmp_path.glob("fact_sales/*/*/*.csv"))
    assert [file.parts[-3:-1] for file in files] == [("CA", DAY_1), ("N%2FY", DAY_1)]
    header, row = csv.reader(files[0].read_text().splitlines())
    assert [*header, "state", "batch"] == list(FACT_TYPES)
    assert row == ["1", "1", "Ann", "Oak", "CA", "20240301", "SHIPPED", "0.00", "1"]


def test_export_round_trips_special_characters_in_data_and_partition_values(
    spark, tmp_path
):
    texts = [
        *filter(None, TEXTS),
        '"',
        '""',
        "\r",
        '\\"',
        "..",
        "_a",
        "%",
        "a=b",
        f"{BOM}a",
        "null",
        "a._COPYING_",
    ]
    facts_df = create_small_df(
        spark,
        FACT_TYPES,
        [fact_row(order_id, text, text, text) for order_id, text in enumerate(texts)],
    )
    export = CsvExport(spark, str(tmp_path))
    for _ in range(2):
        export.write(facts_df)
        assert values(export.read()) == values(facts_df)


def test_repeated_export_overwrites_only_affected_batches(spark, tmp_path):
    export = CsvExport(spark, str(tmp_path))
    export.write(
        create_small_df(
            spark,
            FACT_TYPES,
            [fact_row(1), fact_row(2, "TX"), fact_row(3, batch=DAY_2)],
        )
    )
    other_batch_mtimes = get_file_mtimes(tmp_path / "fact_sales/CA" / DAY_2)
    export.write(create_small_df(spark, FACT_TYPES, [fact_row(4), fact_row(2, "FL")]))
    assert values(export.read(), "order_id", "state") == [
        (2, "FL"),
        (3, "CA"),
        (4, "CA"),
    ]
    assert get_file_mtimes(tmp_path / "fact_sales/CA" / DAY_2) == other_batch_mtimes
    assert sorted(folder.name for folder in (tmp_path / "fact_sales").iterdir()) == [
        "CA",
        "FL",
    ]
    assert values(export.superseded.read(), "order_id", "state") == [
        (1, "CA"),
        (2, "TX"),
    ]


def test_repeated_export_does_not_run_one_spark_job_per_partition(spark, tmp_path):
    facts_df = create_small_df(
        spark, FACT_TYPES, [fact_row(n, f"S{n % 10}", f"B{n // 10}") for n in range(60)]
    )
    export = CsvExport(spark, str(tmp_path))
    assert (
        count_spark_jobs(spark, lambda: export.write(facts_df))
        == count_spark_jobs(spark, lambda: export.write(facts_df))
        <= 2
    )
    assert values(export.read()) == values(facts_df)

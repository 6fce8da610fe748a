"""Helpers for building source rows and inspecting test results. All customer and order data is synthetic."""

import os
import uuid
from decimal import Decimal
from pathlib import Path

from smeltery.runtime import create_small_df
from smeltery.sources.deliveries import with_file_timestamp
from smeltery.tables import CUSTOMERS, ITEMS, ORDERS, PRODUCTS

DAY_1 = "2024-03-01"
DAY_2 = "2024-03-02"
DAY_3 = "2024-03-03"
MORNING = "web_20240301_080000.csv"
EVENING = "web_20240301_200000.csv"


def customer_row(
    customer_id,
    state="CA",
    batch=DAY_1,
    file=MORNING,
    name="Ann",
    email=None,
    address="1 Elm",
    city="Oak",
):
    return (customer_id, name, email, address, city, state, batch, file)


def order_row(
    order_id,
    customer_id,
    status="SHIPPED",
    batch=DAY_1,
    file=MORNING,
    date=DAY_1,
    amount="10.00",
):
    return (
        order_id,
        date,
        customer_id,
        amount and Decimal(amount),
        status,
        batch,
        file,
    )


def item_row(
    item_id,
    order_id,
    product_id=1,
    quantity=1,
    batch=DAY_1,
    file=MORNING,
    price="10.00",
):
    return (
        item_id,
        order_id,
        product_id,
        quantity,
        price and Decimal(price),
        batch,
        file,
    )


def product_row(
    product_id, batch=DAY_1, file=MORNING, name="Rake", category="Garden", price="12.00"
):
    return (product_id, name, category, price and Decimal(price), batch, file)


def rows_by_table(customers=(), orders=(), items=(), products=()):
    """Return the source rows keyed by table."""
    return {
        CUSTOMERS: list(customers),
        ORDERS: list(orders),
        ITEMS: list(items),
        PRODUCTS: list(products),
    }


def single_sale_rows(record_id, state="CA", batch=DAY_1):
    """Return the rows for one sale: a customer, an order and an item that share ``record_id``, plus the product sold."""
    return rows_by_table(
        [customer_row(record_id, state, batch)],
        [order_row(record_id, record_id, batch=batch)],
        [item_row(record_id, record_id, batch=batch)],
        [product_row(1, batch)],
    )


def create_bronze_df(spark, table, rows):
    """Create a DataFrame with the table's bronze schema from source rows."""
    return with_file_timestamp(
        create_small_df(spark, table.delivered_types, rows), table
    )


def bronze(spark, source_rows):
    """Convert the output of :func:`rows_by_table` to bronze DataFrames keyed by table."""
    return {
        table: create_bronze_df(spark, table, table_rows)
        for table, table_rows in source_rows.items()
    }


def values(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls last. Return scalars if one column is given."""
    rows = sorted(
        map(tuple, df.select(*(columns or "*")).collect()),
        key=lambda row: [(v is None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_file_mtimes(directory):
    """Map every file under a directory to its modification time, so tests can detect writes."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def count_spark_jobs(spark, action):
    """Call ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def corrupt_files(files):
    """Overwrite files with zeros, preserving size and timestamps, so that reading one fails the test."""
    for file in files:
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def write_text_file(root, path, content):
    """Write a text file without newline translation, creating parent directories as needed."""
    file = Path(root, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content.encode())

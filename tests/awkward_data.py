"""Small input tables sampled from pools of edge-case values.

All data is synthetic, including the malformed text and email addresses. Keys are drawn from small
pools so that duplicates, ties and orphaned rows are common.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from smeltery.settings import TRADING_STATES
from smeltery.sources.csv_table import FILE_TABLE_TYPES
from smeltery.sources.listing import LISTING_TYPES
from smeltery.tables import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, TABLE_NAMES, TABLES

BOM = "\N{BYTE ORDER MARK}"

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
TYPES = {
    **{table.name: table.delivered_types for table in TABLES},
    "raw_csv_files": FILE_TABLE_TYPES,
    "bucket_objects": LISTING_TYPES,
}

BUSY_BATCHES = ["2024-03-09", "2024-03-10", "2024-03-20"]
FOLDER_BATCHES = [
    *BUSY_BATCHES * 4,
    "2024-02-30",
    "007",
    "re run+é",
    "[x]*{1}",
    "50%25=half",
]
BATCHES = [*FOLDER_BATCHES, "", "_a/b"]
FILE_NAMES = [
    "a_20240309_120000.csv",
    "b_20240309_120000.csv",
    "a_20240310_023000.csv",
    "a_20240310_120000 (1).csv",
    "a_20240310_120000.csv",
    "a_20240312_120000.csv_20240101_000000.csv",
    "a_20240312_120001.csv",
    "a_20240320_060000.csv",
    "a_20240230_000000.csv",
    "a_20240309_240000.csv",
    "plain.csv",
]
TEXTS = [
    None,
    "",
    " ",
    'say "hi", twice',
    "back\\slash\\",
    "a\nb",
    "c\r\nd",
    "e\rf",
    " pad ",
    "\tÉé",
    "🎁",
    "ｚ",
    "#1",
]
AMOUNTS = [
    None,
    *map(Decimal, ["0.00", "-1.50", "0.10", "0.20", "19.99", "9999999999999999.99"]),
]
POOLS = {
    "customer_id": [None, -(2**63), 2**63 - 1, *[1] * 6, *range(12)],
    "order_id": [None, -5, 2**40, *[7] * 10, *range(30)],
    "order_item_id": [None, *[3] * 40, *range(120)],
    "product_id": [None, *[0] * 4, *range(14)],
    "full_name": [*TEXTS, "Ann Lee", "ANN  LEE ", "Anne Lee", "Bo Li"],
    "email": [None, "", "n/a", "n/a", " A@x.test", "a@X.test", *[None] * 60],
    "address": [*TEXTS, "1 Elm Road", "1 elm  road", "2 Elm Road"],
    "city": [None, "", "Oak", "Oak", " OAK", 'Ash, "upper"'],
    "state": [
        None,
        "",
        " ",
        "CA",
        "CA",
        "FL",
        "ca",
        " TX",
        "N/Y",
        "Unknown",
        "..",
        "_x",
        "Å%41",
        "a:b",
        "1",
    ],
    "order_date": [
        *[
            None,
            "",
            "n/a",
            "20240309",
            "2024-02-30",
            "2024-3-9",
            " 2024-03-09",
            "1500-03-01",
            "9999-12-31",
        ],
        *[
            "2024-02-29",
            "2024-03-03",
            "2024-03-04T10:00:00",
            "2024-03-10 02:30:00",
            "2024-03-111",
            "2024-03-26",
        ]
        * 2,
    ],
    "order_status": [
        None,
        "",
        "CANCELLED",
        "cancelled",
        " CANCELLED",
        "SHIPPED",
        *["PENDING"] * 5,
    ],
    "quantity": [None, 0, -1, 1, 1, 2, 3, 2**31 - 1, -(2**31)],
    "product_name": [*TEXTS, "Red Rake", "Blue Kite"],
    "category": [None, "", "Unknown", "Toys", "TOYS ", "Garden", "all"],
    "total_amount": AMOUNTS,
    "unit_price": AMOUNTS,
    "price": AMOUNTS,
}
UNKNOWN_PARENTS = {
    ORDERS: {"customer_id": [98, 99]},
    ITEMS: {"order_id": [98, 99], "product_id": [99]},
}
ROW_COUNTS = {CUSTOMERS: 110, ORDERS: 170, ITEMS: 600, PRODUCTS: 220}
EDGE_CASE_CELLS = [
    " 1",
    "1 ",
    "+1",
    "1e3",
    "1.",
    ".5",
    "1.234",
    "٣",
    "007",
    "-0",
    "1\n",
    "2147483648",
    "9" * 19,
    "9" * 39,
]
EXTRA_CELLS = [
    ["TRUE", "false"],
    ["2024-02-29"],
    ["2024-02-29", "2024-03-10T02:30:00"],
    ["2024-03-10 24:00:00"],
    [""],
]


def generate_tables(seed):
    """Generate rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    tables = {table.name: _generate_deliveries(rng, table) for table in TABLES}
    return {
        **tables,
        "raw_csv_files": _generate_csv_files(rng),
        "bucket_objects": _generate_objects(rng),
    }


def write(folder, tables):
    """Write each table to ``<folder>/<name>.parquet``. Omitted tables are written with no rows."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, column_types in TYPES.items():
        pq.write_table(
            arrow_table(column_types, tables.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def arrow_table(column_types, rows):
    """Build an Arrow table from tuples, using the given Spark SQL column types."""
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in column_types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows], schema
    )


def _values(rng, table):
    orphan_keys = UNKNOWN_PARENTS.get(table, {})
    return [
        rng.choice(POOLS[name] + orphan_keys.get(name, [])) for name in table.columns
    ]


def _generate_deliveries(rng, table):
    rows = [
        (*_values(rng, table), rng.choice(BATCHES), rng.choice(FILE_NAMES))
        for _ in range(ROW_COUNTS[table])
    ]
    null_row = (*[None] * len(table.columns), f"only {table.name}", "plain.csv")
    return [*rows, *rng.sample(rows, 10), null_row]


def _random_timestamp(rng):
    return datetime(2024, 3, 10, 1) + timedelta(
        minutes=30 * rng.randrange(6), microseconds=rng.choice([0, 1, 999_999])
    )


def _generate_csv_files(rng):
    files = {}
    for i in range(60):
        table = TABLES[i % len(TABLES)]
        files[
            f"Raw/{table.name}/{rng.choice(FOLDER_BATCHES)}/{i}{rng.choice(FILE_NAMES)}"
        ] = _generate_csv_text(rng, table)
    for i, content in enumerate(
        ["", BOM, "\r\n\n", "order_id,note", f"{BOM}\r\n\norder_id\n1\n\n \n"]
    ):
        files[f"Raw/raw_orders/sparse/{i}.csv"] = content
    for ignored_path in [
        "b/x.csv.tmp",
        "b/x.CSV",
        "b/.csv",
        "loose.csv",
        "b/deeper/x.csv",
    ]:
        files[f"Raw/raw_orders/{ignored_path}"] = "order_id\n1\n"
    files["Raw/raw_orders_old/b/x.csv"] = files["raw/raw_orders/b/x.csv"] = (
        "order_id\n1\n"
    )
    return [(path, _random_timestamp(rng), content) for path, content in files.items()]


def _generate_csv_text(rng, table):
    header = [
        name
        for name in rng.sample(table.columns, len(table.columns))
        if rng.random() > 0.04
    ]
    header += rng.sample(
        ["timestamp", "batch", table.key.upper(), " state", 'a,"b"'],
        rng.choice([0, 0, 1, 2]),
    )
    extra_cells = rng.choice([EDGE_CASE_CELLS, *EXTRA_CELLS])
    lines = [header]
    for _ in range(rng.randrange(25)):
        values = dict(zip(table.columns, _values(rng, table), strict=True))
        cells = [values.get(name, rng.choice(extra_cells)) for name in header]
        cells = [
            (
                rng.choice(EDGE_CASE_CELLS)
                if rng.random() < 0.04
                else "" if cell is None else str(cell)
            )
            for cell in cells
        ]
        lines.append(
            rng.choice(
                [cells] * 12 + [cells[:-1], [*cells, "surplus"], [], [""] * len(cells)]
            )
        )

    def quote_cell(cell):
        needs_quotes = any(char in cell for char in ',"\r\n') or rng.random() < 0.1
        return '"' + cell.replace('"', '""') + '"' if needs_quotes else cell

    line_endings = rng.choice([["\n"], ["\r\n"], ["\n", "\r\n"]])
    text = "".join(
        ",".join(map(quote_cell, cells)) + rng.choice(line_endings) for cells in lines
    )
    return rng.choice(["", BOM]) + rng.choice(
        [text, text.removesuffix("\n").removesuffix("\r")]
    )


def _generate_objects(rng):
    prefixes = [
        f"{layer}/{name}"
        for layer in ("Raw", "Bronze", "Silver", "Silver/quarantine")
        for name in TABLE_NAMES
    ]
    prefixes += [
        f"Gold/fact_sales/{state}"
        for state in (*TRADING_STATES, "Unknown", "ca", "N/Y", "")
    ]
    prefixes += ["bronze/raw_orders", "Bronze/raw_orders_old", "Gold/other/CA"]
    suffixes = [
        "",
        "x.csv",
        "y.csv",
        ".csv",
        "x.csv\n",
        "_SUCCESS",
        "t.csv/_SUCCESS",
        "not_SUCCESS",
        "_temporary/0/part",
    ]
    paths = {
        f"{prefix}/{batch}/{suffix}"
        for prefix in prefixes
        for batch in sorted(set(FOLDER_BATCHES))
        if rng.random() < (0.35 if prefix.startswith("Silver") else 0.75)
        for suffix in rng.sample(suffixes, 2)
    }
    paths |= {
        f"{prefix}/{name}"
        for prefix in prefixes
        for name in ("", "loose.csv", "2024-03-09")
    }
    return [
        (path, rng.randrange(2**33), _random_timestamp(rng)) for path in sorted(paths)
    ]

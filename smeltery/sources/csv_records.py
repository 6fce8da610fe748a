"""Convert CSV records to typed rows using each record's file header.

A record holds its ``cells`` along with its file's ``path``, ``table_name``, ``batch``, ``timestamp``
and ``header``. Cells are resolved by column name, so files with reordered, missing or extra columns
can share a batch.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from smeltery.functions.casts import parse_as
from smeltery.functions.csv_text import get_cell_by_header
from smeltery.functions.dates import leading_date
from smeltery.tables import EXTRA_COLUMN, TABLES, Table

BAD_RECORD_TYPES = {
    "path": "string",
    "header": "array<string>",
    "cells": "array<string>",
    "bad_columns": "array<string>",
    "reason": "string",
    "table_name": "string",
    "batch": "string",
}
EXTRA_VALUE_TYPES = dict.fromkeys(
    ["table_name", "batch", "path", "record_key", "column_name", "raw_value"], "string"
)


def cell(name: Column | str) -> Column:
    """Return a record's raw value for the named column, or null if it is missing or empty."""
    return get_cell_by_header(name, F.col("header"), F.col("cells"))


def to_typed_rows(
    records: DataFrame, table: Table, key_metrics: Observation | None = None
) -> DataFrame:
    """Convert a table's records to typed, timestamped rows. Values that fail to parse become null.

    If given, ``key_metrics`` observes the number of unparseable keys as ``n_unreadable_keys``.
    """
    extras = [_extra_cells(table).alias(EXTRA_COLUMN)] if table.carries_extras else []
    raw_df = records.select(
        *(cell(name).alias(name) for name in table.columns),
        *extras,
        "timestamp",
        "batch"
    )
    casts = {
        name: parse_as(F.col(name), sql_type) for name, sql_type in table.types.items()
    }
    if key_metrics is None:
        return raw_df.withColumns(casts)
    typed_df = raw_df.withColumns({**casts, "_had_key": F.col(table.key).isNotNull()})
    invalid_key_count = F.count_if(F.col("_had_key") & F.col(table.key).isNull())
    return typed_df.observe(
        key_metrics, invalid_key_count.alias("n_unreadable_keys")
    ).drop("_had_key")


def bad_records(records: DataFrame, table: Table | None = None) -> DataFrame:
    """Return the full records that have a value not matching its declared type, each with a reason.

    If ``table`` is omitted, each record is validated against the table in its ``table_name``.
    """
    bad_names = F.col("bad_names")
    return (
        records.withColumn(
            "bad_names",
            (
                case_by_table(_bad_column_names)
                if table is None
                else _bad_column_names(table)
            ),
        )
        .filter(bad_names != "")
        .withColumns(
            {
                "bad_columns": F.split(bad_names, ", "),
                "reason": F.concat(F.lit("unreadable "), bad_names),
            }
        )
        .select(*BAD_RECORD_TYPES)
    )


def extra_names(table: Table) -> Column:
    """Return the undeclared header columns, excluding ``timestamp``, which is expected and replaced on load."""
    return F.array_except("header", F.lit([*table.columns, "timestamp"]))


def extra_values(records: DataFrame, table: Table | None = None) -> DataFrame:
    """Return one row per non-empty value in the :func:`extra_names` columns, with its record's raw key.

    If ``table`` is omitted, each record is checked against the table in its ``table_name``.
    """
    extra_columns = case_by_table(extra_names) if table is None else extra_names(table)
    key = (
        case_by_table(lambda record_table: F.lit(record_table.key))
        if table is None
        else table.key
    )
    return (
        records.withColumn("column_name", F.explode_outer(extra_columns))
        .withColumns({"record_key": cell(key), "raw_value": cell(F.col("column_name"))})
        .filter("raw_value IS NOT NULL")
        .select(*EXTRA_VALUE_TYPES)
    )


def case_by_table(build_expr: Callable[[Table], Column]) -> Column:
    """Select ``build_expr(table)`` for the table matching each row's ``table_name``."""
    return F.coalesce(
        *(
            F.when(F.col("table_name") == table.name, build_expr(table))
            for table in TABLES
        )
    )


def _extra_cells(table: Table) -> Column:
    """Build a map of a record's non-empty values in the :func:`extra_names` columns, sorted by column name."""
    names = F.array_sort(
        F.filter(extra_names(table), lambda name: cell(name).isNotNull())
    )
    return F.map_from_arrays(names, F.transform(names, lambda name: cell(name)))


def _bad_column_names(table: Table) -> Column:
    def is_unparseable(name: str) -> Column:
        text = cell(name)
        value = (
            leading_date(text)
            if name in table.date_columns
            else parse_as(text, table.types[name])
        )
        return text.isNotNull() & value.isNull()

    columns_to_check = [
        name
        for name in table.columns
        if name in table.date_columns or name not in table.text_columns
    ]
    return F.concat_ws(
        ", ", *(F.when(is_unparseable(name), name) for name in columns_to_check)
    )

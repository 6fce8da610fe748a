"""Infer column type settings from the raw CSV files."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.audits.csv_files import infer_table_types
from smeltery.functions.casts import INFERRED_TYPES, parse_as
from smeltery.sources.csv_records import case_by_table, cell
from smeltery.sources.csv_table import parse_file_records
from smeltery.sources.listing import raw_files
from smeltery.tables import TABLES, Table

log = logging.getLogger(__name__)


def infer_settings(files: DataFrame) -> dict[str, Any]:
    """Infer settings entries whose column types can parse every value in a table of CSV files.

    Logs a warning with the number of keys that the default types would fail to parse.
    """
    types = infer_table_types(files)
    retyped_tables = [
        table.name
        for table in TABLES
        if types[table.name][table.key] not in ("int", "bigint")
    ]
    records = parse_file_records(
        raw_files(files).filter(F.col("table_name").isin(retyped_tables))
    )
    unparseable = records.filter(
        case_by_table(lambda table: is_unparseable_key(cell(table.key), table))
    )
    for name, count in sorted(unparseable.groupBy("table_name").count().collect()):
        log.warning("%s: %d keys cannot be read with the usual type", name, count)
    columns = {
        table: {
            name: INFERRED_TYPES.get(inferred, "string")
            for name, inferred in column_types.items()
        }
        for table, column_types in types.items()
    }
    return {"columns": columns, "compare_ids_as_text": True}


def is_unparseable_key(raw_key: Column, table: Table) -> Column:
    """Return whether the key is non-null but cannot be parsed as the table's key type."""
    return raw_key.isNotNull() & parse_as(raw_key, table.types[table.key]).isNull()

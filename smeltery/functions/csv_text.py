"""Parse RFC 4180 CSV content in a string column into records and cells.

``from_csv`` parses one record with a known schema. Here each value is a whole file with its own
schema, and the audits must distinguish missing cells from empty ones. Content without quotes uses
a plain split. Quoted content uses regexes with only possessive quantifiers, so matching takes
linear time and constant stack space regardless of cell length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED = r'(?:"(?:[^"]++|"")*+")?+'
_CELL = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?:\A{BYTE_ORDER_MARK})?+(?:\r?\n)*+({_CELL}(?:,{_CELL})*+)"


def split_file(content: Column) -> Column:
    """Parse file content into one array of cells per record, header first."""
    return F.transform(split_records(content), split_cells)


def split_records(content: Column) -> Column:
    """Split file content into records, header first, dropping the byte-order mark and empty lines."""
    without_bom = F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    lines = F.split(F.replace(without_bom, F.lit("\r\n"), F.lit("\n")), "\n")
    records = F.when(
        content.contains('"'), F.regexp_extract_all(content, F.lit(_RECORD), 1)
    ).otherwise(lines)
    return F.array_remove(records, "")


def split_cells(record: Column) -> Column:
    """Split a record into cells and unquote them."""
    quoted_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_QUOTED}[^,]*+),"), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_cells, _unquote)).otherwise(
        F.split(record, ",")
    )


def parse_header(content: Column) -> Column:
    """Return the cells of a file's first record, or an empty array if it has no records."""
    first_record = F.array_remove(F.array(F.regexp_extract(content, _RECORD, 1)), "")
    return F.flatten(F.transform(first_record, split_cells))


def get_cell_by_header(name: Column | str, header: Column, cells: Column) -> Column:
    """Look up a cell by header name, returning null if it is missing or empty."""
    return F.nullif(
        F.get(cells, F.array_position(header, name).cast("int") - 1), F.lit("")
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)

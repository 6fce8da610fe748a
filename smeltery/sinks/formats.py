"""Spark reader and writer options for the supported table file formats."""

from collections.abc import Mapping

from smeltery.runtime import COMPACT_PARQUET

Options = Mapping[str, str | bool]

PARQUET: Options = {"format": "parquet", **COMPACT_PARQUET}

# RFC 4180 with a header. Quoting every field and pinning the line separator lets any string round-trip, even a
# lone carriage return. Empty strings and nulls are written identically, and both are read back as null.
CSV: Options = {
    "format": "csv",
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

FORMATS = {"parquet": PARQUET, "csv": CSV}

# Schema of Spark's binaryFile source. A file is opened only if the content column is selected.
BINARY_FILE_TYPES = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}

"""Cast columns with non-default types to the types that the sales calculations expect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.casts import as_number, id_text, is_number_type
from smeltery.tables import TABLES, Table

_DEFAULT_TYPES = {table: table.types for table in TABLES}


def mixed_type_keys(tables: Sequence[Table]) -> list[str]:
    """The keys that do not have the same type in every table that holds them."""
    keys = (table.key for table in tables)
    return [
        key
        for key in keys
        if len({table.types[key] for table in tables if key in table.types}) > 1
    ]


def cast_for_sales(df: DataFrame, table: Table, tables: Sequence[Table]) -> DataFrame:
    """Cast mixed-type ids and columns that default to string to strings, and amounts stored as text to numbers."""
    keys = [other.key for other in tables]
    mixed_keys = mixed_type_keys(tables)
    casts = {}
    for name, default_type in _DEFAULT_TYPES[table].items():
        declared_type = table.types[name]
        if name in mixed_keys:
            casts[name] = id_text(F.col(name), declared_type)
        elif default_type == "string" != declared_type:
            casts[name] = F.col(name).cast(default_type)
        elif (
            name not in keys
            and is_number_type(default_type)
            and not is_number_type(declared_type)
        ):
            casts[name] = as_number(F.col(name), declared_type, default_type)
    return df.withColumns(casts) if casts else df

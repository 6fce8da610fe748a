"""Strict casting and type inference for CSV strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.functions.dates import ISO_DATE, leading_date

# Candidate types for CSV schema inference, narrowest first, mapped to their Spark SQL storage types.
INFERRED_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "decimal": "decimal(38,0)",
    "double": "double",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz",
}

_INTEGER = r"^-?\d+\z"
_NUMBER = r"^-?\d+(\.\d+)?\z"
_CLOCK_TIME = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def parse_as(text: Column, sql_type: str) -> Column:
    """Strictly cast a string to ``sql_type``, returning null on a format mismatch or overflow.

    Spark's built-in cast would trim spaces, accept ``1e3`` and drop excess decimal places.
    """
    if sql_type == "string":
        return text
    if sql_type in ("int", "bigint"):
        return F.when(text.rlike(_INTEGER), text.try_cast(sql_type))
    if sql_type.startswith("decimal("):
        scale = int(sql_type.rstrip(")").partition(",")[2] or 0)
        pattern = rf"^-?\d+(\.\d{{1,{scale}}})?\z" if scale else _INTEGER
        return F.when(text.rlike(pattern), text.try_cast(sql_type))
    return text.try_cast(sql_type)


def is_number_type(sql_type: str) -> bool:
    """Return whether ``sql_type`` is numeric."""
    return sql_type.startswith(
        ("tinyint", "smallint", "int", "bigint", "long", "decimal", "float", "double")
    )


def as_number(value: Column, sql_type: str, fallback_type: str = "double") -> Column:
    """Return ``value`` unchanged if ``sql_type`` is numeric; otherwise parse it as ``fallback_type``.

    Parsing returns null unless the value is in plain decimal notation.
    """
    text = value.cast("string")
    return (
        value
        if is_number_type(sql_type)
        else F.when(text.rlike(_NUMBER), text.try_cast(fallback_type))
    )


def id_text(value: Column, sql_type: str) -> Column:
    """Cast an ID to a string for comparison across types. Integral floats have no decimal point."""
    if sql_type not in ("float", "double"):
        return value.cast("string")
    return F.coalesce(
        F.when(value % 1 == 0, value.try_cast("decimal(38,0)").cast("string")),
        value.cast("string"),
    )


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types a string can be parsed as. Aggregate with ``bit_and`` for a whole column."""
    bigint_value = text.try_cast("bigint")
    integer_mask = (
        F.when(bigint_value.between(-(2**31), 2**31 - 1), _type_mask("int", "bigint"))
        .when(bigint_value.isNotNull(), _type_mask("bigint"))
        .otherwise(0)
    )
    n_digits = F.length(text) - text.startswith("-").cast("int")
    wide_type_mask = F.when(n_digits <= 38, _type_mask("decimal", "double")).otherwise(
        _type_mask("double")
    )
    has_date = leading_date(text).isNotNull()
    return (
        F.when(text.rlike(_INTEGER), integer_mask + wide_type_mask)
        .when(text.rlike(_NUMBER), _type_mask("double"))
        .when(text.rlike(r"^(?i:true|false)\z"), _type_mask("boolean"))
        .when(text.rlike(rf"^{ISO_DATE}\z") & has_date, _type_mask("date", "timestamp"))
        .when(
            text.rlike(rf"^{ISO_DATE}[ T]{_CLOCK_TIME}\z") & has_date,
            _type_mask("timestamp"),
        )
        .when(text.isNotNull(), 0)
    )


def narrowest_type(mask: Column) -> Column:
    """Return the name of the narrowest type in a :func:`compatible_type_mask`, defaulting to ``string``."""
    candidates = (
        F.when(mask.bitwiseAND(_type_mask(name)) != 0, name) for name in INFERRED_TYPES
    )
    return F.coalesce(*candidates, F.lit("string"))


def _type_mask(*type_names: str) -> int:
    return sum(1 << list(INFERRED_TYPES).index(name) for name in type_names)

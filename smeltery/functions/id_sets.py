"""Exact ID sets stored as bitmaps, with up to 64 consecutive IDs per row.

Group by an ID's ``word`` and aggregate its ``bit`` with ``bit_or``. This greatly reduces shuffle
size for sequential IDs, while sparse IDs still take one row each.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


class PackedId(NamedTuple):
    """An ID's word index and bitmask within a bitmap. Both are null for a null ID."""

    word: Column
    bit: Column


def packed_id(df: DataFrame, id_col: str) -> PackedId:
    """Map an ID column to bitmap positions. For non-integral types, each ID gets its own word."""
    if isinstance(df.schema[id_col].dataType, IntegralType):
        return PackedId(
            F.shiftright(id_col, 6),
            F.expr(f"shiftleft(1L, CAST({id_col} & 63 AS INT))"),
        )
    return PackedId(F.col(id_col), F.expr(f"if({id_col} IS NULL, NULL, 1L)"))


def count_packed(bitmap_col: str) -> Column:
    """Count the IDs in a group of bitmap words."""
    return F.zeroifnull(F.sum(F.bit_count(bitmap_col)))

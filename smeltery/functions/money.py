"""Monetary expressions. Amounts stay decimal, so sums do not depend on the order of addition."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"


def line_total() -> Column:
    """Return an order item's quantity times its unit price, or null if either is null."""
    return F.col("quantity") * F.col("unit_price")


def total(amount: Column | str) -> Column:
    """Sum an amount over a group, treating null as 0."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)

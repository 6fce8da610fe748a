"""Date parsing and formatting for source data. Unparseable strings become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"


def leading_date(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any suffix. Return null if it is missing or invalid."""
    return F.when(text.rlike(f"^{ISO_DATE}"), F.substring(text, 1, 10).try_cast("date"))


def date_key(date: Column) -> Column:
    """Format a date as the ``yyyyMMdd`` key used by the sales fact table."""
    return F.replace(date.cast("string"), F.lit("-"))


def key_date(key: Column) -> Column:
    """Convert a :func:`date_key` back to a date."""
    return F.make_date(
        key.substr(1, 4).cast("int"),
        key.substr(5, 2).cast("int"),
        key.substr(7, 2).cast("int"),
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")

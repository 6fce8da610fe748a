"""Parse and format the export timestamps embedded in source file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.functions.dates import date_key

# Matches the UTC yyyyMMdd_HHmmss timestamp in a file name such as raw_orders_web00_20240210_230327.csv.
FILE_TIMESTAMP_PATTERN = r"_(\d{8}_\d{6})\.csv"

_TIMESTAMP_FIELDS_PATTERN = r"^(?!0000)(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z"

SECONDS_PER_HOUR = 3600


def file_stamp(file_name: Column | str) -> Column:
    """Extract the first timestamp from a file name or path. Defaults to ``''``, which sorts before any timestamp."""
    # This runs once per source row. Java's regex engine skips ahead to a leading literal, so matching
    # ".csv" with a lookbehind is faster than trying the pattern at every position.
    return F.regexp_extract(file_name, rf"\.csv(?<={FILE_TIMESTAMP_PATTERN})", 1)


def stamp_seconds(stamp: Column) -> Column:
    """Convert a :func:`file_stamp` to Unix epoch seconds, or null if the timestamp is invalid."""
    return F.unix_seconds(
        F.regexp_replace(
            stamp, _TIMESTAMP_FIELDS_PATTERN, "$1-$2-$3 $4:$5:$6Z"
        ).try_cast("timestamp")
    )


def format_epoch_hour(epoch_hour: Column) -> Column:
    """Format whole hours since the Unix epoch as a file timestamp."""
    day = F.date_from_unix_date(F.floor(epoch_hour / 24).cast("int"))
    return F.concat(date_key(day), F.format_string("_%02d0000", F.pmod(epoch_hour, 24)))


def is_late(stamp: Column, batch: Column) -> Column:
    """Return whether a file's export date is later than the date of its batch folder."""
    return F.substring(stamp, 1, 8) > F.replace(batch, F.lit("-"))

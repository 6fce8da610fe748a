"""Locale-independent string normalization that modifies only spaces and ASCII letters."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(text: Column) -> Column:
    """Return whether a string is null or empty. Whitespace-only strings do not count as missing."""
    return text.isNull() | (text == "")


def or_default(text: Column, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return F.when(is_missing(text), default).otherwise(text)


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def match_form(text: Column) -> Column:
    """Normalize a name or address for matching: trim, collapse repeated spaces and lowercase ASCII letters."""
    return F.translate(
        F.regexp_replace(trim_to_null(text), " {2,}", " "),
        ascii_uppercase,
        ascii_lowercase,
    )

"""Erase customer PII from any dataset that contains it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.casts import id_text, parse_as
from smeltery.operators.joins import fits_broadcast, flag_matched, anti_join
from smeltery.runtime import partition_values
from smeltery.sources.base import filter_batches
from smeltery.sources.csv_records import cell
from smeltery.tables import EXTRA_COLUMN, Table

RECENT_BATCHES = 28

# PII columns in customer rows, in sales facts, and in the raw CSV text stored alongside bronze.
PERSONAL_COLUMNS = (
    *("full_name", "email", "address", "city", EXTRA_COLUMN),
    *("customer_name", "customer_city"),
    *("cells", "raw_value"),
)


def inactive_customers(
    customers: DataFrame, orders: DataFrame, recent_batches: int = RECENT_BATCHES
) -> DataFrame:
    """Return each ``customer_id`` absent from both tables in the last ``recent_batches`` batches across the two."""
    if recent_batches < 1:
        raise ValueError("at least one batch must count as recent")
    activity = customers.select("customer_id", "batch").union(
        orders.select("customer_id", "batch")
    )
    recent_activity = filter_batches(
        activity, partition_values(activity)[-recent_batches:]
    )
    return anti_join(
        customers.select("customer_id").dropna(), recent_activity, ["customer_id"]
    ).distinct()


def filter_rows_with_pii(
    df: DataFrame, erased_ids: DataFrame, customers: Table
) -> DataFrame:
    """Return the rows that :func:`erase_pii` would change."""
    has_pii = " OR ".join(f"{name} IS NOT NULL" for name in _personal_columns(df))
    return _flag_erased(df.filter(has_pii), erased_ids, customers).filter("_is_erased")


def erase_pii(df: DataFrame, erased_ids: DataFrame, customers: Table) -> DataFrame:
    """Set the PII columns to null for customers in ``erased_ids``, keeping all rows.

    If ``erased_ids`` has a ``batch`` column, each customer is erased only in the listed batches.
    """
    redacted_cols = {
        name: F.when(~F.col("_is_erased"), F.col(name))
        for name in _personal_columns(df)
    }
    return (
        _flag_erased(df, erased_ids, customers)
        .withColumns(redacted_cols)
        .select(*df.columns)
    )


def can_erase_in_place(df: DataFrame, erased_ids: DataFrame, customers: Table) -> bool:
    """Return whether ``erased_ids``, cast to the join key type, can be broadcast to avoid shuffling ``df``."""
    _, erased_id = _comparable_ids(df, customers)
    return fits_broadcast(erased_ids.select(erased_id.alias("_owner")), "_owner")


def _personal_columns(df: DataFrame) -> list[str]:
    return [name for name in PERSONAL_COLUMNS if name in df.columns]


def _comparable_ids(df: DataFrame, customers: Table) -> tuple[Column, Column]:
    """Return customer id expressions for ``df`` and for the erasure list, cast to a common type."""
    key = customers.key
    key_type = customers.types[customers.key]
    dtypes = dict(df.dtypes)
    customer_id = erased_id = F.col(key)
    if key not in dtypes:
        customer_id = parse_as(
            F.col("record_key") if "record_key" in dtypes else cell(key), key_type
        )
    elif dtypes[key] != key_type:
        customer_id = id_text(customer_id, dtypes[key])
        erased_id = id_text(erased_id, key_type)
    return customer_id, erased_id


def _flag_erased(df: DataFrame, erased_ids: DataFrame, customers: Table) -> DataFrame:
    customer_id, erased_id = _comparable_ids(df, customers)
    join_keys = ["_owner", "batch"] if "batch" in erased_ids.columns else ["_owner"]
    return flag_matched(
        df.withColumn("_owner", customer_id),
        erased_ids.withColumn("_owner", erased_id),
        join_keys,
        "_is_erased",
    )

"""Validation rules that separate silver rows from orphaned and quarantined rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.casts import id_text
from smeltery.functions.text import ascii_upper, trim_to_null
from smeltery.operators.dedupe import newest_per_batch
from smeltery.operators.joins import flag_matched, keep_matched, lookup
from smeltery.tables import Frames, Table

NULL_PARENT = "null_parent"
UNKNOWN_PARENT = "unknown_parent"
LATER_PARENT = "later_parent"


def is_orphan() -> Column:
    """Return whether a row's ``reason`` is a referential integrity failure."""
    return F.col("reason").isin(NULL_PARENT, UNKNOWN_PARENT, LATER_PARENT)


def standardize(df: DataFrame, table: Table) -> DataFrame:
    """Trim text columns, convert empty strings to null and uppercase ``state``."""
    cleaned = {name: trim_to_null(F.col(name)) for name in table.text_columns}
    if "state" in cleaned:
        cleaned["state"] = ascii_upper(cleaned["state"])
    return df.withColumns(cleaned)


def quarantine_reason(table: Table) -> Column:
    """Return the first quarantine rule a row violates, or null. Null values never violate a rule."""
    violations = [
        F.when(condition(table), reason)
        for reason, condition in table.quarantine_rules.items()
    ]
    return F.coalesce(*violations, F.lit(None).cast("string"))


def valid_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that pass all of the table's quarantine rules, including duplicates."""
    return df.filter(quarantine_reason(table).isNull())


def with_rejection_reason(
    df: DataFrame,
    table: Table,
    parent_df: DataFrame | None,
    as_of_batch: bool = False,
    is_scan: bool = False,
) -> DataFrame:
    """Add a ``reason`` column stating why a row is rejected from silver, or null if it is accepted.

    Referential integrity failures take precedence over quarantine rules. Ids of different types compare as strings.

    Args:
        df: Rows of ``table``, each validated independently.
        table: The table whose rules apply.
        parent_df: The parent table's bronze rows from all batches; ``None`` if there is no parent.
        as_of_batch: Also reject rows whose parent first arrived in a later batch.
        is_scan: Whether ``df`` is cheap to read twice, which can avoid shuffling it.
    """
    if table.parent is None:
        return df.withColumn("reason", quarantine_reason(table))
    join_key, columns = table.parent.key, df.columns
    if table.types[join_key] != table.parent.types[join_key]:
        df = df.withColumn("parent_id", id_text(F.col(join_key), table.types[join_key]))
        parent_df = parent_df.withColumn(
            "parent_id", id_text(F.col(join_key), table.parent.types[join_key])
        )
        join_key = "parent_id"
    reason = F.when(F.col(join_key).isNull(), NULL_PARENT)
    if as_of_batch:
        joined = lookup(
            df,
            parent_df.groupBy(join_key).agg(F.min("batch").alias("parent_batch")),
            [join_key],
        )
        reason = reason.when(F.col("parent_batch").isNull(), UNKNOWN_PARENT)
        reason = reason.when(F.col("parent_batch") > F.col("batch"), LATER_PARENT)
    else:
        joined = flag_matched(
            df, parent_df, [join_key], "has_parent", uses=df if is_scan else None
        )
        reason = reason.when(~F.col("has_parent"), UNKNOWN_PARENT)
    return joined.select(
        *columns, reason.otherwise(quarantine_reason(table)).alias("reason")
    )


def silver_rows(bronze: Frames, table: Table) -> DataFrame:
    """Compute a table's silver rows under the default rules, without writing them or the rejected rows."""
    df = valid_rows(newest_per_batch(bronze[table], table), table)
    return (
        keep_matched(df, bronze[table.parent], [table.parent.key], bronze[table])
        if table.parent
        else df
    )

"""Customer state audits: expected states, unexpected values and causes of missing states in sales."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.money import total
from smeltery.functions.text import is_missing
from smeltery.operators.joins import flag_matched
from smeltery.runtime import create_small_df
from smeltery.settings import DEFAULT_EXPECTED_STATES, DEFAULT_STATE
from smeltery.sources.base import filter_batches


def resolve_states(
    customers: DataFrame,
    pending_batches: Collection[str],
    configured_states: Collection[str] = (),
    default_state: str = DEFAULT_STATE,
) -> DataFrame:
    """Return the states expected in gold, each with its ``origin``.

    ``configured_states`` takes precedence. Otherwise, use the states of the silver ``customers`` in
    ``pending_batches``, falling back to ``default_state`` if there are none. If no batches are pending,
    use ``DEFAULT_EXPECTED_STATES``.
    """
    if configured_states or not pending_batches:
        states, origin = (
            (configured_states, "configured")
            if configured_states
            else (DEFAULT_EXPECTED_STATES, "default")
        )
        rows = [(state, origin) for state in sorted(set(states))]
        return create_small_df(
            customers.sparkSession, {"state": "string", "origin": "string"}, rows
        )

    customer_states = (
        filter_batches(customers, pending_batches)
        .filter(~is_missing(F.col("state")))
        .select("state")
        .distinct()
    )
    fallback = (
        customer_states.groupBy()
        .count()
        .filter("count = 0")
        .select(F.lit(default_state), F.lit("fallback"))
    )
    return customer_states.withColumn("origin", F.lit("customers")).union(fallback)


def completeness(
    facts: DataFrame, batches: Collection[str], expected_states: DataFrame
) -> DataFrame:
    """Report sales totals and a ``status`` per batch for every state that is expected or has facts."""
    sales = facts.groupBy("batch", "state").agg(
        F.count("*").alias("n_orders"), total("order_total").alias("revenue")
    )
    batch_column = F.explode(F.lit(sorted(batches)).cast("array<string>")).alias(
        "batch"
    )
    expected_partitions = expected_states.select(
        batch_column, "state", F.lit(True).alias("expected")
    )
    has_sales = F.col("n_orders").isNotNull()
    batch_has_sales = F.bool_or(has_sales).over(Window.partitionBy("batch"))
    return expected_partitions.join(sales, ["batch", "state"], "full").select(
        "batch",
        "state",
        F.col("expected").isNotNull().alias("expected"),
        F.when(has_sales, "written")
        .when(batch_has_sales, "no_sales")
        .otherwise("batch_skipped")
        .alias("status"),
        F.zeroifnull("n_orders").alias("n_orders"),
        F.zeroifnull("revenue").alias("revenue"),
    )


def find_unexpected_states(
    customers: DataFrame, expected_states: Collection[str]
) -> DataFrame:
    """Return unexpected states in silver customers, with row counts, customer counts and first and last batch."""
    state = F.col("state")
    return (
        customers.filter(~is_missing(state) & ~state.isin(*expected_states))
        .groupBy("state")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.min("batch").alias("first_batch"),
            F.max("batch").alias("last_batch"),
        )
    )


def default_state_causes(
    facts: DataFrame, customers: DataFrame, default_state: str = DEFAULT_STATE
) -> DataFrame:
    """Summarize the line items, orders and revenue assigned to the default state, by batch and cause."""
    default_state_facts = facts.filter(F.col("state") == default_state)
    cause = (
        F.when(~F.col("has_customer"), "no_customer")
        .when(F.col("customer_state").isNull(), "null_state")
        .when(F.col("customer_state") == "", "empty_state")
        .otherwise("named_unknown")
    )
    return (
        flag_matched(
            default_state_facts, customers, ["customer_id", "batch"], "has_customer"
        )
        .groupBy("batch", cause.alias("cause"))
        .agg(
            F.sum("order_count").alias("n_lines"),
            F.count("*").alias("n_orders"),
            total("order_total").alias("revenue"),
        )
    )

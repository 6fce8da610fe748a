"""Data quality audits of the source rows and of each stage through to gold."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.audits import deliveries, funnel, states
from smeltery.audits.folders import incomplete_gold
from smeltery.queries.inputs import FolderInputs, open_inputs
from smeltery.runtime import materialize_bounded, partition_values
from smeltery.settings import DEFAULT_EXPECTED_STATES
from smeltery.tables import CUSTOMERS, ITEMS, ORDERS, TABLES


def expected_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the states that gold should expect when none are configured."""
    inputs = FolderInputs(spark, data_dir)
    pending_batches = partition_values(
        incomplete_gold(inputs.listing(), DEFAULT_EXPECTED_STATES)
    )
    return states.resolve_states(inputs.silver(CUSTOMERS), pending_batches)


def gold_state_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold with no configured states, and report which inferred states have sales in each batch."""
    lake = FolderInputs(spark, data_dir).new_lake(
        expected_states=[], gold={"record_completeness": True}
    )
    lake.run()
    return lake.gold.completeness.read()


def unexpected_states(spark: SparkSession, data: str) -> DataFrame:
    """Report the customer states outside the expected list and how often they occur."""
    inputs = open_inputs(spark, data)
    return states.find_unexpected_states(
        inputs.silver(CUSTOMERS),
        inputs.rules.expected_states or DEFAULT_EXPECTED_STATES,
    )


def missing_state_audit(spark: SparkSession, data: str) -> DataFrame:
    """Report why sales fall back to the default state in each batch."""
    inputs = open_inputs(spark, data)
    return states.default_state_causes(
        inputs.facts(), inputs.bronze(CUSTOMERS), inputs.rules.default_state
    )


def gold_run_audit(spark: SparkSession, data: str) -> DataFrame:
    """Count rows per batch at each stage from silver to the sales facts."""
    return funnel.stage_counts(open_inputs(spark, data).cleaned())


def skipped_batches(spark: SparkSession, data: str) -> DataFrame:
    """List the batches that produce no sales facts, with the reason."""
    return funnel.batches_without_facts(open_inputs(spark, data).cleaned())


def items_lost_before_gold(spark: SparkSession, data: str) -> DataFrame:
    """Report, per batch, the silver items that reach gold and why the others are dropped."""
    return materialize_bounded(funnel.item_outcomes(open_inputs(spark, data).cleaned()))


def overstated_sales(spark: SparkSession, data: str) -> DataFrame:
    """Report, per batch, the gold sales cancelled by a later delivery and the remaining revenue."""
    inputs = open_inputs(spark, data)
    return funnel.cancelled_after_sale(inputs.totals(), inputs.bronze(ORDERS))


def parent_join_fanout(spark: SparkSession, data: str) -> DataFrame:
    """Measure the fan-out of orders and items when joined to parent tables with duplicate keys."""
    return deliveries.join_fanout(
        open_inputs(spark, data).all_bronze((CUSTOMERS, ORDERS, ITEMS))
    )


def valid_items_difference(spark: SparkSession, data: str) -> DataFrame:
    """Return the distinct valid bronze items, each with its occurrence count."""
    return deliveries.valid_rows_with_counts(
        open_inputs(spark, data).bronze(ITEMS), ITEMS
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each batch and report whether their rows conflict."""
    source_dfs = {
        table: FolderInputs(spark, data_dir).delivered(table) for table in TABLES
    }
    return materialize_bounded(deliveries.find_duplicate_keys(source_dfs))


def column_profile(spark: SparkSession, data: str) -> DataFrame:
    """Profile nulls, empty strings, distinct values and lengths for every column in every batch."""
    return deliveries.profile_columns(open_inputs(spark, data).all_bronze())


def batch_volume_anomalies(spark: SparkSession, data: str) -> DataFrame:
    """Report each delivery's volume, flagging missing deliveries and outliers relative to recent ones."""
    return deliveries.detect_volume_anomalies(open_inputs(spark, data).all_bronze())

"""Queries for pending work in an object store, and incremental runs that process only that work."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.audits import folders
from smeltery.functions.stamps import is_late
from smeltery.plans.bronze import load_table
from smeltery.plans.gold import SilverView, GoldJob
from smeltery.plans.silver import SilverJob
from smeltery.queries.inputs import FolderInputs, open_inputs
from smeltery.runtime import partition_values, create_scratch_dir
from smeltery.settings import DEFAULT_EXPECTED_STATES, TRADING_STATES, SilverRules
from smeltery.sinks.layers import BronzeLayer, GoldLayer, SilverLayer
from smeltery.sources.deliveries import FrameSource
from smeltery.sources.listing import BRONZE, SILVER
from smeltery.tables import CUSTOMERS, ITEMS, ORDERS


def discover_batches(spark: SparkSession, data: str) -> DataFrame:
    """List the batch folders of every layer and table, with their size and last modified time."""
    return folders.batch_folders(open_inputs(spark, data).listing())


def pending_batches(spark: SparkSession, data: str) -> DataFrame:
    """List the batches that bronze and silver have not processed yet."""
    return folders.pending_folders(open_inputs(spark, data).listing())


def pending_gold_dates(spark: SparkSession, data: str) -> DataFrame:
    """List the batches whose gold output is missing for at least one expected state."""
    inputs = open_inputs(spark, data)
    return folders.incomplete_gold(
        inputs.listing(), inputs.rules.expected_states or DEFAULT_EXPECTED_STATES
    )


def unfinished_writes(spark: SparkSession, data: str) -> DataFrame:
    """List the output folders that contain objects from an incomplete write."""
    return folders.unfinished_folders(open_inputs(spark, data).listing())


def late_raw_files(spark: SparkSession, data: str) -> DataFrame:
    """List the raw files that arrived after their batch was loaded into bronze."""
    return folders.late_files(open_inputs(spark, data).listing())


def batch_latency(spark: SparkSession, data: str) -> DataFrame:
    """Return each delivered batch's completion time per layer and its end-to-end latency to gold."""
    inputs = open_inputs(spark, data)
    return folders.layer_completion_times(
        inputs.listing(), inputs.rules.expected_states
    )


def small_file_folders(spark: SparkSession, data: str) -> DataFrame:
    """List the output folders that have far more files than their data size requires."""
    return folders.fragmented_folders(open_inputs(spark, data).listing())


def bronze_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the item batches missing from the bronze listing, regardless of age."""
    inputs = FolderInputs(spark, data_dir)
    loaded_batches = folders.listed_batches(inputs.listing(), BRONZE, ITEMS)
    bronze = BronzeLayer(spark, create_scratch_dir(spark))
    load_table(inputs.source, bronze, ITEMS, skip=loaded_batches)
    return bronze.read(ITEMS)


def silver_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the order batches listed in bronze but not in silver, deduplicating across the backlog."""
    inputs = FolderInputs(spark, data_dir)
    listing = inputs.listing()
    loaded_batches = {
        table: folders.listed_batches(listing, BRONZE, table)
        for table in (ORDERS, CUSTOMERS)
    }
    bronze = FrameSource(
        {
            table: inputs.source.read(table, batches)
            for table, batches in loaded_batches.items()
        }
    )
    silver = SilverLayer(spark, create_scratch_dir(spark))
    job = SilverJob(bronze, silver, ORDERS, SilverRules(dedupe_backlog=True))
    job.run(skip=folders.listed_batches(listing, SILVER, ORDERS))
    return silver.read(ORDERS)


def gold_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the facts of only those batches that the listing shows as incomplete in gold."""
    inputs = FolderInputs(spark, data_dir)
    incomplete_batches = partition_values(
        folders.incomplete_gold(inputs.listing(), TRADING_STATES)
    )
    gold = GoldLayer(spark, create_scratch_dir(spark))
    GoldJob(SilverView(inputs.source, gold), gold, inputs.rules).run(
        only=incomplete_batches
    )
    return gold.read()


def gold_late_file_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold without the late-arriving files, reprocess with them, and return the restated facts."""
    inputs = FolderInputs(spark, data_dir)
    bronze_dfs = inputs.all_bronze()
    on_time_dfs = {
        table: df.filter(~is_late(F.col("timestamp"), F.col("batch")))
        for table, df in bronze_dfs.items()
    }
    gold = GoldLayer(spark, create_scratch_dir(spark))
    GoldJob(SilverView(FrameSource(on_time_dfs), gold), gold, inputs.rules).run()
    return GoldJob(
        SilverView(FrameSource(bronze_dfs), gold), gold, inputs.rules
    ).restate()

"""Audits of pipeline progress and output integrity, based on an object store listing.

These target stores where folder existence is the only record of progress. Each audit first aggregates
the listing to one row per folder, so later steps do not grow with the number of objects.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup
from smeltery.runtime import partition_values
from smeltery.sinks.partitioned import TARGET_FILE_BYTES
from smeltery.sources.listing import (
    BRONZE,
    GOLD,
    RAW,
    SILVER,
    batch_objects,
    output_objects,
    raw_files,
)
from smeltery.tables import ORDERS, Table


def batch_folders(listing: DataFrame) -> DataFrame:
    """Return size and last-modified time per layer, table and batch. Gold's state partitions are combined."""
    return (
        batch_objects(listing)
        .groupBy("layer", "table_name", "batch")
        .agg(
            F.count("*").alias("n_objects"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def listed_batches(listing: DataFrame, layer: str, table: Table) -> list[str]:
    """Return the names of a table's batch folders in the given layer."""
    return partition_values(
        batch_objects(_filter_by_prefix(listing, f"{layer}/{table.name}/"))
    )


def pending_folders(listing: DataFrame) -> DataFrame:
    """Return batches missing from bronze or silver but present one layer upstream, with their upstream size."""
    next_layer = F.when(F.col("layer") == RAW, BRONZE).when(
        F.col("layer") == BRONZE, SILVER
    )
    return (
        batch_folders(listing)
        .withColumn(
            "present",
            F.collect_set("layer").over(Window.partitionBy("table_name", "batch")),
        )
        .filter(~F.array_contains("present", next_layer))
        .select(
            next_layer.alias("layer"), "table_name", "batch", "n_objects", "total_bytes"
        )
    )


def incomplete_gold(listing: DataFrame, expected_states: Collection[str]) -> DataFrame:
    """Return the silver order batches that lack a gold folder for at least one expected state."""
    has_orders = (F.col("layer") == SILVER) & (F.col("table_name") == ORDERS.name)
    states = sorted(set(expected_states))
    missing = F.array_except(
        F.lit(states).cast("array<string>"), F.collect_set("state")
    )
    return (
        batch_objects(listing)
        .filter(has_orders | F.col("state").isin(states))
        .groupBy("batch")
        .agg(F.bool_or(has_orders).alias("has_orders"), missing.alias("missing"))
        .filter("has_orders AND size(missing) > 0")
        .selectExpr(
            "batch",
            "CAST(size(missing) AS BIGINT) AS n_missing",
            "array_join(missing, ',') AS missing_states",
        )
    )


def unfinished_folders(listing: DataFrame) -> DataFrame:
    """Return output folders that contain objects but no ``_SUCCESS`` marker."""
    path = F.col("path")
    return (
        output_objects(listing)
        .groupBy("folder")
        .agg(
            F.count("*").alias("n_objects"),
            F.count_if(path.contains("/_temporary/")).alias("n_temporary"),
            F.max("modified_at").alias("last_modified"),
            F.bool_or(path.endswith("/_SUCCESS")).alias("finished"),
        )
        .filter("NOT finished")
        .drop("finished")
    )


def late_files(listing: DataFrame) -> DataFrame:
    """Return raw files that arrived after their batch was last written to bronze."""
    bronze_batches = batch_folders(
        _filter_by_prefix(listing, f"{BRONZE}/")
    ).withColumnRenamed("last_modified", "loaded_at")
    seconds_late = (F.col("modified_at") - F.col("loaded_at")).cast("bigint")
    return (
        lookup(raw_files(listing), bronze_batches, ["table_name", "batch"], "inner")
        .filter("modified_at > loaded_at")
        .select(
            "path",
            "table_name",
            "batch",
            "loaded_at",
            seconds_late.alias("seconds_late"),
        )
    )


def layer_completion_times(
    listing: DataFrame, expected_states: Collection[str] = ()
) -> DataFrame:
    """Return each source batch's first arrival time, completion time per layer, and end-to-end latency to gold.

    A layer is complete once all its folders for the batch have a ``_SUCCESS`` marker and none is missing.
    Bronze and silver need a folder per delivered table, and gold needs one per expected state.
    """
    arrivals = raw_files(listing).groupBy("batch")
    arrivals = arrivals.agg(
        F.min("modified_at").alias("first_file_at"),
        F.collect_set("table_name").alias("tables"),
    )
    layer_status = (
        batch_objects(listing)
        .groupBy("batch", "layer", F.coalesce("state", "table_name").alias("name"))
        .agg(
            F.max("modified_at").alias("at"),
            F.bool_or(F.col("path").endswith("/_SUCCESS")).alias("finished"),
        )
        .groupBy("batch", "layer")
        .agg(
            F.max("at").alias("at"),
            F.bool_and("finished").alias("finished"),
            F.collect_set("name").alias("names"),
        )
    )
    states = F.lit(sorted(expected_states)).cast("array<string>")
    missing = F.array_except(
        F.when(F.col("layer") == GOLD, states).otherwise(F.col("tables")), "names"
    )
    completed_at = F.when(F.col("finished") & (F.size(missing) == 0), F.col("at"))
    completion_times = (
        F.max(F.when(F.col("layer") == layer, completed_at)).alias(
            f"{layer.lower()}_at"
        )
        for layer in (BRONZE, SILVER, GOLD)
    )
    timeline = (
        arrivals.join(layer_status, "batch")
        .groupBy("batch", "first_file_at")
        .agg(*completion_times)
    )
    return timeline.withColumn(
        "seconds_to_gold", (F.col("gold_at") - F.col("first_file_at")).cast("bigint")
    )


def fragmented_folders(
    listing: DataFrame, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return output folders with more than twice the data files needed at a target size of ``file_bytes``.

    Placeholders, markers and other files that Spark treats as hidden do not count as data files.
    """
    relative_path = F.substr("path", F.length("folder"))
    return (
        output_objects(listing)
        .filter(~relative_path.rlike(r"/([._]|\z)"))
        .groupBy("folder")
        .agg(F.count("*").alias("n_files"), F.sum("size_bytes").alias("total_bytes"))
        .withColumn(
            "n_files_needed",
            F.greatest(F.ceil(F.col("total_bytes") / file_bytes), F.lit(1)),
        )
        .filter("n_files > 2 * n_files_needed")
    )


def _filter_by_prefix(listing: DataFrame, prefix: str) -> DataFrame:
    return listing.filter(F.col("path").startswith(prefix))

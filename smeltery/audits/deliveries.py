"""Data quality audits for source rows: duplicate keys, missing values, volume anomalies and join fan-out."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.id_sets import count_packed, packed_id
from smeltery.functions.stamps import file_stamp
from smeltery.operators.cleaning import valid_rows
from smeltery.operators.counting import (
    combine_counts,
    count_per_batch,
    union_by_name,
    union_tables,
)
from smeltery.operators.dedupe import newest_per_batch
from smeltery.operators.joins import lookup
from smeltery.tables import Frames, Table

BASELINE_BATCHES = 7


def find_duplicate_keys(source_dfs: Frames) -> DataFrame:
    """Find duplicate keys within each batch, distinguishing exact duplicates from conflicting versions.

    ``tied`` is true when several versions share the latest timestamp, so deduplication needs a tiebreaker.
    """

    def get_duplicate_rows(table: Table) -> DataFrame:
        df = source_dfs[table]
        key_columns = [table.key, "batch"]
        duplicate_keys = (
            df.groupBy(*key_columns).count().filter("count > 1").select(*key_columns)
        )
        version = F.to_json(F.struct(*table.attributes)).alias("version")
        return lookup(df, duplicate_keys, key_columns, "left_semi").select(
            "batch",
            F.col(table.key).alias("row_key"),
            "file_name",
            file_stamp("file_name").alias("timestamp"),
            version,
        )

    negated_timestamp = -F.concat(F.lit("1"), F.replace("timestamp", F.lit("_"))).cast(
        "bigint"
    )
    min_latest_version = F.min(F.struct(negated_timestamp, "version"))["version"]
    max_latest_version = F.max(F.struct("timestamp", "version"))["version"]
    return (
        union_tables(source_dfs, get_duplicate_rows)
        .groupBy("table_name", "batch", "row_key")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("file_name").alias("n_files"),
            F.count_distinct("version").alias("n_versions"),
            (min_latest_version != max_latest_version).alias("tied"),
        )
    )


def profile_columns(source_dfs: Frames) -> DataFrame:
    """Compute row, null, empty-string and exact distinct counts and max string length per table, batch and column.

    Columns of the same type are stacked together and identified by index, which avoids casting values
    and shuffling column names.
    """
    columns = [(table, name) for table in source_dfs for name in table.columns]

    def stack_columns(table: Table, sql_type: str) -> DataFrame:
        names = table.columns_of(sql_type)
        stack_args = ", ".join(
            f"{columns.index((table, name))}, {name}" for name in names
        )
        return source_dfs[table].selectExpr(
            "batch", f"stack({len(names)}, {stack_args}) AS (number, value)"
        )

    profiles = union_by_name(
        _profile_cells(
            union_by_name(
                stack_columns(table, sql_type)
                for table in source_dfs
                if table.columns_of(sql_type)
            ),
            sql_type,
        )
        for sql_type in sorted({table.types[name] for table, name in columns})
    )
    return profiles.select(
        F.get(F.lit([table.name for table, _ in columns]), "number").alias(
            "table_name"
        ),
        "batch",
        F.get(F.lit([name for _, name in columns]), "number").alias("column_name"),
        *profiles.drop("number", "batch").columns,
    )


def detect_volume_anomalies(source_dfs: Frames) -> DataFrame:
    """Compare each table's row count per batch with the median of the previous seven batches."""
    counts = combine_counts(
        (count_per_batch(df, table.name) for table, df in source_dfs.items()), ["batch"]
    )
    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("batch")
        .rowsBetween(-BASELINE_BATCHES, -1)
    )
    prior_counts = F.sort_array(F.collect_list("n_rows").over(baseline_window))
    n_rows = F.col("n_rows")
    baseline = F.col("baseline")
    verdict = (
        F.when(n_rows == 0, "missing")
        .when(baseline.isNull(), "no_baseline")
        .when(n_rows * 2 < baseline, "low")
        .when(n_rows > baseline * 2, "high")
        .otherwise("ok")
    )
    return (
        counts.unpivot("batch", None, "table_name", "n_rows")
        .withColumn(
            "baseline",
            F.when(
                F.size(prior_counts) == BASELINE_BATCHES,
                F.get(prior_counts, BASELINE_BATCHES // 2),
            ),
        )
        .select("table_name", "batch", "n_rows", "baseline", verdict.alias("verdict"))
    )


def join_fanout(bronze: Frames) -> DataFrame:
    """Count the rows a join would produce without deduplicating the parent table, without materializing them."""

    def build_histogram(table: Table) -> DataFrame:
        join_key = table.parent.key
        parent_counts = (
            bronze[table.parent].groupBy(join_key).agg(F.count("*").alias("copies"))
        )
        joined = lookup(
            newest_per_batch(bronze[table], table), parent_counts, [join_key], "inner"
        )
        return joined.groupBy("batch", "copies").agg(
            F.count("*").alias("n_rows"), F.sum("copies").alias("n_joined_rows")
        )

    return union_tables(
        [table for table in bronze if table.parent in bronze], build_histogram
    )


def valid_rows_with_counts(source_df: DataFrame, table: Table) -> DataFrame:
    """Return the distinct valid rows in each batch with their occurrence counts."""
    return (
        valid_rows(source_df, table)
        .groupBy(*table.columns, "batch")
        .agg(F.count("*").alias("copies"))
    )


def _profile_cells(cells: DataFrame, sql_type: str) -> DataFrame:
    word, bit = packed_id(cells, "value")
    length = F.length("word") if sql_type == "string" else F.lit(None).cast("int")
    return (
        cells.groupBy("number", "batch", word.alias("word"))
        .agg(F.count("*").alias("count"), F.bit_or(bit).alias("bits"))
        .groupBy("number", "batch")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col("word").isNull(), F.col("count")).otherwise(0)).alias(
                "n_null"
            ),
            F.sum(F.when(length == 0, F.col("count")).otherwise(0)).alias("n_empty"),
            count_packed("bits").alias("n_distinct"),
            F.max(length).alias("max_length"),
        )
    )

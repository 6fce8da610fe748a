"""Data quality audits for raw CSV files. Each audit takes a DataFrame of files and scans it once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.casts import compatible_type_mask, narrowest_type
from smeltery.functions.csv_text import split_file
from smeltery.operators.joins import lookup
from smeltery.runtime import repartition_small_scan
from smeltery.sources.csv_records import case_by_table, cell, extra_names, extra_values
from smeltery.sources.csv_table import parse_file_records, with_header
from smeltery.sources.listing import is_raw_file, raw_files
from smeltery.tables import TABLES


def build_file_manifest(files: DataFrame) -> DataFrame:
    """Return each file's load status, record count, and counts of records with too few or too many fields.

    A multipart delivery counts as one file, and its size is that of the uncompressed text.
    """
    file_stats = repartition_small_scan(files, "path").select(
        "path",
        F.coalesce(
            "unread_bytes", F.octet_length("content") - F.col("repeated_bytes")
        ).alias("n_bytes"),
        F.when(is_raw_file(), F.transform(split_file(F.col("content")), F.size)).alias(
            "widths"
        ),
    )
    n_lines = F.max(F.array_size("widths"))
    status = (
        F.when(n_lines.isNull(), "ignored")
        .when(n_lines == 0, "empty")
        .when(n_lines == 1, "header_only")
    )
    header_width = F.get("widths", 0)
    record_widths = F.filter("widths", lambda _, position: position > 0)
    widths_by_metric = {
        "n_records": record_widths,
        "n_short": F.filter(record_widths, lambda width: width < header_width),
        "n_long": F.filter(record_widths, lambda width: width > header_width),
    }
    counts = (
        F.sum(F.array_size(widths)).alias(name)
        for name, widths in widths_by_metric.items()
    )
    size = F.sum("n_bytes").alias("n_bytes")
    return file_stats.groupBy("path").agg(
        status.otherwise("loaded").alias("status"), size, *counts
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report missing and extra header columns relative to the declared schema, per table and batch."""
    missing = F.array_except(
        case_by_table(lambda table: F.lit(table.columns)), "header"
    )
    columns_by_status = F.create_map(
        F.lit("missing"), missing, F.lit("extra"), case_by_table(extra_names)
    )
    first_parts = raw_files(files).filter("repeated_bytes = 0")
    drift_counts = (
        with_header(first_parts)
        .select(
            "table_name", "batch", F.explode(columns_by_status).alias("status", "names")
        )
        .select(
            "table_name", "batch", F.explode("names").alias("column_name"), "status"
        )
        .groupBy("table_name", "batch", "column_name", "status")
        .agg(F.count("*").alias("n_files"))
    )
    file_counts = first_parts.groupBy("table_name", "batch").agg(
        F.count("*").alias("n_batch_files")
    )
    return lookup(drift_counts, file_counts, ["table_name", "batch"])


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per table, batch and header column."""
    by_column = _explode_cells(files).groupBy("table_name", "batch", "column_name")
    return by_column.agg(_inferred_type(), F.count("text").alias("n_values"))


def infer_table_types(files: DataFrame) -> dict[str, dict[str, str]]:
    """Infer the narrowest type that fits all non-empty values across batches, per table and declared column."""
    declared_cells = _explode_cells(files).filter(
        F.array_contains(
            case_by_table(lambda table: F.lit(table.columns)), F.col("column_name")
        )
    )
    inferred = {
        row[:2]: row[2]
        for row in declared_cells.groupBy("table_name", "column_name")
        .agg(_inferred_type())
        .collect()
    }
    return {
        table.name: {
            name: inferred.get((table.name, name), "string") for name in table.columns
        }
        for table in TABLES
    }


def summarize_bad_cells(bad_records: DataFrame) -> DataFrame:
    """Count the invalid cells in quarantined records by file, column and raw value."""
    return (
        bad_records.withColumn("column_name", F.explode("bad_columns"))
        .groupBy(
            "path",
            "column_name",
            cell(F.col("column_name")).alias("raw_value"),
            "table_name",
            "batch",
        )
        .agg(F.count("*").alias("n_cells"))
    )


def undeclared_values(files: DataFrame) -> DataFrame:
    """Return every non-empty value in an undeclared column, with its record key.

    Only files with undeclared columns are parsed beyond the header.
    """
    drifted_files = with_header(raw_files(files)).filter(
        F.size(case_by_table(extra_names)) > 0
    )
    return extra_values(parse_file_records(drifted_files))


def _explode_cells(files: DataFrame) -> DataFrame:
    """Return one row per record and ``column_name``, with the value in ``text`` (null if empty)."""
    # Keep header rows as records with null values so that header-only files still report their columns.
    text = F.when(
        F.col("record_number") > 0,
        F.nullif(F.get("cells", F.col("position")), F.lit("")),
    )
    return (
        parse_file_records(raw_files(files), keep_headers=True)
        .select("*", F.posexplode_outer("header").alias("position", "column_name"))
        .withColumn("text", text)
    )


def _inferred_type() -> Column:
    return narrowest_type(F.bit_and(compatible_type_mask(F.col("text")))).alias(
        "inferred_type"
    )

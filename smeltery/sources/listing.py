"""Object store listings, such as inventory reports, with one row per object.

Paths are relative to the store and start with the layer. Folders are only path prefixes, so a
placeholder object or a file left by a failed write is enough for a folder to exist.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.tables import FACT_TABLE, TABLE_NAMES, ddl

LISTING_TYPES = {
    "path": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp_ntz",
}

RAW = "Raw"
BRONZE = "Bronze"
SILVER = "Silver"
GOLD = "Gold"

_TABLE = f"(?:{'|'.join(TABLE_NAMES)})"
_RAW_FILE = rf"^{RAW}/{_TABLE}/[^/]+/[^/]+\.csv\z"
_TABLE_FOLDER = f"^(?:{RAW}|{BRONZE}|{SILVER})/{_TABLE}/[^/]+/"
_GOLD_FOLDER = f"^{GOLD}/{FACT_TABLE}/[^/]+/[^/]+/"
_OUTPUT_FOLDER = (
    f"^(?:{BRONZE}|{SILVER}|{SILVER}/quarantine)/{_TABLE}/[^/]+/|{_GOLD_FOLDER}"
)


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read an object listing from Parquet."""
    return spark.read.schema(ddl(LISTING_TYPES)).parquet(path)


def path_segment(position: int) -> Column:
    """Return the segment of ``path`` at a 1-based position. The path must have at least that many segments."""
    return F.substring_index(F.substring_index("path", "/", position), "/", -1)


def is_raw_file() -> Column:
    """Check whether ``path`` matches ``Raw/<table>/<batch>/<name>.csv`` for one of the four tables."""
    return F.col("path").rlike(_RAW_FILE)


def raw_files(listing_df: DataFrame) -> DataFrame:
    """Filter a listing to raw CSV files and add their ``table_name`` and ``batch``."""
    return listing_df.filter(is_raw_file()).withColumns(
        {"table_name": path_segment(2), "batch": path_segment(3)}
    )


def batch_objects(listing_df: DataFrame) -> DataFrame:
    """Filter to objects in batch folders and add ``layer``, ``table_name``, ``batch`` and, for gold, ``state``."""
    is_gold = F.col("path").startswith(f"{GOLD}/")
    return listing_df.filter(
        F.col("path").rlike(f"{_TABLE_FOLDER}|{_GOLD_FOLDER}")
    ).withColumns(
        {
            "layer": path_segment(1),
            "table_name": path_segment(2),
            "state": F.when(is_gold, path_segment(3)),
            "batch": F.when(is_gold, path_segment(4)).otherwise(path_segment(3)),
        }
    )


def output_objects(listing_df: DataFrame) -> DataFrame:
    """Filter a listing to job outputs, including quarantine, and add their batch ``folder``."""
    return listing_df.withColumn(
        "folder", F.regexp_extract("path", _OUTPUT_FOLDER, 0)
    ).filter("folder != ''")

"""Track changes to each key's values across batches.

The input has at most one row per key and batch, so window partitions are bounded by the number of
batches, regardless of how many times a key was delivered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def changes(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each key's first row and every row where ``columns`` differ from the key's previous batch.

    The prior values are in the ``previous`` struct, which is null for the first row. The comparison
    is null-safe and treats null and the empty string as different.
    """
    values = F.struct(*columns)
    previous = F.lag(values).over(Window.partitionBy(key).orderBy("batch"))
    return df.withColumn("previous", previous).filter(
        ~F.col("previous").eqNullSafe(values)
    )


def build_scd2_history(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Build a type 2 slowly changing dimension, with one row per consecutive run of equal values.

    Adds ``version`` (1-based), ``valid_from``, ``valid_to`` (the next version's start, or null)
    and ``seen_in`` (the batches containing the version).
    """
    values = F.struct(*columns)
    window = Window.partitionBy(key).orderBy("batch")
    return (
        df.withColumn("starts_version", ~F.lag(values).over(window).eqNullSafe(values))
        .withColumn("version", F.count_if("starts_version").over(window).cast("int"))
        .groupBy(key, "version", *columns)
        .agg(
            F.min("batch").alias("valid_from"),
            F.sort_array(F.collect_list("batch")).alias("seen_in"),
        )
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(Window.partitionBy(key).orderBy("version")),
        )
    )

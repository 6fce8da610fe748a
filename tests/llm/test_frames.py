"""Tests for row numbering within skewed groups."""

from pyspark.sql import functions as F

from smeltery.llm.frames import number_within_groups
from tests.llm.corpus import get_executed_plan


def test_numbers_skewed_groups_with_balanced_partitions_and_one_shuffle(spark):
    df = spark.range(32_000).selectExpr(
        "id", "int(if(id % 3 = 0, 0, id % 11)) AS source"
    )
    numbered_df, group_sizes = number_within_groups(df, "source", ["id"], "number")
    pdf = numbered_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert all(
        sorted(group.number) == list(range(group_sizes[source]))
        for source, group in pdf.groupby("source")
    )
    partition_sizes = pdf.task.value_counts()
    assert (
        len(partition_sizes) == 8
        and partition_sizes.max() < 1.15 * partition_sizes.mean()
    )
    assert get_executed_plan(numbered_df).count("- Exchange") == 1

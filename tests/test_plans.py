"""Tests for the physical plan properties that determine behaviour at scale."""

import re

import pytest
from pyspark.sql import functions as F

from smeltery.operators.cooccurrence import frequent_pairs
from smeltery.operators.dedupe import newest_per_batch
from smeltery.operators.joins import flag_matched, keep_matched
from smeltery.plans.gold import SilverView, GoldJob
from smeltery.plans.silver import SilverJob
from smeltery.queries import layers, quality, reports
from smeltery.queries.inputs import FolderInputs
from smeltery.runtime import create_small_df
from smeltery.sinks.layers import GoldLayer, SilverLayer
from smeltery.sinks.partitioned import PartitionedTable, rebalance_for_write
from smeltery.sources.deliveries import ParquetDeliveries, delivery_path
from smeltery.tables import ITEMS, PRODUCTS
from tests.rows import DAY_1, DAY_2, single_sale_rows, corrupt_files, values

BROADCAST_DISABLED_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.shuffle.partitions": "32",
}


def get_executed_plan(df):
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().partition("== Initial Plan ==")[0]


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(0, 120_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )


@pytest.mark.parametrize(
    "match", [keep_matched, lambda *args: flag_matched(*args, "found")]
)
def test_skew_join_applies_between_aggregations_on_join_key(
    spark, configure, skewed, match
):
    configure({**BROADCAST_DISABLED_CONF, **TINY_PARTITIONS_CONF})
    joined_df = match(skewed, spark.range(1000).selectExpr("id DIV 2 AS key"), ["key"])
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max(F.hash("*")))
    )


def test_dedupe_applies_partial_window_group_limit_before_shuffle(spark, small_dir):
    plan = get_executed_plan(
        newest_per_batch(ParquetDeliveries(spark, small_dir).read(ITEMS), ITEMS)
    )
    _, before_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)


def test_rebalance_splits_only_skewed_partitions_across_write_tasks(
    spark, configure, skewed, tmp_path
):
    configure(TINY_PARTITIONS_CONF)
    table = PartitionedTable(
        spark, str(tmp_path), {"payload": "bigint", "batch": "string"}
    )
    table.write(
        rebalance_for_write(
            skewed.selectExpr("payload", "if(key = 1, 'small', 'hot') AS batch"),
            "batch",
        )
    )
    assert len(list(tmp_path.glob("batch=hot/*.parquet"))) > 3
    assert len(list(tmp_path.glob("batch=small/*.parquet"))) == 1
    assert len(table.read(["small"]).inputFiles()) == 1


def test_batch_filter_is_pushed_down_to_scan(spark, small_dir):
    assert "PushedFilters: [In(batch" in get_executed_plan(
        ParquetDeliveries(spark, small_dir).read(PRODUCTS, ["a", "b"])
    )


def test_fact_sales_scans_items_once_and_prunes_products_to_key_columns(
    spark, configure, small_dir
):
    configure(BROADCAST_DISABLED_CONF)
    plan = get_executed_plan(layers.fact_sales(spark, small_dir))
    scans = [
        re.sub(r"#\d+L?", "", scan)
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]
    assert sum(scan.startswith("order_item_id") for scan in scans) == 1
    assert [scan for scan in scans if scan.startswith("product_id")] == [
        "product_id,batch"
    ]


def test_sales_without_details_prune_customer_and_product_names(spark, small_dir):
    inputs = FolderInputs(spark, small_dir)
    for sales_df in (inputs.totals(), inputs.lines(details=[])):
        assert not re.search("full_name|product_name", get_executed_plan(sales_df))


def test_small_silver_run_prefilters_parent_history_with_broadcast_semi_join(
    spark, configure, small_dir, tmp_path
):
    configure(BROADCAST_DISABLED_CONF)
    source = ParquetDeliveries(spark, small_dir)
    silver = SilverLayer(spark, str(tmp_path))
    plans = []
    silver.replace = lambda table, checked, batches: plans.append(
        get_executed_plan(checked)
    )
    SilverJob(source, silver, ITEMS).run(skip=sorted(source.versions(ITEMS))[:-3])
    assert re.search(r"BroadcastHashJoin \[order_id.*LeftSemi", plans[0])


def test_incremental_gold_run_skips_order_and_item_files_of_other_batches(
    spark, tmp_path
):
    for sale_id, batch in enumerate([DAY_1, DAY_2]):
        for table, rows in single_sale_rows(sale_id, batch=batch).items():
            raw_df = create_small_df(spark, table.delivered_types, rows)
            raw_df.write.parquet(
                delivery_path(tmp_path, table), mode="append", partitionBy="batch"
            )
    corrupt_files(tmp_path.glob(f"raw_order*/batch={DAY_1}/*.parquet"))
    gold = GoldLayer(spark, str(tmp_path / "gold"))
    GoldJob(SilverView(ParquetDeliveries(spark, str(tmp_path)), gold), gold).run(
        only=[DAY_2]
    )
    assert values(gold.read(), "batch") == [DAY_2]


def test_frequent_pairs_generates_pairs_once_with_large_groups(spark):
    memberships_df = spark.range(600).selectExpr(
        "if(id < 100, 0, id DIV 4) AS group_id", "id % 100 AS member"
    )
    assert (
        get_executed_plan(frequent_pairs(memberships_df, 3, large_group=10)).count(
            "Generate posexplode"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        layers.enrich_silver,
        layers.items_priced_as_of,
        quality.gold_run_audit,
        reports.customer_value,
        reports.product_revenue_classes,
        reports.state_daily_sales,
        reports.fuzzy_customer_matches,
    ],
)
def test_plan_has_no_cross_join_single_partition_python_udf_or_repeated_item_scan(
    spark, configure, small_dir, query
):
    configure(BROADCAST_DISABLED_CONF)
    plan = get_executed_plan(query(spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|EvalPython", plan)
    assert plan.count("FileScan parquet [order_item_id") <= 1

"""Tests for shuffle volume, storage size and per-task input size. All data is synthetic."""

import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, Observation
from pyspark.sql import functions as F

from smeltery import Lake, Settings, runtime
from smeltery.audits import lake as lake_audits
from smeltery.audits.lake import row_changes
from smeltery.operators import dedupe, joins, sales
from smeltery.plans import gold, star
from smeltery.plans.gold import SilverView, GoldJob
from smeltery.plans.withdrawals import erase_customers
from smeltery.queries import layers, progress, quality, upkeep
from smeltery.queries.statements import statement, statement_of
from smeltery.settings import DEFAULT_EXPECTED_STATES
from smeltery.sinks.layers import BronzeLayer, GoldLayer
from smeltery.sinks.partitioned import PartitionedTable
from smeltery.sources.deliveries import FrameSource, ParquetDeliveries, delivery_path
from smeltery.streaming import layers as streaming
from smeltery.streaming.matches import OrderItemMatches
from smeltery.streaming.runner import Schedule, run_stream, stream_deliveries
from smeltery.tables import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, TABLES
from tests.comparison import assert_matches_sql
from tests.rows import (
    DAY_1,
    DAY_2,
    EVENING,
    customer_row,
    rows_by_table,
    item_row,
    single_sale_rows,
    order_row,
    product_row,
    create_bronze_df,
    values,
)
from tests.test_plans import BROADCAST_DISABLED_CONF, get_executed_plan


@pytest.fixture
def large(monkeypatch, configure):
    """Treat every input as large and disable automatic broadcast joins."""
    monkeypatch.setattr(runtime, "SMALL_INPUT_BYTES", -1, raising=False)
    configure(BROADCAST_DISABLED_CONF)


@pytest.fixture
def lake(spark, inbox, tmp_path):
    """Return a lake whose raw input has two daily batches with one sale each."""
    inbox.deliver(single_sale_rows(1, batch=DAY_1), single_sale_rows(2, batch=DAY_2))
    paths = {
        f"{layer}_path": str(tmp_path / layer) for layer in ("bronze", "silver", "gold")
    }
    return Lake(
        spark, Settings(inbox.path, raw_format="parquet", star_schema=True, **paths)
    )


def count_shuffles(df):
    return get_executed_plan(df).count("Exchange hashpartitioning")


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""

    def count(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count(node.plan())
        n_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return n_records + sum(
            count(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return count(df._jdf.queryExecution().executedPlan())


def test_row_changes_diffs_only_changed_batches(spark, large):
    schema = {
        "layer": "string",
        "table_name": "string",
        "batch": "string",
        "digest": "bigint",
    }
    before_df, after_df = (
        runtime.create_small_df(
            spark,
            schema,
            [("Bronze", "t", DAY_1, 7), *(("Bronze", "t", DAY_2, n) for n in digests)],
        )
        for digests in ([1, 1, 1, 2**63 - 1], [1, 5, 6, 2**63 - 1])
    )
    changes_df = row_changes(before_df, after_df).drop("layer", "table_name")
    assert values(changes_df) == [(DAY_1, 1, 1, 0, 0), (DAY_2, 4, 4, 2, 2)]
    assert (
        "BroadcastHashJoin"
        in get_executed_plan(changes_df).rpartition("Exchange hashpartitioning")[2]
    )


def test_silver_shuffles_once(lake, large):
    lake.load_bronze([ORDERS, ITEMS])
    shuffle_counts = []
    lake.silver.replace = lambda table, validated_df, batches: shuffle_counts.append(
        count_shuffles(validated_df)
    )
    lake.refine_silver([ITEMS])
    assert shuffle_counts == [1]


def test_batch_slices_splits_only_large_batches_and_returns_none_for_hot_key(spark):
    raw_rows = [item_row(n * 64, 1) for n in range(40)] + [
        item_row(1, 1, batch=DAY_2),
        item_row(640, 1, batch=DAY_2),
    ]
    df = create_bronze_df(
        spark, ITEMS, [*raw_rows, item_row(64, 2, file=EVENING), item_row(None, 1)]
    )
    slice_col = dedupe.batch_slices(df, ITEMS, size=10)
    assert values(
        df.select("batch", slice_col).distinct().groupBy("batch").count()
    ) == [(DAY_1, 5), (DAY_2, 1)]
    assert values(dedupe.latest_per_slice(df, ITEMS, slice_col)) == values(
        dedupe.newest_per_batch(df, ITEMS)
    )
    assert (
        dedupe.batch_slices(
            create_bronze_df(spark, ITEMS, [item_row(1, 1)] * 11), ITEMS, size=10
        )
        is None
    )


@pytest.mark.parametrize("max_words", [0, 100])
def test_flag_matched_gives_same_result_with_and_without_broadcast(
    spark, monkeypatch, large, max_words
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_WORDS", max_words)
    schema = {"id": "bigint", "batch": "string"}
    known_keys = [(-1, "a"), (1, "a"), (63, "b")]
    null_keys = [(None, "a"), (1, None)]
    df = runtime.create_small_df(
        spark,
        schema,
        [*known_keys, *null_keys, (2, "a"), (1, "b"), (63, "a"), (640, "a")],
    )
    flagged_df = joins.flag_matched(
        df,
        runtime.create_small_df(spark, schema, known_keys * 2 + null_keys),
        [*schema],
        "found",
        df,
    )
    assert values(flagged_df) == [(*key, key in known_keys) for key in values(df)]
    assert (count_shuffles(flagged_df) == 0) == (max_words > 0)


def test_rollback_matches_sql_for_large_input(spark, large, awkward_dir):
    query = upkeep.delivery_rollback
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, statement_of(query))


def test_rollback_hashes_only_rewritten_batches(spark, monkeypatch, inbox):
    hashed_partitions = set()
    original_digest = lake_audits._digest

    def spy_digest(df):
        hashed_partitions.update(
            re.search(r"(\w+)/table=(\w+)/batch=([^/]+)", file).groups()
            for file in df.inputFiles()
        )
        return original_digest(df)

    monkeypatch.setattr(lake_audits, "_digest", spy_digest)
    invalid_items = [
        item_row(None, None, file=EVENING),
        item_row(None, 3, batch=""),
        item_row(9, 1, quantity=-1, file=EVENING),
    ] * 2
    inbox.deliver(
        single_sale_rows(1),
        {**single_sale_rows(2, batch=DAY_2), CUSTOMERS: []},
        single_sale_rows(3, None, batch=""),
    )
    inbox.deliver(
        rows_by_table(
            [customer_row(1, None, file=EVENING), customer_row(2, file=EVENING)],
            items=invalid_items,
        )
    )
    counts = {
        row[:3]: row[3:]
        for row in values(upkeep.delivery_rollback(spark, inbox.path, "20240301_20"))
    }
    expected_changes = {
        ("Bronze", CUSTOMERS.name, DAY_1): (3, 1, 2, 0),
        ("Bronze", ITEMS.name, DAY_1): (5, 1, 4, 0),
        ("Silver", CUSTOMERS.name, DAY_1): (2, 1, 2, 1),
        ("Silver", ORDERS.name, DAY_2): (1, 0, 1, 0),
        ("Quarantine", ITEMS.name, DAY_1): (1, 0, 1, 0),
        ("Gold", "fact_sales", DAY_1): (1, 1, 1, 1),
        ("Gold", "fact_sales", DAY_2): (1, 0, 1, 0),
    }
    assert {
        partition: counts.pop(partition) for partition in expected_changes
    } == expected_changes
    assert counts.pop(("Bronze", ITEMS.name, "")) == (3, 3, 0, 0)
    assert list(counts.values()) == [(1, 1, 0, 0)] * 18
    reprocessed_partitions = {
        ("Silver", ITEMS.name, DAY_1),
        ("Silver", f"{ITEMS.name}_quarantine", DAY_1),
    }
    assert hashed_partitions - expected_changes.keys() == reprocessed_partitions


def test_rollback_with_no_matching_files_only_counts_rows(spark, inbox):
    inbox.deliver(rows_by_table([customer_row(1), customer_row(1), customer_row(None)]))
    counts_df = upkeep.delivery_rollback(spark, inbox.path).drop("table_name", "batch")
    assert values(counts_df) == [("Bronze", 3, 3, 0, 0), ("Silver", 1, 1, 0, 0)]


def test_star_facts_are_written_directly_from_items(lake):
    input_files = []
    original_replace = lake.star.facts.replace
    lake.star.facts.replace = lambda df, batches: (
        input_files.extend(df.inputFiles()),
        original_replace(df, batches),
    )
    lake.star.catch_up(lake.raw)
    assert any(ITEMS.name in file for file in input_files)
    assert values(lake.star.read(), "customer_id", "product_id", "date_key") == [
        (1, 1, 20240301),
        (2, 1, 20240301),
    ]


def count_shuffles_with_column(df, column):
    """Execute the DataFrame and count the shuffles whose schema includes the column."""

    def count(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count(node.plan())
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        return shuffles_column + sum(
            count(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return count(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize(("n_orders", "expected"), [(40, 2), (1, 3)])
def test_star_fact_write_reuses_order_join_partitioning_unless_skewed(
    monkeypatch, inbox, lake, large, n_orders, expected
):
    monkeypatch.setattr(star, "_ROWS_PER_SLICE", 20, raising=False)
    order_by_item = {
        item_id: 64 * (1 + item_id % n_orders) for item_id in range(100, 140)
    }
    orders = [order_row(order_id, 1) for order_id in set(order_by_item.values())]
    inbox.deliver(
        rows_by_table(
            orders=orders,
            items=[item_row(*ids) for ids in order_by_item.items()]
            + [item_row(9, None)] * 30,
        )
    )
    shuffle_counts = []
    original_replace = lake.star.facts.replace

    def spy_replace(df, batches):
        shuffle_counts.append(count_shuffles_with_column(df, "order_item_id"))
        original_replace(df, batches)

    lake.star.facts.replace = spy_replace
    lake.star.catch_up(lake.raw)
    assert values(lake.star.facts.read(), "order_item_id", "order_id") == [
        (1, 1),
        (2, 2),
        *order_by_item.items(),
    ]
    assert shuffle_counts == [expected]


def test_star_schema_matches_sql_for_large_input_with_nulls_and_duplicates(
    spark, large, awkward_dir
):
    joined_df = layers.sales_star_schema(spark, awkward_dir).drop(
        "customer_key", "product_key", "date_key"
    )
    assert_matches_sql(joined_df, awkward_dir, statement("star_lines"))


@pytest.mark.parametrize(("layout", "expected"), [("batch", 0), ("product_id", 1)])
def test_bronze_ingestion_shuffles_only_when_files_mix_batches(
    spark, large, tmp_path, layout, expected
):
    rows = [
        product_row(product_id, batch)
        for product_id in range(40)
        for batch in (DAY_1, DAY_2)
    ]
    raw_df = runtime.create_small_df(spark, PRODUCTS.delivered_types, rows)
    raw_df.repartition(4, layout).write.parquet(delivery_path(tmp_path, PRODUCTS))
    assert (
        count_shuffles(ParquetDeliveries(spark, str(tmp_path)).open(PRODUCTS).rows)
        == expected
    )


def test_loaded_and_erased_batches_use_zstd_compression(spark, lake, tmp_path):
    lake.load_bronze([CUSTOMERS])
    erase_customers(lake, spark.range(1, 2).toDF("customer_id"))
    assert values(lake.bronze.read(CUSTOMERS), "customer_id", "full_name") == [
        (1, None),
        (2, "Ann"),
    ]
    files = tmp_path.glob("bronze/*/batch=*/*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_enrichment_joins_products_last_and_checks_foreign_keys_without_shuffle(
    spark, inbox, large
):
    inbox.deliver(single_sale_rows(1))
    enriched_df = layers.enrich_silver(spark, inbox.path)
    plan = get_executed_plan(enriched_df)
    assert "product_id" in re.search(r"Join \[.*?\]", plan)[0]
    assert not re.search("hashpartitioning.*_word", plan)
    assert values(enriched_df, "product_name", "markdown", "customer_state") == [
        ("Rake", Decimal(2), "CA")
    ]


def test_tables_are_cleaned_once_for_expected_states_and_facts(lake):
    source = SilverView(lake.raw, lake.gold)
    cleaned_tables = []
    original_read = source.read
    source.read = lambda table, batches: cleaned_tables.append(table) or original_read(
        table, batches
    )
    assert GoldJob(source, lake.gold).run().n_facts == 2
    assert cleaned_tables.count(CUSTOMERS) == cleaned_tables.count(ORDERS) == 1


@pytest.mark.parametrize(
    ("states", "orders", "expected"),
    [
        (
            ["CA", "WA", None, ""],
            [
                order_row(1, 1),
                order_row(1, 1),
                order_row(2, 99, batch=DAY_2),
                order_row(None, 1),
            ],
            ["CA", "WA"],
        ),
        ([None, None], [order_row(1, 1)], ["Unknown"]),
        (["CA"], [order_row(1, 0, "CANCELLED", batch="")], ["OR"]),
        (["CA"], [order_row(1, None)], sorted(DEFAULT_EXPECTED_STATES)),
    ],
)
def test_expected_states_are_derived_without_scanning_cleaned_tables(
    spark, monkeypatch, caplog, inbox, tmp_path, states, orders, expected
):
    scanned_files = []
    original_partition_values = gold.partition_values

    def spy_partition_values(df, *args):
        scanned_files.extend(df.inputFiles())
        return original_partition_values(df, *args)

    monkeypatch.setattr(gold, "partition_values", spy_partition_values)
    latest_customers = [
        customer_row(customer_id, state, file=EVENING)
        for customer_id, state in enumerate(states)
    ] * 2
    other_customers = [
        customer_row(0, "TX"),
        customer_row(None, "NY"),
        customer_row(0, "NV", DAY_2),
        customer_row(0, "OR", ""),
    ]
    inbox.deliver(rows_by_table(latest_customers + other_customers, orders))
    gold_layer = GoldLayer(spark, str(tmp_path / "gold"))
    GoldJob(
        SilverView(ParquetDeliveries(spark, inbox.path), gold_layer), gold_layer
    ).run()
    assert f"no sales in the expected states {expected}" in caplog.text
    assert scanned_files == []


@pytest.mark.parametrize("first", TABLES, ids=lambda table: table.name)
def test_stream_to_gold_handles_any_table_arriving_first(spark, inbox, tmp_path, first):
    bronze_layer = BronzeLayer(spark, str(tmp_path / "bronze"))
    gold_layer = GoldLayer(spark, str(tmp_path / "gold"))
    inbox.deliver({first: single_sale_rows(1, state=None)[first]})
    streams = {table: stream_deliveries(spark, inbox.path, table) for table in TABLES}
    run_stream(
        spark,
        lambda: streaming.stream_to_gold(
            streams, bronze_layer, gold_layer, Schedule(str(tmp_path / "checkpoint"))
        ),
    )
    assert list(gold_layer.ledger.versions()) == [DAY_1]
    assert values(gold_layer.read()) == []


def test_write_limits_input_size_per_task(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(runtime, "SCAN_BYTES_PER_TASK", 16_000, raising=False)
    df = spark.range(0, 40_000, 1, 1).selectExpr(
        "xxhash64(id) AS payload", "'one' AS batch"
    )
    df.write.option("parquet.block.size", 8_000).parquet(str(tmp_path / "in"))
    table = PartitionedTable(
        spark, str(tmp_path / "out"), {"payload": "bigint", "batch": "string"}
    )
    table.write(spark.read.parquet(str(tmp_path / "in")))
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("out/*/*.parquet")
    ]
    assert sum(rows_per_file) == 40_000
    assert max(rows_per_file) <= 4_000


def is_product_lookup_shuffle_free(job):
    plans = []
    original_replace = job.gold.stored.replace
    job.gold.stored.replace = lambda df, batches: (
        original_replace(df, batches),
        plans.append(get_executed_plan(df)),
    )
    assert job.run().n_facts == 2
    return not re.search("hashpartitioning.*_word.*batch", plans[0])


def test_gold_does_not_shuffle_items_for_product_lookup(lake, large):
    assert is_product_lookup_shuffle_free(GoldJob(lake.raw, lake.gold))


def test_compaction_shuffles_once(spark, monkeypatch, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), {"id": "bigint", "batch": "string"})
    table.write(spark.range(0, 40, 1, 4).selectExpr("id", "'one' AS batch"))
    shuffles = []
    original_write = PartitionedTable._write

    def spy_write(self, df, mode):
        shuffles.extend(re.findall(r"\bExchange", get_executed_plan(df)))
        original_write(self, df, mode)

    monkeypatch.setattr(PartitionedTable, "_write", spy_write)
    assert table.compact() == ["one"]
    assert len(shuffles) == len(table.read().inputFiles()) == 1
    assert values(table.read(), "id") == list(range(40))


def test_order_item_matching_limits_micro_batch_input_size_per_task(
    spark, monkeypatch, inbox, tmp_path
):
    monkeypatch.setattr(runtime, "SCAN_BYTES_PER_TASK", 500, raising=False)
    inbox.deliver(single_sale_rows(1))
    matches = OrderItemMatches(spark, str(tmp_path / "matches"))
    partition_counts = []
    matches._take_in = lambda df, arrival: partition_counts.append(
        df.rdd.getNumPartitions()
    )
    streams = [stream_deliveries(spark, inbox.path, table) for table in (ORDERS, ITEMS)]
    run_stream(
        spark, lambda: matches.start(*streams, Schedule(str(tmp_path / "checkpoint")))
    )
    assert (
        partition_counts[0] * 500
        >= sum(
            file.stat().st_size for file in tmp_path.glob("Raw/raw_order*/*.parquet")
        )
        > 0
    )


def stream_into_bronze(spark, inbox, bronze_layer, tmp_path):
    """Stream all inbox files into Bronze and return the shuffle count for each table."""
    shuffle_counts = {}
    original_append = bronze_layer.append

    def spy_append(table, df, arrival):
        shuffle_counts[table] = count_shuffles(df)
        return original_append(table, df, arrival)

    bronze_layer.append = spy_append
    streams = {table: stream_deliveries(spark, inbox.path, table) for table in TABLES}
    run_stream(
        spark,
        lambda: streaming.stream_to_bronze(
            streams, bronze_layer, Schedule(str(tmp_path / "checkpoint"))
        ),
    )
    return shuffle_counts


def test_micro_batch_layout_is_checked_once_when_clustered_by_batch(
    spark, monkeypatch, inbox, lake, large, tmp_path
):
    calls, original_gathered = [], streaming.gathered
    monkeypatch.setattr(
        streaming,
        "gathered",
        lambda df, *columns: calls.append(df) or original_gathered(df, *columns),
    )
    inbox.deliver(
        rows_by_table(
            items=[item_row(None, None, batch=""), item_row(3, 1, batch="")] * 2
        )
    )
    assert stream_into_bronze(spark, inbox, lake.bronze, tmp_path) == dict.fromkeys(
        TABLES, 0
    )
    assert values(lake.bronze.read(ITEMS), "order_item_id") == [1, 2, 3, 3, None, None]
    assert len(calls) == 1


def test_micro_batch_shuffles_only_unclustered_tables(
    spark, configure, inbox, lake, large, tmp_path
):
    configure({"spark.sql.files.minPartitionNum": "32"})
    inbox.deliver(
        *(
            rows_by_table(products=[product_row(product_id, batch) for batch in "abcd"])
            for product_id in range(6)
        )
    )
    assert stream_into_bronze(spark, inbox, lake.bronze, tmp_path) == {
        **dict.fromkeys(TABLES, 0),
        PRODUCTS: 1,
    }
    assert len(lake.bronze.read(PRODUCTS, list("abcd")).inputFiles()) == 4


@pytest.fixture
def task_shares(spark, monkeypatch):
    """Record the scan and shuffle partition size settings in effect at each temporary Parquet write."""
    partition_sizes = []
    original_parquet = DataFrameWriter.parquet
    conf_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )

    def spy_parquet(*args, **kwargs):
        partition_sizes.append([spark.conf.get(key) for key in conf_keys])
        original_parquet(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return partition_sizes


def test_duplicate_key_conflicts_limits_partition_sizes(spark, inbox, task_shares):
    inbox.deliver(single_sale_rows(1), single_sale_rows(2))
    assert values(quality.duplicate_key_conflicts(spark, inbox.path)) == [
        (PRODUCTS.name, DAY_1, 1, 2, 1, 1, False)
    ]
    assert task_shares == [[str(16 * 1024**2), str(32 * 1024**2)]]


def test_gold_from_silver_view_does_not_shuffle_items_for_product_lookup(lake, large):
    assert is_product_lookup_shuffle_free(
        GoldJob(SilverView(lake.raw, lake.gold), lake.gold)
    )


def test_gold_rebuild_matches_sql_for_large_input(spark, large, awkward_dir):
    query = progress.gold_late_file_rebuild
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, statement_of(query))


def test_items_lost_before_gold_limits_partition_sizes(spark, inbox, task_shares):
    inbox.deliver(single_sale_rows(1))
    assert values(quality.items_lost_before_gold(spark, inbox.path)) == [
        (DAY_1, "in_gold", 1, Decimal(10))
    ]
    assert task_shares == [[str(16 * 1024**2), str(32 * 1024**2)]]


@pytest.mark.parametrize("key", ["id - 2000", "id * 64", "concat('P-', id)"])
def test_flag_matched_shuffles_only_possibly_unmatched_rows_above_broadcast_limit(
    spark, monkeypatch, large, key
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_WORDS", 40)
    df = spark.range(4000).selectExpr(
        f"{key} AS key", "'one' AS batch", "id % 25 != 0 AS is_known"
    )
    flagged_df = joins.flag_matched(
        df, df.filter("is_known"), ["key", "batch"], "found", df
    )
    assert (
        values(flagged_df, "is_known", "found")
        == [(False, False)] * 160 + [(True, True)] * 3840
    )
    assert 160 <= count_shuffled_rows(flagged_df) < 1000


@pytest.mark.parametrize("max_words", [0, 100])
def test_erasure_avoids_shuffle_when_ids_fit_broadcast_limit(
    spark, monkeypatch, lake, large, max_words
):
    lake.load_bronze([CUSTOMERS])
    monkeypatch.setattr(joins, "MAX_BROADCAST_WORDS", max_words)
    plans = []
    original_write = PartitionedTable._write

    def spy_write(self, df, mode):
        if "full_name" in df.columns:
            plans.append(get_executed_plan(df).partition("BroadcastExchange")[0])
        original_write(self, df, mode)

    monkeypatch.setattr(PartitionedTable, "_write", spy_write)
    erase_customers(lake, spark.range(1, 2).toDF("customer_id"))
    assert values(lake.bronze.read(CUSTOMERS), "customer_id", "full_name") == [
        (1, None),
        (2, "Ann"),
    ]
    assert ["Exchange" in plan for plan in plans] == [max_words == 0, False]


@pytest.mark.parametrize("n_batches", [3, 40])
def test_write_opens_files_without_buffering_all_rows(spark, tmp_path, n_batches):
    has_files = F.udf(lambda: any(tmp_path.rglob("*.parquet")), "boolean")
    df = spark.range(0, 80, 1, 1).selectExpr(
        "id", f"CAST(id % {n_batches} AS STRING) AS batch"
    )
    table = PartitionedTable(
        spark,
        str(tmp_path),
        {"id": "bigint", "has_files": "boolean", "batch": "string"},
    )
    first_df = df.withColumn("has_files", F.lit(False))
    last_df = df.withColumn("has_files", has_files())
    table.write(first_df.union(last_df).coalesce(1))
    assert values(table.read(), "has_files", "id") == [
        (files_exist, row_id) for files_exist in (False, True) for row_id in range(80)
    ]
    assert len(table.read().inputFiles()) == n_batches


def test_silver_and_gold_use_concurrent_writers_to_avoid_partition_sort(
    spark, monkeypatch, inbox
):
    writer_limits = []
    original_save = DataFrameWriter.save

    def spy_save(*args, **kwargs):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_save(*args, **kwargs)

    inbox.deliver(single_sale_rows(1), single_sale_rows(2, "TX", DAY_2))
    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    facts_df = layers.silver_to_gold(spark, inbox.path)
    assert values(facts_df, "order_id", "state", "batch") == [
        (1, "CA", DAY_1),
        (2, "TX", DAY_2),
    ]
    assert writer_limits == [16] * 5


def test_silver_view_items_are_partially_aggregated_before_second_shuffle(
    spark, lake, large, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    raw_rows = [item_row(item_id, item_id // 40) for item_id in range(400)] + [
        item_row(0, 1, file=EVENING)
    ]
    source = SilverView(
        FrameSource({ITEMS: create_bronze_df(spark, ITEMS, raw_rows)}), lake.gold
    )
    counts_df = source.read(ITEMS).groupBy("order_id", "batch").count()
    assert values(counts_df, "count") == [39, *[40] * 8, 41]
    assert count_shuffled_rows(counts_df) == len(raw_rows) + 10


def test_restate_limits_partition_sizes_when_materializing_and_diffing_facts(
    lake, task_shares
):
    assert values(GoldJob(lake.raw, lake.gold).restate(), "order_id", "change") == [
        (1, "added"),
        (2, "added"),
    ]
    assert task_shares == [[str(16 * 1024**2), str(32 * 1024**2)]] * 2


def test_stage_with_aggregation_and_join_uses_smaller_shuffle_partitions(
    spark, monkeypatch, configure, inbox
):
    configure(
        {
            **BROADCAST_DISABLED_CONF,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        }
    )
    monkeypatch.setattr(runtime, "SHUFFLE_BYTES_PER_TASK", 128_000)
    ids = list(range(20_000))
    observation = Observation()
    original_order_totals = sales.order_totals

    def spy_order_totals(*args, **kwargs):
        totals_df = original_order_totals(*args, **kwargs).withColumn(
            "task", F.spark_partition_id()
        )
        return totals_df.observe(observation, F.collect_list("task").alias("tasks"))

    monkeypatch.setattr(sales, "order_totals", spy_order_totals)
    inbox.deliver(
        rows_by_table(
            [customer_row(1)],
            [order_row(n, 1) for n in ids],
            [item_row(n, n) for n in ids],
            [product_row(1)],
        )
    )
    assert values(layers.silver_to_gold(spark, inbox.path), "order_id") == ids
    orders_per_task = Counter(observation.get["tasks"])
    assert orders_per_task.total() == len(ids)
    assert max(orders_per_task.values()) <= 1_200

"""Streaming monitors for the input feeds, backed by Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions.stamps import SECONDS_PER_HOUR, format_epoch_hour, stamp_seconds
from smeltery.runtime import cached, session_default
from smeltery.sinks.keyed import KeyedTable
from smeltery.sinks.partitioned import PartitionedTable
from smeltery.streaming.runner import Schedule

WINDOW_HOURS = 6
STALLED_AFTER_HOURS = 72
PENDING = "PENDING"

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_ITEM_COUNT_CONDITIONS = {
    "n_rows": "true",
    "n_null_keys": "order_item_id IS NULL",
    "n_negative": "quantity < 0",
    "n_unpriced": "quantity IS NULL OR unit_price IS NULL",
}


class ItemQualityMonitor:
    """Tracks the item feed's row count and data quality issues in six-hour windows of export time.

    State grows by only four rows per day, so every window can stay open for late files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        column_types = dict.fromkeys(
            ["window", *_ITEM_COUNT_CONDITIONS, "arrival"], "bigint"
        )
        self._updates = PartitionedTable(spark, path, column_types, ("arrival",))

    def start(self, items: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start aggregating a stream of timestamped items. Each micro-batch writes the windows it updated."""
        window = F.floor(
            stamp_seconds(F.col("timestamp")) / (WINDOW_HOURS * SECONDS_PER_HOUR)
        ).alias("window")
        counts = (
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in _ITEM_COUNT_CONDITIONS.items()
        )
        return schedule.start(items.groupBy(window).agg(*counts), self._store, "update")

    def read(self) -> DataFrame:
        """Return the latest counts per window. Rows without a valid export time are grouped under ``''``."""
        latest_counts = (
            F.max_by(name, "arrival").alias(name) for name in _ITEM_COUNT_CONDITIONS
        )
        window_start = F.coalesce(
            format_epoch_hour(F.col("window") * WINDOW_HOURS), F.lit("")
        )
        return (
            self._updates.read()
            .groupBy(window_start.alias("window_start"))
            .agg(*latest_counts)
        )

    def _store(self, window_counts: DataFrame, micro_batch_id: int) -> None:
        self._updates.write(window_counts.withColumn("arrival", F.lit(micro_batch_id)))


class StalledOrdersMonitor:
    """Tracks orders whose latest status is pending.

    The state holds one timestamp and flag per order, so a late-arriving older row cannot overwrite a
    newer one. State grows with the order history, so it is kept off-heap in RocksDB unless the session
    configures another provider. The output table holds only the currently pending orders.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._pending = KeyedTable(
            spark,
            f"{path}/pending",
            {"order_id": "bigint", "last_stamp": "string"},
            "order_id",
        )
        self._clock = PartitionedTable(
            spark,
            f"{path}/clock",
            {"stamp": "string", "arrival": "bigint"},
            ("arrival",),
        )

    def start(self, orders: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start tracking a stream of timestamped orders. On a timestamp tie, a non-pending status takes precedence."""
        is_not_pending = ~F.col("order_status").eqNullSafe(PENDING)
        status = F.struct(
            F.col("timestamp").alias("last_stamp"), is_not_pending.alias("moved_on")
        )
        valid_orders = orders.filter(
            F.col("order_id").isNotNull()
            & stamp_seconds(F.col("timestamp")).isNotNull()
        )
        latest_statuses = (
            valid_orders.groupBy("order_id")
            .agg(F.max(status).alias("news"))
            .select("order_id", "news.*")
        )
        with session_default(
            orders.sparkSession,
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB,
        ):
            return schedule.start(latest_statuses, self._store, "update")

    def read(self, stalled_after_hours: int = STALLED_AFTER_HOURS) -> DataFrame:
        """Return pending orders with no update for at least ``stalled_after_hours``, as of the latest export seen."""
        latest_export_seconds = (
            self._clock.read().select(stamp_seconds(F.max("stamp"))).scalar()
        )
        hours_since_update = F.floor(
            (latest_export_seconds - stamp_seconds(F.col("last_stamp")))
            / SECONDS_PER_HOUR
        )
        pending_orders = self._pending.read().withColumn(
            "silent_hours", hours_since_update
        )
        return pending_orders.filter(F.col("silent_hours") >= stalled_after_hours)

    def _store(self, latest_statuses: DataFrame, micro_batch_id: int) -> None:
        # Repartition to discard the aggregate's sort order, which makes Spark fail to reuse the cache in a join.
        with cached(latest_statuses.repartition("order_id")) as updates:
            self._clock.write(
                updates.select(
                    F.max("last_stamp").alias("stamp"),
                    F.lit(micro_batch_id).alias("arrival"),
                )
            )
            self._pending.merge(updates, self._apply)

    @staticmethod
    def _apply(pending_orders: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged_orders = pending_orders.join(updates, "order_id", "left_anti")
        return unchanged_orders.unionByName(
            updates.filter("NOT moved_on").drop("moved_on")
        )

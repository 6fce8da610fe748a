"""Interval join of order items to their order's records by export time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions.stamps import SECONDS_PER_HOUR, stamp_seconds
from smeltery.operators.counting import union_by_name
from smeltery.operators.joins import lookup
from smeltery.runtime import partition_values
from smeltery.sinks.partitioned import PartitionedTable
from smeltery.streaming.runner import Schedule

# An item matches if it was exported between LEAD_SECONDS before and LAG_SECONDS after its order.
LEAD_SECONDS = 24 * SECONDS_PER_HOUR
LAG_SECONDS = 72 * SECONDS_PER_HOUR

# An event is an order or item ID with its file's timestamp. Order events have a null order_item_id.
_EVENT_TYPES = {
    "order_id": "bigint",
    "order_item_id": "bigint",
    "timestamp": "string",
    "seconds": "bigint",
    "period": "bigint",
}
_MATCH_TYPES = {
    "order_id": "bigint",
    "order_stamp": "string",
    "order_item_id": "bigint",
    "item_stamp": "string",
    "lag_seconds": "bigint",
}


class OrderItemMatches:
    """A stream-stream join that finds every match, however late either side arrives.

    Without a watermark, Spark's built-in stream-stream join would keep both streams in executor state
    indefinitely. Instead, events are persisted in four-day partitions, and each micro-batch reads only
    the partitions of its own rows and the adjacent ones.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        id_types = {"arrival": "bigint"}
        self._sightings = PartitionedTable(
            spark, f"{path}/sightings", _EVENT_TYPES | id_types, ("period", "arrival")
        )
        self._matches = PartitionedTable(
            spark, f"{path}/matches", _MATCH_TYPES | id_types, ("arrival",)
        )

    def start(
        self, orders: DataFrame, items: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        """Start a query that joins the timestamped order and item streams and appends the matches."""
        item_events = items.select("order_id", "timestamp", "order_item_id").filter(
            "order_item_id IS NOT NULL"
        )
        events = union_by_name(
            [orders.select("order_id", "timestamp"), item_events]
        ).filter("order_id IS NOT NULL")
        return schedule.start(events, self._take_in)

    def read(self) -> DataFrame:
        """Return the distinct matches, with the lag in seconds from the order's export to the item's."""
        return self._matches.read().drop("arrival")

    def _take_in(self, events: DataFrame, micro_batch_id: int) -> None:
        periods = partition_values(
            _with_event_time(events.select("timestamp").distinct()), "period"
        )
        previous_events = self._sightings.read(periods).filter(
            F.col("arrival") < micro_batch_id
        )
        # Deduplicate against stored events: duplicates keep their earlier micro-batch ID and are filtered out.
        deduplicated_events = (
            union_by_name(
                [events.withColumn("arrival", F.lit(micro_batch_id)), previous_events]
            )
            .groupBy(*events.columns)
            .agg(F.min("arrival").alias("arrival"))
        )
        self._sightings.write(
            _with_event_time(
                deduplicated_events.filter(F.col("arrival") == micro_batch_id)
            )
        )

        nearby = self._sightings.read(
            {period + offset for period in periods for offset in (-1, 0, 1)}
        )
        new = nearby.filter(F.col("arrival") == micro_batch_id)
        old = nearby.filter(F.col("arrival") < micro_batch_id)
        matches = union_by_name(
            [
                _join_orders_to_items(orders=nearby, items=new),
                _join_orders_to_items(orders=new, items=old),
            ]
        )
        self._matches.write(matches.withColumn("arrival", F.lit(micro_batch_id)))


def _with_event_time(events: DataFrame) -> DataFrame:
    """Add the event time as ``seconds`` and ``period``, dropping events without a valid timestamp."""
    # The explode prevents predicate pushdown to the scan, which would parse every timestamp a second time.
    seconds = F.explode(F.array(stamp_seconds(F.col("timestamp"))))
    valid_events = events.withColumn("seconds", seconds).filter("seconds IS NOT NULL")
    return valid_events.withColumn("period", _time_bucket(F.col("seconds")))


def _time_bucket(seconds: Column) -> Column:
    return F.floor(seconds / (LEAD_SECONDS + LAG_SECONDS))


def _join_orders_to_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join on order ID and the two periods each order's interval spans, so distant events are never paired."""
    seconds = F.col("seconds")
    period = F.explode(
        F.sequence(
            _time_bucket(seconds - LEAD_SECONDS), _time_bucket(seconds + LAG_SECONDS)
        )
    ).alias("period")
    order_events = orders.filter("order_item_id IS NULL").select(
        "order_id",
        F.col("timestamp").alias("order_stamp"),
        seconds.alias("order_seconds"),
        period,
    )
    return (
        lookup(
            items.filter("order_item_id IS NOT NULL"),
            order_events,
            ["order_id", "period"],
            "inner",
        )
        .withColumns(
            {
                "item_stamp": F.col("timestamp"),
                "lag_seconds": seconds - F.col("order_seconds"),
            }
        )
        .filter(F.col("lag_seconds").between(-LEAD_SECONDS, LAG_SECONDS))
        .select(*_MATCH_TYPES)
    )

"""Tables that are maintained incrementally by merging in source batches.

Every merge here is idempotent and order-independent: batches can be merged in any order, in any
grouping and any number of times with the same result.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.locations import Location
from smeltery.operators.dedupe import latest_per_key, newest_per_batch
from smeltery.operators.history import build_scd2_history
from smeltery.operators.sales import is_active
from smeltery.sinks.keyed import KeyedTable
from smeltery.sinks.ledger import Ledger, split_into_steps
from smeltery.sinks.partitioned import PartitionedTable
from smeltery.sources.base import BatchSource
from smeltery.tables import CUSTOMERS, ORDERS, ColumnTypes, Table, Versions

ADDRESS_COLUMNS = ("address", "city", "state")


class MergedTable(ABC):
    """A stored table maintained by merging whole batches from one source table.

    Args:
        spark: The Spark session.
        path: The table's dedicated folder.
        table: The source table definition, if its schema differs from the default.
    """

    source_table: Table

    def __init__(
        self, spark: SparkSession, path: str, table: Table | None = None
    ) -> None:
        self.source_table = table or self.source_table
        self._ledger = Ledger(Location(spark, path))
        self._stored = KeyedTable(
            spark, f"{path}/rows", self._types(), self.source_table.key
        )

    @property
    def files(self) -> PartitionedTable:
        """The underlying partitioned table, including earlier versions."""
        return self._stored.files

    def start_over(self) -> None:
        """Delete all rows and mark every batch as pending."""
        self._ledger.reopen(self._ledger.versions())
        self._stored.clear()

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._stored.read()

    def merge(self, updates: DataFrame) -> None:
        """Merge rows from one or more batches. The rows must include the ingestion metadata columns."""
        self._stored.merge(updates, self._combine)

    def pending(self, source: BatchSource) -> Versions:
        """Return the source batches that are new or have changed since they were merged."""
        return self._ledger.pending(source.versions(self.source_table))

    def catch_up(self, source: BatchSource, step_size: int | None = None) -> list[str]:
        """Merge the pending batches, oldest first and ``step_size`` at a time, and return their names."""
        pending = self.pending(source)
        for step in split_into_steps(pending, step_size):
            self.merge(source.read(self.source_table, step))
            self._ledger.record(step)
        return list(pending)

    @abstractmethod
    def _types(self) -> ColumnTypes:
        """Return the schema of the stored table."""

    @abstractmethod
    def _combine(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        """Return the result of merging the updates into the existing rows."""


class CurrentCustomers(MergedTable):
    """The latest record for each customer, including null values, and the batch in which they first appeared."""

    source_table = CUSTOMERS

    def _types(self) -> ColumnTypes:
        return {**self.source_table.stamped_types, "first_batch": "string"}

    def _combine(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        combined = existing.unionByName(
            updates.withColumn("first_batch", F.col("batch"))
        )
        first_seen = combined.groupBy("customer_id").agg(
            F.min("first_batch").alias("first_batch")
        )
        return latest_per_key(combined.drop("first_batch"), self.source_table).join(
            first_seen, "customer_id"
        )


class ActiveOrders(MergedTable):
    """The orders whose latest record counts as a sale.

    A cancelled order is retained as a tombstone. Without it, merging an older record
    later would reactivate the order.
    """

    source_table = ORDERS

    def read(self) -> DataFrame:
        """Return one row per active order."""
        return super().read().filter(is_active())

    def _types(self) -> ColumnTypes:
        return self.source_table.stamped_types

    def _combine(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        return latest_per_key(existing.unionByName(updates), self.source_table)


class AddressHistory(MergedTable):
    """SCD Type 2 history of customer addresses, with version numbers and validity periods.

    Each stored version also lists the batches it appeared in, so that an out-of-order batch
    can split a validity period correctly.
    """

    source_table = CUSTOMERS

    def read(self) -> DataFrame:
        """Return one row per customer and version. The current version has a null ``valid_to``."""
        return super().read().drop("seen_in")

    def _types(self) -> ColumnTypes:
        source_types = self.source_table.types
        return {
            "customer_id": source_types["customer_id"],
            "version": "int",
            **{name: source_types[name] for name in ADDRESS_COLUMNS},
            "valid_from": "string",
            "valid_to": "string",
            "seen_in": "array<string>",
        }

    def _combine(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        new_addresses = newest_per_batch(updates, self.source_table).select(
            "customer_id", "batch", *ADDRESS_COLUMNS
        )
        affected_ids = new_addresses.select("customer_id")
        existing_addresses = (
            existing.join(affected_ids, "customer_id", "left_semi")
            .select(
                "customer_id", F.explode("seen_in").alias("batch"), *ADDRESS_COLUMNS
            )
            .join(new_addresses, ["customer_id", "batch"], "left_anti")
        )
        rebuilt = build_scd2_history(
            existing_addresses.unionByName(new_addresses),
            "customer_id",
            ADDRESS_COLUMNS,
        )
        return existing.join(affected_ids, "customer_id", "left_anti").unionByName(
            rebuilt
        )


# History table classes, keyed by folder name.
HISTORY_TABLES: dict[str, type[MergedTable]] = {
    "current_customers": CurrentCustomers,
    "active_orders": ActiveOrders,
    "address_history": AddressHistory,
}

"""Table locations and partitioning for the bronze, silver and gold layers."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.money import TOTAL_TYPE
from smeltery.locations import Location
from smeltery.operators.cleaning import is_orphan
from smeltery.operators.erasure import erase_pii
from smeltery.operators.joins import anti_join
from smeltery.operators.sales import FACT_TYPES
from smeltery.runtime import materialize, partition_values
from smeltery.settings import SettingsError
from smeltery.sinks.formats import PARQUET, Options
from smeltery.sinks.ledger import Ledger, ProgressFile
from smeltery.sinks.partitioned import (
    TARGET_FILE_BYTES,
    PartitionedTable,
    rebalance_for_write,
    write_partitions,
)
from smeltery.sources.base import filter_versions
from smeltery.sources.csv_records import BAD_RECORD_TYPES, EXTRA_VALUE_TYPES
from smeltery.tables import CUSTOMERS, FACT_TABLE, TABLES, ColumnTypes, Table, Versions

log = logging.getLogger(__name__)

BATCH_JOB = "the batch job"
COMPLETENESS_TYPES = {
    "batch": "string",
    "state": "string",
    "expected": "boolean",
    "status": "string",
    "n_orders": "bigint",
    "revenue": TOTAL_TYPE,
}


class Layer:
    """Rows with ingestion metadata under ``<root>/table=<name>/batch=<batch>/``, read by the next layer."""

    def __init__(
        self, spark: SparkSession, root: str, file_format: Options = PARQUET
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.file_format = file_format

    def stored(self, table: Table) -> PartitionedTable:
        """Return the table's partitioned storage."""
        return self._files(table.name, table.stamped_types)

    def ledger(self, table: Table) -> Ledger:
        """Return the table's progress ledger."""
        return Ledger(self._folder(table.name))

    def versions(
        self, table: Table, batches: Collection[str] | None = None
    ) -> Versions:
        """Return the versions of the table's committed batches, optionally filtered to ``batches``."""
        return filter_versions(self.ledger(table).versions(), batches)

    def read(self, table: Table, batches: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``batches``. Uncommitted batches are excluded."""
        return (
            self.stored(table)
            .read(_completed_batches(self.ledger(table), batches))
            .select(*table.stamped_types)
        )

    def _folder(self, name: str) -> Location:
        return self.root / f"table={name}"

    def _files(self, name: str, types: ColumnTypes) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self._folder(name).uri, types, file_format=self.file_format
        )


class BronzeLayer(Layer):
    """Raw ingested rows, with side tables for CSV data that does not match the schema.

    Each table has a single writer: either the batch job, which overwrites whole batches, or one
    stream, which appends to them.
    """

    def append(self, table: Table, df: DataFrame, micro_batch_id: int) -> bool:
        """Append a micro-batch unless it is already committed, and return whether it was appended.

        Each row is tagged with the micro-batch id so that an interrupted append can be rolled back.
        """
        if micro_batch_id <= self._arrivals(table).load().get("finished", -1):
            return False
        self.settle(table)
        self._arrivals(table).update({"unfinished": micro_batch_id})
        observation = Observation()
        observed_df = self.admitted(df, table).observe(
            observation, F.collect_set("batch").alias("batches")
        )
        self._with_arrivals(table).append(
            observed_df.withColumn("arrival", F.lit(micro_batch_id).cast("bigint"))
        )
        self.ledger(table).record(
            dict.fromkeys(observation.get["batches"], f"arrival {micro_batch_id}")
        )
        self._arrivals(table).update({"finished": micro_batch_id, "unfinished": None})
        return True

    def settle(self, table: Table) -> None:
        """Roll back an interrupted append. The stream will replay its rows."""
        if (
            micro_batch_id := self._arrivals(table).load().get("unfinished")
        ) is not None:
            storage = self._with_arrivals(table)
            is_uncommitted = F.col("arrival").eqNullSafe(micro_batch_id)
            storage.rewrite(
                partition_values(storage.read().filter(is_uncommitted)),
                lambda df: df.filter(~is_uncommitted),
            )
            self._arrivals(table).update({"unfinished": None})

    def compact(self, table: Table, file_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Compact each batch's small files and return the compacted batches. Rows and versions are unchanged."""
        self.settle(table)
        return self.stored(table).compact(file_bytes)

    def admitted(self, df: DataFrame, table: Table) -> DataFrame:
        """Drop incoming rows or CSV records from recalled files, and reapply recorded PII erasures."""
        df = df.filter(~self.is_recalled(F.col("timestamp")))
        if table == CUSTOMERS and self.erased(table).parts():
            return rebalance_for_write(
                erase_pii(df, self.erased(table).read(), table), "batch"
            )
        return df

    def recall(self, timestamp_prefixes: Collection[str]) -> None:
        """Block future ingestion of files whose timestamp starts with any of ``timestamp_prefixes``."""
        self._recalled().update(dict.fromkeys(timestamp_prefixes, True))

    def is_recalled(self, timestamp: Column) -> Column:
        """Return a predicate that is true if the timestamp belongs to a recalled file."""
        return reduce(
            or_, map(timestamp.startswith, self._recalled().load()), F.lit(False)
        )

    def erased(self, table: Table) -> PartitionedTable:
        """Return the table of keys whose PII was erased, with the batches that contained them at the time."""
        types = {table.key: table.types[table.key], "batch": "string"}
        return PartitionedTable(
            self.spark, self._folder(f"{table.name}_erased").uri, types
        )

    def last_loss(self, table: Table) -> str | None:
        """Return a token that changes whenever keys may have been deleted, which can orphan rows in child tables."""
        return self._losses(table).load().get("token")

    @contextmanager
    def noting_lost_keys(
        self, table: Table, batches: Collection[str]
    ) -> Iterator[None]:
        """Track key deletions during an overwrite. The token is updated first and restored if no key was deleted."""
        storage = self.stored(table)
        previous_token = self.last_loss(table)
        replaced_batches = storage.parts().intersection(batches)
        if not replaced_batches or all(other.parent != table for other in TABLES):
            yield
            return
        previous_keys_df = materialize(
            storage.read(replaced_batches).select(table.key).dropna()
        )
        self._losses(table).update({"token": uuid.uuid4().hex})
        yield
        if anti_join(previous_keys_df, storage.read(batches), [table.key]).isEmpty():
            self._losses(table).update({"token": previous_token})

    def feeder(self, table: Table) -> str | None:
        """Return the table's registered writer, if any."""
        return self._claim_file(table).load().get("feeder")

    def claim(self, table: Table, writer: str = BATCH_JOB) -> None:
        """Register the table's writer, or raise if another is registered. Two writers would duplicate rows."""
        if (current_writer := self.feeder(table)) not in (None, writer):
            raise SettingsError(
                f"{table.name} in {self.root.uri} is fed by {current_writer}, not by {writer}"
            )
        self._claim_file(table).update({"feeder": writer})

    def bad_records(self, table: Table) -> PartitionedTable:
        """Return the table of raw records with a value that failed type conversion. Always stored as Parquet."""
        return PartitionedTable(
            self.spark, self._folder(f"{table.name}_quarantine").uri, BAD_RECORD_TYPES
        )

    def extra_values(self, table: Table) -> PartitionedTable:
        """Return the table of values from undeclared columns. Always stored as Parquet."""
        return PartitionedTable(
            self.spark, self._folder(f"{table.name}_extra").uri, EXTRA_VALUE_TYPES
        )

    def _claim_file(self, table: Table) -> ProgressFile:
        return ProgressFile(self._folder(table.name), "_feeder")

    def _arrivals(self, table: Table) -> ProgressFile:
        return ProgressFile(self._folder(table.name), "_arrivals")

    def _losses(self, table: Table) -> ProgressFile:
        return ProgressFile(self._folder(table.name), "_losses")

    def _recalled(self) -> ProgressFile:
        return ProgressFile(self.root, "_recalled")

    def _with_arrivals(self, table: Table) -> PartitionedTable:
        return self._files(table.name, {**table.stamped_types, "arrival": "bigint"})


class SilverLayer(Layer):
    """Cleaned rows, with quarantine and orphan tables for rejected rows.

    One job writes all three tables, so they share the ``reason`` column, which is null for cleaned rows.
    """

    def stored(self, table: Table) -> PartitionedTable:
        """Return the table of cleaned rows."""
        return self._checked(table.name, table)

    def quarantine(self, table: Table) -> PartitionedTable:
        """Return the table of rows that failed a validation rule."""
        return self._checked(f"{table.name}_quarantine", table)

    def orphans(self, table: Table) -> PartitionedTable:
        """Return the table of rows that failed the referential integrity check."""
        return self._checked(f"{table.name}_orphans", table)

    def parents_seen(self, table: Table) -> Ledger:
        """Return the ledger of parent batches that the orphans have been checked against."""
        return Ledger(self.orphans(table).location)

    def losses_seen(self, table: Table) -> ProgressFile:
        """Return the checkpoint of the last parent key deletion that the accepted rows were checked against."""
        return ProgressFile(self.orphans(table).location, "_losses")

    def replace(
        self, table: Table, validated_df: DataFrame, batches: Collection[str]
    ) -> None:
        """Overwrite ``batches`` with ``validated_df``, routing each row by its ``reason``.

        Rows are written without repartitioning, so the input should already be clustered by batch.
        """
        suffix = (
            F.when(F.col("reason").isNull(), "")
            .when(is_orphan(), "_orphans")
            .otherwise("_quarantine")
        )
        routed_df = validated_df.select(
            *table.stamped_types,
            "reason",
            F.concat(F.lit(table.name), suffix).alias("table"),
        )
        routes = {
            "cleaned": (self.stored(table), F.col("reason").isNull()),
            "quarantined": (self.quarantine(table), ~is_orphan()),
            "orphaned": (self.orphans(table), is_orphan()),
        }
        observation, metric_exprs = Observation(), []
        for status, (target, condition) in routes.items():
            target.finish_rewrite()
            written_batches = F.collect_set(F.when(condition, F.col("batch")))
            metric_exprs += [
                F.count_if(condition).alias(status),
                written_batches.alias(f"{status}_batches"),
            ]
        write_partitions(
            routed_df.observe(observation, *metric_exprs),
            self.root.uri,
            ("table", "batch"),
            self.file_format,
        )
        metrics = observation.get
        for status, (target, _) in routes.items():
            target.set_aside(
                set(batches).difference(metrics[f"{status}_batches"]), keep=()
            )
        log.info(
            "%s: wrote %s",
            table.name,
            ", ".join(f"{metrics[status]} {status}" for status in routes),
        )

    def _checked(self, name: str, table: Table) -> PartitionedTable:
        return self._files(name, {**table.stamped_types, "reason": "string"})


class GoldLayer:
    """Sales facts under ``<root>/table=fact_sales/batch=<batch>/state=<state>/``.

    Batch is the top-level partition because it is the unit of work: a run lists and overwrites only its
    own batches. Both columns support partition pruning. The optional ``completeness`` table records,
    per batch, which states have sales and which expected states are missing.
    """

    def __init__(
        self, spark: SparkSession, root: str, types: ColumnTypes = FACT_TYPES
    ) -> None:
        self.spark = spark
        folder = Location(spark, root) / f"table={FACT_TABLE}"
        self.stored = PartitionedTable(spark, folder.uri, types, ("batch", "state"))
        self.ledger = Ledger(folder)
        self.completeness = PartitionedTable(
            spark, f"{folder.uri}_completeness", COMPLETENESS_TYPES
        )

    def read(self, batches: Collection[str] | None = None) -> DataFrame:
        """Read the facts, optionally filtered to ``batches``. Uncommitted batches are excluded."""
        return self.stored.read(_completed_batches(self.ledger, batches))


def _completed_batches(ledger: Ledger, batches: Collection[str] | None) -> set[str]:
    committed = set(ledger.versions())
    return committed if batches is None else committed.intersection(batches)

"""Silver to gold: build the sales facts for every batch whose inputs are new or have changed."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import astuple, dataclass, field
from operator import add

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from smeltery.audits.states import completeness, resolve_states
from smeltery.functions.text import is_missing
from smeltery.operators.dedupe import batch_slices
from smeltery.operators.joins import keep_matched, anti_join
from smeltery.operators.retyping import cast_for_sales
from smeltery.operators.sales import (
    clean_for_sales,
    find_restatements,
    build_sales_facts,
)
from smeltery.plans.silver import SHORT_RUN_SHARE, find_relevant_parents
from smeltery.runtime import (
    bounded_tasks,
    is_small,
    map_concurrently,
    materialize_bounded,
    partition_values,
    create_small_df,
)
from smeltery.settings import GoldRules
from smeltery.sinks.csv_export import CsvExport
from smeltery.sinks.layers import GoldLayer
from smeltery.sinks.ledger import Ledger, split_into_steps
from smeltery.sinks.partitioned import PartitionedTable, rebalance_for_write
from smeltery.sources.base import (
    BatchSource,
    filter_versions,
    combine_versions,
    filter_batches,
)
from smeltery.tables import CUSTOMERS, ITEMS, ORDERS, TABLES, Frames, Table, Versions

log = logging.getLogger(__name__)

# Columns the facts need from the two tables that are also used to derive the expected states.
_SHARED_COLUMNS = {
    CUSTOMERS: ["customer_id", "batch", "full_name", "city", "state"],
    ORDERS: ["order_id", "batch", "customer_id", "order_date", "order_status"],
}
# Columns needed to derive the expected states. These are gold's partition columns, so their cardinality is low.
_PARTITION_COLUMNS = {CUSTOMERS: ["batch", "state"], ORDERS: ["batch"]}

# One task aggregates items by order, sorts the totals, sorts the orders and buffers the joined rows for a shuffle.
_BUFFERS_PER_TASK = 4


@dataclass(frozen=True)
class GoldReport:
    """Summary of one gold job run.

    Attributes:
        batches: The batches processed.
        skipped: The processed batches that produced no facts, e.g. because of missing orders, items or products.
        n_facts: The number of facts written.
        n_lines: The number of sales lines aggregated into those facts.
        n_lines_no_state: The number of lines whose customer is missing from the batch or has no state.
        n_facts_unexpected_state: The number of facts with an unexpected state.
    """

    batches: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    n_facts: int = 0
    n_lines: int = 0
    n_lines_no_state: int = 0
    n_facts_unexpected_state: int = 0

    def __add__(self, other: GoldReport) -> GoldReport:
        return GoldReport(*map(add, astuple(self), astuple(other)))

    def log(self) -> None:
        """Log the counts, and warn of skipped batches and unexpected states."""
        log.info(
            "wrote %d facts from %d lines, %d without a state",
            self.n_facts,
            self.n_lines,
            self.n_lines_no_state,
        )
        if self.skipped:
            log.warning("no sales facts in the batches %s", self.skipped)
        if self.n_facts_unexpected_state:
            log.warning(
                "%d facts have a state outside the expected ones",
                self.n_facts_unexpected_state,
            )


class GoldJob:
    """Job that builds the sales facts.

    A batch is marked complete even if it has no sales in some state, or none at all. It becomes
    pending again as soon as any of its four tables changes.

    Args:
        silver: The cleaned tables.
        gold: The layer to write.
        rules: The default state and the expected states.
        tables: The four table definitions, if their schemas differ from the defaults.
    """

    def __init__(
        self,
        silver: BatchSource,
        gold: GoldLayer,
        rules: GoldRules = GoldRules(),
        tables: Sequence[Table] = TABLES,
    ) -> None:
        self.silver = silver
        self.gold = gold
        self.rules = rules
        self.tables = tables

    def pending(self, only: Collection[str] | None = None) -> Versions:
        """Return the pending batches with the versions of their four inputs, optionally restricted to ``only``."""
        versions = map_concurrently(
            self.gold.spark,
            lambda table: self.silver.versions(table, only),
            self.tables,
        )
        return self.gold.ledger.pending(combine_versions(versions))

    def run(
        self,
        only: Collection[str] | None = None,
        skip: Collection[str] = (),
        step_size: int | None = None,
    ) -> GoldReport:
        """Write the facts for the pending batches.

        Args:
            only: The batches to consider; by default all.
            skip: Batches to skip.
            step_size: How many batches to write in one Spark job; by default all.
        """
        pending = {
            batch: version
            for batch, version in self.pending(only).items()
            if batch not in skip
        }
        log.info("%d batches pending for gold", len(pending))
        return self._build(pending, step_size)

    def restate(self) -> DataFrame:
        """Like :meth:`run`, but return the facts that the run added, removed or changed."""
        pending = self.pending()
        old_facts = materialize_bounded(self.gold.read(pending))
        self._build(pending)
        return materialize_bounded(
            find_restatements(old_facts, self.gold.read(pending))
        )

    def _build(self, pending: Versions, step_size: int | None = None) -> GoldReport:
        if not pending:
            return GoldReport()
        shared, partitions = self._cleaned_once(pending)
        expected = self._expected_states(pending, partitions)
        return sum(
            (
                self._write(step, expected, shared)
                for step in split_into_steps(pending, step_size)
            ),
            GoldReport(),
        )

    def _cleaned_once(self, pending: Versions) -> tuple[Frames, Frames]:
        """Materialize the tables used for both the expected states and the facts, to avoid cleaning them twice.

        Returns:
            The materialized tables, and their distinct batches and states, observed during materialization.
        """
        if self.rules.expected_states or not isinstance(self.silver, SilverView):
            return {}, {}
        spark = self.gold.spark
        observations = {table: Observation() for table in _SHARED_COLUMNS}

        def materialize_table(table: Table) -> DataFrame:
            df = self._read(table, pending, {}).select(_SHARED_COLUMNS[table])
            distinct_partitions = F.collect_set(
                F.struct(*_PARTITION_COLUMNS[table])
            ).alias("folders")
            return materialize_bounded(
                df.observe(observations[table], distinct_partitions)
            )

        shared = dict(
            zip(
                _SHARED_COLUMNS,
                map_concurrently(spark, materialize_table, _SHARED_COLUMNS),
                strict=True,
            )
        )
        partitions = {
            table: create_small_df(
                spark,
                dict.fromkeys(columns, "string"),
                observations[table].get["folders"],
            )
            for table, columns in _PARTITION_COLUMNS.items()
        }
        return shared, partitions

    def _expected_states(self, pending: Versions, shared: Frames) -> Sequence[str]:
        """Return the configured states, falling back to the customer states in pending batches that have orders."""
        if self.rules.expected_states:
            return self.rules.expected_states
        customers = self._read(CUSTOMERS, pending, shared)
        order_batches = partition_values(self._read(ORDERS, pending, shared))
        return partition_values(
            resolve_states(
                customers, order_batches, default_state=self.rules.default_state
            ),
            "state",
        )

    def _read(
        self, table: Table, batches: Collection[str], shared: Frames
    ) -> DataFrame:
        if table in shared:
            return filter_batches(shared[table], batches)
        configured_table = self.tables[self.tables.index(table)]
        return cast_for_sales(
            self.silver.read(configured_table, batches), configured_table, self.tables
        )

    def _stored_items(self, batches: Collection[str]) -> DataFrame:
        """Read the items as stored, to identify the referenced products without any cleaning."""
        source = (
            self.silver.bronze if isinstance(self.silver, SilverView) else self.silver
        )
        configured_table = self.tables[self.tables.index(ITEMS)]
        return cast_for_sales(
            source.read(configured_table, batches), configured_table, self.tables
        )

    def _write(
        self, pending: Versions, expected: Sequence[str], shared: Frames
    ) -> GoldReport:
        spark, batches = self.gold.spark, list(pending)
        dfs = map_concurrently(
            spark, lambda table: self._read(table, batches, shared), self.tables
        )
        silver = dict(zip(self.tables, dfs, strict=True))
        facts = rebalance_for_write(
            build_sales_facts(
                silver, self.rules.default_state, self._stored_items(batches)
            ),
            "batch",
            "state",
        )
        # Observe the metrics after the last shuffle, where Spark counts a retried task only once.
        observation = Observation()
        with self.gold.ledger.building(pending), bounded_tasks(
            spark, _BUFFERS_PER_TASK
        ):
            self.gold.stored.replace(
                facts.observe(observation, *self._counts(expected)), batches
            )
            if self.rules.record_completeness:
                states = create_small_df(
                    spark, {"state": "string"}, [[state] for state in expected]
                )
                completeness_df = completeness(
                    self.gold.stored.read(batches),
                    partition_values(silver[ORDERS]),
                    states,
                )
                self.gold.completeness.replace(
                    rebalance_for_write(completeness_df, "batch"), batches
                )

        metrics = dict(observation.get)
        if missing_states := sorted(set(expected).difference(metrics.pop("states"))):
            log.warning("no sales in the expected states %s", missing_states)
        report = GoldReport(
            batches, skipped=sorted(pending.keys() - metrics.pop("filled")), **metrics
        )
        report.log()
        return report

    @staticmethod
    def _counts(expected: Sequence[str]) -> list[Column]:
        state = F.col("customer_state")
        is_unexpected = ~is_missing(state) & ~state.isin(*expected)
        return [
            F.collect_set("batch").alias("filled"),
            F.collect_set("state").alias("states"),
            F.count("*").alias("n_facts"),
            F.zeroifnull(F.sum("order_count")).alias("n_lines"),
            F.zeroifnull(F.sum(F.when(is_missing(state), F.col("order_count")))).alias(
                "n_lines_no_state"
            ),
            F.count_if(is_unexpected).alias("n_facts_unexpected_state"),
        ]


def export_gold(
    gold: GoldLayer, export: CsvExport, step_size: int | None = None
) -> list[str]:
    """Export new and rebuilt gold batches as CSV, and return their names."""
    pending = export.ledger.pending(gold.ledger.versions())
    for step in split_into_steps(pending, step_size):
        with export.ledger.building(step):
            export.write(gold.read(step), step)
            export.announce(step)
    return list(pending)


class SilverView:
    """A view that cleans bronze on read, for building gold without a stored silver layer.

    Only the ids of missing customers referenced by orders are stored, in a hidden folder under gold.
    New customers are matched against those ids, which avoids rereading the orders of other batches.
    """

    def __init__(self, bronze: BatchSource, gold: GoldLayer) -> None:
        folder = gold.stored.location / "_waiting"
        self.bronze = bronze
        self._waiting = PartitionedTable(
            gold.spark, folder.uri, {"customer_id": "bigint", "batch": "string"}
        )
        self._checked_orders = Ledger(folder)
        self._seen_customers = Ledger(folder / "_customers")

    def versions(
        self, table: Table, batches: Collection[str] | None = None
    ) -> Versions:
        """Return the bronze versions. An order batch's version also changes when a missing customer arrives.

        Calling this for orders also refreshes the missing customer ids, which :meth:`read` relies on.
        """
        versions = self.bronze.versions(table, batches)
        if table != ORDERS:
            return versions
        customer_batches = self.bronze.versions(CUSTOMERS)
        self._admit(self._seen_customers.pending(customer_batches))
        if pending := self._checked_orders.pending(versions):
            self._check(
                pending,
                is_short_run=len(pending) <= SHORT_RUN_SHARE * len(customer_batches),
            )
        return filter_versions(self._checked_orders.versions(), versions)

    def read(self, table: Table, batches: Collection[str] | None = None) -> DataFrame:
        """Read the given batches, cleaned as needed for the facts. Orders may reference customers from any batch."""
        bronze_df = self.bronze.read(table, batches)
        # Items partitioned by slice can be pre-aggregated by order before the next shuffle.
        slices = (
            batch_slices(bronze_df, table)
            if table == ITEMS and not is_small(bronze_df)
            else None
        )
        cleaned_df = clean_for_sales(bronze_df, table, slices=slices)
        if table != ORDERS:
            return cleaned_df
        return anti_join(
            cleaned_df.filter("customer_id IS NOT NULL"),
            self._waiting.read(batches),
            ["customer_id"],
        )

    def _admit(self, new_customers: Versions) -> None:
        if new_customers and self._waiting.parts():
            matched = keep_matched(
                self._waiting.read(),
                self.bronze.read(CUSTOMERS, new_customers),
                ["customer_id"],
            )
            self._checked_orders.reopen(partition_values(matched))
        self._seen_customers.record(new_customers)

    def _check(self, pending: Versions, is_short_run: bool) -> None:
        refs = self.bronze.read(ORDERS, pending).select("customer_id", "batch").dropna()
        customers = (
            find_relevant_parents(refs, ORDERS, self.bronze, pending)
            if is_short_run
            else self.bronze.read(CUSTOMERS)
        )
        with self._checked_orders.building(pending):
            self._waiting.replace(
                rebalance_for_write(
                    anti_join(refs, customers, ["customer_id"]).distinct(), "batch"
                ),
                pending,
            )

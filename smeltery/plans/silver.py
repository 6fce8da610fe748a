"""Bronze to silver: deduplicate by key, check referential integrity and apply validation rules.

Rejected rows are stored with a reason. An orphan whose parent arrives late is accepted by the next
run, and a row whose parent was removed becomes an orphan. Any sequence of incremental runs therefore
produces the same silver data as a single full run.
"""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.cleaning import (
    UNKNOWN_PARENT,
    is_orphan,
    quarantine_reason,
    standardize,
    with_rejection_reason,
)
from smeltery.operators.dedupe import (
    batch_slices,
    latest_per_key,
    newest_per_batch,
    latest_per_slice,
)
from smeltery.operators.joins import anti_join
from smeltery.runtime import is_small, materialize, partition_values
from smeltery.settings import SilverRules
from smeltery.sinks.layers import BronzeLayer, SilverLayer
from smeltery.sinks.ledger import split_into_steps
from smeltery.sinks.partitioned import rebalance_for_write
from smeltery.sources.base import BatchSource
from smeltery.tables import Table, Versions

log = logging.getLogger(__name__)

# A run covering at most this fraction of all batches looks up only its missing parents, provided
# that there are few enough keys to broadcast. Both thresholds affect performance only.
SHORT_RUN_SHARE = 0.1
MAX_BROADCAST_KEYS = 2_000_000


def find_relevant_parents(
    rows: DataFrame, table: Table, parents: BatchSource, batches: Collection[str]
) -> DataFrame:
    """Return the parent rows needed to validate a few batches of ``rows``, avoiding a shuffle of the parent history.

    Most rows arrive in the same batch as their parent. The history is scanned for the remaining keys.
    """
    key = table.parent.key
    same_batch_df = parents.read(table.parent, batches)
    history_df = parents.read(table.parent)
    if table.types[key] != table.parent.types[key]:
        return history_df
    missing_keys_df = materialize(
        anti_join(
            rows.select(key, "batch").distinct(), same_batch_df, [key, "batch"]
        ).select(key)
    )
    if missing_keys_df.count() > MAX_BROADCAST_KEYS:
        return history_df
    return same_batch_df.unionByName(
        history_df.join(F.broadcast(missing_keys_df), key, "left_semi")
    )


class SilverJob:
    """Bronze-to-silver cleaning job for one table.

    Args:
        bronze: Source of rows with ingestion metadata.
        silver: Target layer.
        table: Table to clean.
        rules: Cleaning options.
        parents: Source of the parent table. Defaults to ``bronze``.
    """

    def __init__(
        self,
        bronze: BatchSource,
        silver: SilverLayer,
        table: Table,
        rules: SilverRules = SilverRules(),
        parents: BatchSource | None = None,
    ) -> None:
        self.bronze = bronze
        self.silver = silver
        self.table = table
        self.rules = rules
        self.parents = parents or bronze

    def run(
        self, skip: Collection[str] = (), step_size: int | None = None
    ) -> list[str]:
        """Process all pending batches and return their names. Rows stay in their original batch.

        Args:
            skip: Batches to skip even if this layer has not processed them.
            step_size: Number of batches per Spark job. Defaults to all. A backlog that is
                deduplicated across batches always runs as one job.
        """
        if self.table.parent is not None:
            self._follow_parents()
        ledger = self.silver.ledger(self.table)
        bronze_versions = self.bronze.versions(self.table)
        pending = ledger.pending(
            {
                batch: version
                for batch, version in bronze_versions.items()
                if batch not in skip
            }
        )
        log.info("%s: %d batches pending for silver", self.table.name, len(pending))
        for step in split_into_steps(
            pending, None if self.rules.dedupe_backlog else step_size
        ):
            refined_df = self._refined(
                step, is_short_run=len(step) <= SHORT_RUN_SHARE * len(bronze_versions)
            )
            with ledger.building(step):
                self.silver.replace(self.table, refined_df, step)
        return list(pending)

    def pending(self) -> Versions:
        """Return the batches the next run will process, after reopening any where a row gained or lost its parent."""
        if self.table.parent is not None:
            self._follow_parents()
        return self.silver.ledger(self.table).pending(self.bronze.versions(self.table))

    def write_quarantine(self) -> None:
        """Overwrite only the quarantine table, for all batches, so it can be reviewed before the job runs."""
        batches = self.bronze.versions(self.table)
        invalid_df = self._kept(batches).filter(
            quarantine_reason(self.table).isNotNull()
        )
        quarantined_df = self._checked(invalid_df, self._parent_rows()).filter(
            ~is_orphan()
        )
        self.silver.quarantine(self.table).replace(
            rebalance_for_write(quarantined_df, "batch"), batches
        )

    def write_orphans(self) -> None:
        """Overwrite only the orphans table, for all batches, so it can be reviewed before the job runs."""
        self._follow_parents()
        batches = self.bronze.versions(self.table)
        orphans_df = self._checked(self._kept(batches), self._parent_rows()).filter(
            is_orphan()
        )
        self.silver.orphans(self.table).replace(
            rebalance_for_write(orphans_df, "batch"), batches
        )

    def _refined(self, batches: Collection[str], is_short_run: bool) -> DataFrame:
        """Return the deduplicated rows with their rejection reason, partitioned for writing by batch."""
        table = self.table
        rules = self.rules
        bronze_df = self.bronze.read(self.table, batches)
        parents_df = (
            self._parents_of(batches)
            if is_short_run and table.parent
            else self._parent_rows()
        )
        # Unless standardization modifies rows, validation can precede deduplication, which then shares one
        # shuffle with the write. A hot key has to be pre-deduplicated, which costs an extra shuffle.
        slices = (
            None
            if rules.dedupe_backlog or rules.standardize or is_small(bronze_df)
            else batch_slices(bronze_df, table)
        )
        if slices is not None:
            return latest_per_slice(
                self._checked(bronze_df, parents_df, is_scan=not is_short_run),
                table,
                slices,
            )
        validated_df = self._checked(self._kept(batches), parents_df)
        return (
            rebalance_for_write(validated_df, "batch")
            if len(batches) > 1
            else validated_df
        )

    def _kept(self, batches: Collection[str]) -> DataFrame:
        dedupe = latest_per_key if self.rules.dedupe_backlog else newest_per_batch
        deduped_df = dedupe(self.bronze.read(self.table, batches), self.table)
        return (
            standardize(deduped_df, self.table)
            if self.rules.standardize
            else deduped_df
        )

    def _checked(
        self, rows: DataFrame, parents: DataFrame | None, is_scan: bool = False
    ) -> DataFrame:
        return with_rejection_reason(
            rows, self.table, parents, self.rules.replay_daily, is_scan
        )

    def _parent_rows(self, batches: Collection[str] | None = None) -> DataFrame | None:
        return (
            None
            if self.table.parent is None
            else self.parents.read(self.table.parent, batches)
        )

    def _parents_of(self, batches: Collection[str]) -> DataFrame:
        return find_relevant_parents(
            self.bronze.read(self.table, batches), self.table, self.parents, batches
        )

    def _follow_parents(self) -> None:
        """Reopen completed batches in which a row has gained or lost its parent since the last run."""
        ledger = self.silver.ledger(self.table)
        parent_ledger = self.silver.parents_seen(self.table)
        pending_parents = parent_ledger.pending(
            self.parents.versions(self.table.parent)
        )
        completed = ledger.versions()
        if pending_parents and completed:
            ledger.reopen(self._batches_with_found_parents(completed, pending_parents))

        # Bronze tracks key deletions. Other sources only report that a batch has changed.
        deletion_checkpoint = self.silver.losses_seen(self.table)
        deletion_token = None
        may_have_deletions = bool(
            pending_parents.keys() & parent_ledger.versions().keys()
        )
        if isinstance(self.parents, BronzeLayer):
            deletion_token = self.parents.last_loss(self.table.parent)
            may_have_deletions = deletion_token != deletion_checkpoint.load().get(
                "token"
            )
        if may_have_deletions:
            ledger.reopen(self._batches_with_lost_parents())
            deletion_checkpoint.update({"token": deletion_token})
        parent_ledger.record(pending_parents)

    def _batches_with_found_parents(
        self, finished: Versions, parent_batches: Versions
    ) -> list[str]:
        """Recheck stored orphans against ``parent_batches`` only, and return the batches whose result changes."""
        orphans_df = (
            self.silver.orphans(self.table)
            .read(finished)
            .withColumnRenamed("reason", "stored_reason")
        )
        reason = F.col("reason")
        is_unchanged = reason.eqNullSafe(UNKNOWN_PARENT) | reason.eqNullSafe(
            F.col("stored_reason")
        )
        return partition_values(
            self._checked(orphans_df, self._parent_rows(parent_batches)).filter(
                ~is_unchanged
            )
        )

    def _batches_with_lost_parents(self) -> list[str]:
        quarantined_df = self.silver.quarantine(self.table).read().drop("reason")
        matched_df = self.silver.read(self.table).unionByName(quarantined_df)
        return partition_values(
            self._checked(matched_df, self._parent_rows(), is_scan=True).filter(
                is_orphan()
            )
        )

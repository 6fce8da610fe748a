"""Interfaces and shared helpers for batch sources."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.tables import Table, Versions

log = logging.getLogger(__name__)


class SchemaDriftError(ValueError):
    """Raised in strict mode when the delivered columns do not match the declared schema."""


class SchemaDrift(NamedTuple):
    """Differences from the declared schema: missing columns, extra columns and the count of unparseable keys."""

    missing: frozenset[str] = frozenset()
    extra: frozenset[str] = frozenset()
    n_unreadable_keys: int = 0

    def report(self, table: Table, strict: bool = False) -> None:
        """Log drift warnings, or raise on a column mismatch if ``strict``. Missing columns are loaded as null."""
        if self.n_unreadable_keys:
            warning = "%s: %s is no %s in %d records, which are loaded without a key; the infer command proposes types"
            log.warning(
                warning,
                table.name,
                table.key,
                table.types[table.key],
                self.n_unreadable_keys,
            )
        mismatches = {
            "lack the columns": self.missing,
            "have the extra columns": self.extra,
        }
        message = " and ".join(
            f"{label} {sorted(names)}" for label, names in mismatches.items() if names
        )
        if message and strict:
            raise SchemaDriftError(f"{table.name}: deliveries {message}")
        if message:
            log.warning("%s: deliveries %s", table.name, message)


class Delivery(NamedTuple):
    """A set of a table's batches, opened for ingestion.

    Attributes:
        rows: The typed, timestamped rows.
        drift: Returns the schema drift. Call it only after an action on ``rows``: headers are
            observed during that action to avoid reading the files twice.
        records: For CSV sources, the raw records from which ``rows`` is derived.
    """

    rows: DataFrame
    drift: Callable[[], SchemaDrift]
    records: DataFrame | None = None


class BatchSource(Protocol):
    """A source of batches, either raw deliveries or a stored layer."""

    def versions(
        self, table: Table, batches: Collection[str] | None = None
    ) -> Versions:
        """Map each existing batch in ``batches`` (default: all) to a version token that changes with its content."""

    def read(self, table: Table, batches: Collection[str] | None = None) -> DataFrame:
        """Read the timestamped rows of the given batches (default: all)."""


class RawSource(BatchSource, Protocol):
    """A source of raw deliveries, whose columns may differ from the declared schema."""

    def open(self, table: Table, batches: Collection[str] | None = None) -> Delivery:
        """Open the given batches (default: all) with a schema drift check. Rows are clustered by batch."""

    def delivered_files(self, table: Table) -> DataFrame:
        """Return the ``batch``, ``timestamp`` and ``n_rows`` of each file that has rows."""


def filter_versions(versions: Versions, batches: Collection[str] | None) -> Versions:
    """Return the versions of the given batches, or all versions if ``batches`` is None."""
    return (
        versions
        if batches is None
        else {batch: versions[batch] for batch in versions.keys() & set(batches)}
    )


def combine_versions(inputs: Sequence[Versions]) -> Versions:
    """Combine several tables' versions into one token per batch that changes when any input version does."""
    return {
        batch: "; ".join(versions.get(batch, "absent") for versions in inputs)
        for batch in set().union(*inputs)
    }


def filter_batches(df: DataFrame, batches: Collection[str] | None) -> DataFrame:
    """Filter rows to ``batches``, unless it is None. The predicate is pushed down to the scan."""
    return df if batches is None else df.filter(F.col("batch").isin(sorted(batches)))

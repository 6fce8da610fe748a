"""Raw to bronze: ingest pending deliveries, typed and with ingestion metadata but otherwise unchanged."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import Observation
from pyspark.sql import functions as F

from smeltery.settings import BronzeRules
from smeltery.sinks.layers import BronzeLayer
from smeltery.sinks.ledger import split_into_steps
from smeltery.sinks.partitioned import rebalance_for_write
from smeltery.sources.base import Delivery, RawSource
from smeltery.sources.csv_records import bad_records, extra_values
from smeltery.tables import Table

log = logging.getLogger(__name__)


def load_table(
    raw: RawSource,
    bronze: BronzeLayer,
    table: Table,
    rules: BronzeRules = BronzeRules(),
    *,
    skip: Collection[str] = (),
    step_size: int | None = None,
) -> list[str]:
    """Load the table's batches that are new or whose files have changed, and return their names.

    Source rows are already clustered by batch, so they are written to their partition without another shuffle.

    Args:
        raw: The raw source to read.
        bronze: The layer to write.
        table: The table to load.
        rules: The ingestion options.
        skip: Batches to skip even if this layer has no record of them.
        step_size: How many batches to load in one Spark job; by default all.
    """
    bronze.claim(table)
    ledger = bronze.ledger(table)
    pending = ledger.pending(
        {
            batch: version
            for batch, version in raw.versions(table).items()
            if batch not in skip
        }
    )
    log.info("%s: %d batches pending for bronze", table.name, len(pending))
    for step in split_into_steps(pending, step_size):
        with ledger.building(step):
            _store(raw.open(table, step), bronze, table, step, rules)
    return list(pending)


def _store(
    delivery: Delivery,
    bronze: BronzeLayer,
    table: Table,
    batches: Collection[str],
    rules: BronzeRules,
) -> None:
    df = bronze.admitted(delivery.rows, table)
    if rules.drop_copies:
        # Deduplicate with groupBy because distinct() cannot compare the map of undeclared columns.
        df = rebalance_for_write(
            df.groupBy(*df.columns).count().select(*df.columns), "batch"
        )
    observation = Observation()
    observed_df = df.observe(
        observation, F.count("*").alias("n_rows"), F.count(table.key).alias("n_keyed")
    )
    with bronze.noting_lost_keys(table, batches):
        bronze.stored(table).replace(observed_df, batches)
    delivery.drift().report(table, rules.strict_columns)
    records = delivery.records and bronze.admitted(delivery.records, table)
    if rules.quarantine_bad_cells and records is not None:
        bronze.bad_records(table).replace(
            rebalance_for_write(bad_records(records, table), "batch"), batches
        )
    if rules.keep_extra_values and records is not None:
        bronze.extra_values(table).replace(
            rebalance_for_write(extra_values(records, table), "batch"), batches
        )
    _log_counts(table, **observation.get)


def _log_counts(table: Table, n_rows: int, n_keyed: int) -> None:
    log.info(
        "%s: loaded %d rows, %d without a key", table.name, n_rows, n_rows - n_keyed
    )
    if n_rows and not n_keyed:
        log.warning(
            "%s: no row has a %s of type %s",
            table.name,
            table.key,
            table.types[table.key],
        )

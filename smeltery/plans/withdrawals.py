"""Remove data from a lake: roll back recalled files and erase customer PII.

Both operations are recorded in bronze before any row changes. Reloading a batch therefore does not
restore the data, and retrying a failed call completes the work.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.stamps import file_stamp
from smeltery.operators.erasure import (
    can_erase_in_place,
    filter_rows_with_pii,
    erase_pii,
)
from smeltery.operators.joins import keep_matched, anti_join
from smeltery.plans.lake import BatchesByTable, Lake
from smeltery.runtime import map_concurrently, materialize_bounded, partition_values
from smeltery.settings import SettingsError
from smeltery.sinks.layers import BronzeLayer
from smeltery.sinks.partitioned import PartitionedTable, rebalance_for_write
from smeltery.sources.listing import BRONZE, GOLD, SILVER
from smeltery.tables import CUSTOMERS, FACT_TABLE, Table

RollbackCallback = Callable[[str, BatchesByTable], None]
"""Called once per layer with the batches about to be rewritten, while they still contain their old rows."""


def roll_back_files(
    lake: Lake,
    timestamp_prefixes: Collection[str],
    announce: RollbackCallback = lambda layer, batches: None,
) -> BatchesByTable:
    """Remove files whose timestamp starts with any of ``timestamp_prefixes`` from all layers, as if never ingested.

    Returns:
        The bronze batches that had rows deleted. Downstream layers reprocess these and any with new orphans.
    """
    bronze = _get_bronze_layer(lake)
    if not all(timestamp_prefixes):
        raise SettingsError("an empty stamp would recall every file")
    bronze.recall(timestamp_prefixes)
    is_recalled = bronze.is_recalled(F.col("timestamp"))
    has_recalled_path = bronze.is_recalled(file_stamp("path"))

    def collect_batches_by_table(
        find_batches: Callable[[Table], Collection[str]],
    ) -> BatchesByTable:
        results = map_concurrently(lake.spark, find_batches, lake.tables.values())
        return {
            name: list(batches)
            for name, batches in zip(lake.tables, results, strict=True)
            if batches
        }

    def find_affected_batches(table: Table) -> list[str]:
        bronze.settle(table)
        return partition_values(bronze.stored(table).read().filter(is_recalled))

    def delete_recalled_rows(table: Table) -> None:
        batches = changed_batches.get(table.name, [])
        # A merge cannot be undone, so any history table that merged recalled rows is rebuilt.
        for history_table in lake.history.values():
            if batches and history_table.source_table == table:
                history_table.start_over()
        bronze.ledger(table).touch(batches)
        with bronze.noting_lost_keys(table, batches):
            bronze.stored(table).rewrite(batches, lambda df: df.filter(~is_recalled))
        for side_table in (bronze.bad_records(table), bronze.extra_values(table)):
            if side_table.parts():
                affected_batches = partition_values(
                    side_table.read().filter(has_recalled_path)
                )
                side_table.rewrite(
                    affected_batches, lambda df: df.filter(~has_recalled_path)
                )

    changed_batches = collect_batches_by_table(find_affected_batches)
    announce(BRONZE, changed_batches)
    map_concurrently(lake.spark, delete_recalled_rows, lake.tables.values())
    announce(
        SILVER, collect_batches_by_table(lambda table: lake.silver_job(table).pending())
    )
    lake.refine_silver()
    announce(GOLD, {FACT_TABLE: list(lake.gold_job().pending())})
    lake.refresh()
    return changed_batches


def erase_customers(lake: Lake, ids_df: DataFrame) -> None:
    """Erase the PII of the given ``customer_id`` values from every table the jobs have written it to.

    Only partitions that still contain this PII are rewritten, including superseded directories. No rows
    are added or deleted, and no batch becomes pending. The raw source files are not modified.
    """
    bronze = _get_bronze_layer(lake)
    customers = lake.tables[CUSTOMERS.name]
    ids_df, key_columns = materialize_bounded(ids_df.select(customers.key)), [
        customers.key,
        "batch",
    ]
    bronze.settle(customers)
    keys_df = bronze.stored(customers).read().select(*key_columns)
    matched_df = keep_matched(
        keys_df,
        (
            F.broadcast(ids_df)
            if can_erase_in_place(keys_df, ids_df, customers)
            else ids_df
        ),
        [customers.key],
    )
    new_erasures_df = anti_join(
        matched_df, bronze.erased(customers).read(), key_columns
    ).distinct()
    if not (new_erasures_df := materialize_bounded(new_erasures_df)).isEmpty():
        bronze.erased(customers).append(rebalance_for_write(new_erasures_df, "batch"))

    def erase_from_table(table: PartitionedTable) -> None:
        table.finish_rewrite()
        if table.parts():
            table_df = table.read()
            in_place = can_erase_in_place(table_df, ids_df, customers)
            lookup_df = F.broadcast(ids_df) if in_place else ids_df
            partitions = partition_values(
                filter_rows_with_pii(table_df, lookup_df, customers),
                table.partition_by[0],
            )
            if table is lake.gold.stored and lake.export:
                lake.export.ledger.reopen(partitions)
            table.rewrite(
                partitions, lambda df: erase_pii(df, lookup_df, customers), in_place
            )

    tables = _tables_with_pii(lake, customers)
    map_concurrently(lake.spark, erase_from_table, tables)
    lake.export_csv()
    map_concurrently(
        lake.spark,
        erase_from_table,
        [sink.superseded for sink in (*tables, lake.export) if sink],
    )


def _tables_with_pii(lake: Lake, customers: Table) -> list[PartitionedTable]:
    bronze = lake.bronze
    layer_tables = [
        bronze.stored(customers),
        lake.silver.stored(customers),
        lake.gold.stored,
    ]
    bronze_side_tables = [bronze.bad_records(customers), bronze.extra_values(customers)]
    dimension_tables = [lake.star.customers.members] if lake.star else []
    history_tables = [
        table.files
        for table in lake.history.values()
        if table.source_table == customers
    ]
    return [*layer_tables, *bronze_side_tables, *dimension_tables, *history_tables]


def _get_bronze_layer(lake: Lake) -> BronzeLayer:
    if lake.bronze is None:
        raise SettingsError("recalling files and erasing customers need a bronze_path")
    return lake.bronze

"""Read-only audits of a lake written by the pipeline jobs, based on its raw files, ledgers and stored rows."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.casts import INFERRED_TYPES, id_text
from smeltery.operators.counting import (
    combine_counts,
    count_per_batch,
    union_by_name,
    union_tables,
)
from smeltery.plans.inference import is_unparseable_key
from smeltery.plans.lake import BatchesByTable, Lake
from smeltery.runtime import materialize_bounded, create_small_df
from smeltery.settings import SettingsError
from smeltery.sinks.ledger import Ledger
from smeltery.sinks.partitioned import PartitionedTable
from smeltery.sources.inventory import list_store
from smeltery.sources.listing import BRONZE, GOLD, RAW, SILVER
from smeltery.tables import EXTRA_COLUMN, FACT_TABLE, TABLES, Table

QUARANTINE = "Quarantine"

Output = tuple[str, str]
"""An output table identifier: ``(layer, table_name)``."""


def batch_status(lake: Lake) -> DataFrame:
    """Report bronze and silver processing status and unloaded file counts per table and source batch.

    Bronze identifies a row's source file by timestamp, so files in a batch that share one are checked together.
    """
    if lake.bronze is None:
        raise SettingsError("this audit needs a bronze_path")

    def get_table_status(table: Table) -> DataFrame:
        raw_counts = lake.raw.delivered_files(table).groupBy("batch", "timestamp")
        raw_counts = raw_counts.agg(
            F.count("*").alias("n_files"), F.sum("n_rows").alias("n_delivered")
        )
        bronze_counts = (
            lake.bronze.read(table)
            .groupBy("batch", "timestamp")
            .agg(F.count("*").alias("n_bronze"))
        )
        min_expected_rows = (
            F.lit(1) if lake.settings.bronze_rules.drop_copies else F.col("n_delivered")
        )
        return (
            combine_counts([raw_counts, bronze_counts], ["batch", "timestamp"])
            .groupBy(
                "batch",
                _status(lake.bronze.ledger(table)).alias("bronze_status"),
                _status(lake.silver.ledger(table)).alias("silver_status"),
            )
            .agg(
                F.sum("n_files").alias("n_files"),
                F.sum(
                    F.when(
                        F.col("n_bronze") < min_expected_rows, F.col("n_files")
                    ).otherwise(0)
                ).alias("n_unloaded_files"),
                F.sum("n_bronze").alias("n_bronze"),
            )
        )

    return union_tables(lake.tables.values(), get_table_status)


def plain_listing(lake: Lake) -> DataFrame:
    """List the files of a lake sourced from CSV folders, in the layout that the folder audits expect.

    ``table=<t>/batch=<b>/`` becomes ``<t>/<b>/``, and batches marked complete in a ledger get a ``_SUCCESS`` marker.
    """
    raw_listing = list_store(lake.spark, lake.settings.raw_path, shared_levels=2)
    listings = [raw_listing.withColumn("path", F.concat(F.lit(f"{RAW}/"), "path"))]
    for table in lake.tables.values():
        layers = {
            name: layer
            for name, layer in ((BRONZE, lake.bronze), (SILVER, lake.silver))
            if layer
        }
        for name, layer in layers.items():
            listings.append(
                _list_table_files(
                    f"{name}/{table.name}", layer.stored(table), layer.ledger(table)
                )
            )
    return union_by_name(
        [
            *listings,
            _list_table_files(
                f"{GOLD}/{FACT_TABLE}", lake.gold.stored, lake.gold.ledger
            ),
        ]
    )


def row_digests(
    lake: Lake, batches: Mapping[Output, Collection[str]] | None = None
) -> DataFrame:
    """Return ``layer``, ``table_name``, ``batch`` and a full-row ``digest`` for rows in ``batches`` (default: all)."""

    def hash_rows(output: Output, table: PartitionedTable) -> DataFrame:
        rows = table.read(None if batches is None else batches.get(output, ()))
        return rows.select(*_label_columns(*output), "batch", _digest(rows))

    return union_by_name(
        hash_rows(output, table) for output, table in _output_tables(lake).items()
    )


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two :func:`row_digests` snapshots into before, after, added and removed counts per layer, table and batch.

    Rows are shuffled only for batches whose row count or digest sum has changed. Counts are exact unless the
    hashes of a batch's removed and added rows collide, which has a probability of 1 in 2**64 per pair.
    """
    batch_keys = ["layer", "table_name", "batch"]
    signed_digests = union_by_name(
        [before.withColumn("sign", F.lit(-1)), after.withColumn("sign", F.lit(1))]
    )
    totals = materialize_bounded(
        signed_digests.groupBy(*batch_keys).agg(
            F.count_if(F.col("sign") < 0).alias("n_before"),
            F.count_if(F.col("sign") > 0).alias("n_after"),
            (F.sum(F.col("digest").cast("decimal(20,0)") * F.col("sign")) != 0).alias(
                "differs"
            ),
        )
    )
    changed_batches = totals.filter("differs OR n_before != n_after").select(batch_keys)
    deltas = (
        signed_digests.join(F.broadcast(changed_batches), batch_keys)
        .groupBy(*batch_keys, "digest")
        .agg(F.sum("sign").alias("gain"))
    )
    changes = deltas.selectExpr(
        *batch_keys, "greatest(-gain, 0) AS n_removed", "greatest(gain, 0) AS n_added"
    )
    return combine_counts([totals.drop("differs"), changes], batch_keys)


class RewriteAudit:
    """Compute :func:`row_changes` across a lake for a job that registers batches before rewriting them.

    Only registered batches are hashed and compared. All others are unchanged, so they are counted once.
    """

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        self._rewritten: dict[Output, Collection[str]] = {}
        self._before: list[DataFrame] = []

    def note(self, layer: str, batches: BatchesByTable) -> None:
        """Snapshot the digests of a layer's batches before a rewrite. Rewriting silver also rewrites the quarantine."""
        layers = (SILVER, QUARANTINE) if layer == SILVER else (layer,)
        batches_by_output = {
            (layer_name, name): batch_ids
            for layer_name in layers
            for name, batch_ids in batches.items()
        }
        self._before.append(
            materialize_bounded(row_digests(self._lake, batches_by_output))
        )
        self._rewritten |= batches_by_output

    def changes(self) -> DataFrame:
        """Return change counts for every batch with rows before or after the job. Call after the job finishes."""
        unchanged = union_by_name(
            table.read(
                table.parts().difference(self._rewritten.get(output, ()))
            ).select(*_label_columns(*output), "batch")
            for output, table in _output_tables(self._lake).items()
        )
        count_exprs = [
            "count AS n_before",
            "count AS n_after",
            "0L AS n_removed",
            "0L AS n_added",
        ]
        unchanged_counts = (
            unchanged.groupBy(unchanged.columns)
            .count()
            .selectExpr(*unchanged.columns, *count_exprs)
        )
        return row_changes(
            union_by_name(self._before), row_digests(self._lake, self._rewritten)
        ).unionByName(unchanged_counts)


def customer_details(lake: Lake, customers_table: Table) -> DataFrame:
    """Return customer attributes by ``layer``: one row per bronze or silver customer record and per gold fact."""
    customer_columns = [
        "batch",
        "customer_id",
        "full_name",
        "email",
        "address",
        "city",
        "state",
    ]
    gold_aliases = [
        "customer_name AS full_name",
        "customer_city AS city",
        "customer_state AS state",
    ]
    layer_dfs = {
        BRONZE: lake.bronze.read(customers_table).select(customer_columns),
        SILVER: lake.silver.read(customers_table).select(customer_columns),
        GOLD: lake.gold.read().selectExpr(
            "batch", "customer_id", *gold_aliases, "order_id", "order_total"
        ),
    }
    return union_by_name(
        df.select(F.lit(layer).alias("layer"), "*") for layer, df in layer_dfs.items()
    )


def stored_extra_cells(lake: Lake) -> DataFrame:
    """Return one row per undeclared column value in silver and the quarantine. Records with none appear once."""

    def explode_extras(rows: DataFrame, table: Table, destination: str) -> DataFrame:
        entries = F.explode_outer(EXTRA_COLUMN).alias("column_name", "raw_value")
        return rows.select(
            "batch",
            F.col(table.key).alias("row_key"),
            entries,
            F.lit(destination).alias("destination"),
        )

    def get_table_extras(table: Table) -> DataFrame:
        quarantined = explode_extras(
            lake.silver.quarantine(table).read(), table, "quarantine"
        )
        return explode_extras(lake.silver.read(table), table, "silver").union(
            quarantined
        )

    return union_tables(lake.tables.values(), get_table_extras)


def rescued_keys(lake: Lake) -> DataFrame:
    """Report column types, row counts and counts of keys that do not fit the default type, per table and batch."""
    default_tables = {table: table for table in TABLES}
    type_names = {sql_type: name for name, sql_type in INFERRED_TYPES.items()}

    def count_table_rows(table: Table) -> DataFrame:
        n_unparseable = F.count_if(
            is_unparseable_key(
                id_text(F.col(table.key), table.types[table.key]), default_tables[table]
            )
        )
        bronze_by_batch, silver_by_batch = (
            layer.read(table).groupBy("batch") for layer in (lake.bronze, lake.silver)
        )
        counts = [
            bronze_by_batch.agg(
                F.count("*").alias("n_bronze"), n_unparseable.alias("n_unreadable_keys")
            ),
            silver_by_batch.agg(
                F.count("*").alias("n_silver"), n_unparseable.alias("n_rescued")
            ),
            count_per_batch(lake.silver.quarantine(table).read(), "n_quarantined"),
        ]
        column_types = ",".join(
            f"{name}:{type_names.get(sql_type, sql_type)}"
            for name, sql_type in table.types.items()
        )
        return union_by_name(counts).withColumn("column_types", F.lit(column_types))

    group_keys = ["table_name", "batch", "column_types"]
    counts = combine_counts(
        [union_tables(lake.tables.values(), count_table_rows)], group_keys
    )
    return counts.select(
        *group_keys,
        "n_bronze",
        "n_silver",
        "n_quarantined",
        "n_unreadable_keys",
        "n_rescued",
    )


def _output_tables(lake: Lake) -> dict[Output, PartitionedTable]:
    outputs = {(GOLD, FACT_TABLE): lake.gold.stored}
    for name, table in lake.tables.items():
        outputs[BRONZE, name], outputs[SILVER, name] = lake.bronze.stored(
            table
        ), lake.silver.stored(table)
        outputs[QUARANTINE, name] = lake.silver.quarantine(table)
    return outputs


def _label_columns(layer: str, name: str) -> list[Column]:
    return [F.lit(layer).alias("layer"), F.lit(name).alias("table_name")]


def _digest(rows: DataFrame) -> Column:
    """Hash each row. ``xxhash64`` rejects maps and skips nulls, so maps are JSON-encoded and null flags are added."""
    columns = [
        F.to_json(name) if sql_type.startswith("map") else F.col(name)
        for name, sql_type in rows.dtypes
    ]
    return F.xxhash64(*columns, *(column.isNull() for column in columns)).alias(
        "digest"
    )


def _status(ledger: Ledger) -> Column:
    batch = F.col("batch")
    is_done = batch.isin(sorted(ledger.versions()))
    is_unfinished = batch.isin(sorted(ledger.unfinished()))
    return (
        F.when(is_done, "done").when(is_unfinished, "unfinished").otherwise("pending")
    )


def _list_table_files(
    prefix: str, table: PartitionedTable, ledger: Ledger
) -> DataFrame:
    """List a table's files and markers under ``prefix``, with the partition values in each path reversed."""
    spark = table.spark
    folders = [folder.name for folder in table.location.children()]
    segments = F.split(F.replace("path", F.lit("+"), F.lit("%2B")), "/")
    partition_columns = {
        name: F.url_decode(F.substr(segments[depth], F.lit(len(name) + 2)))
        for depth, name in enumerate(table.partition_by)
    }
    files = list_store(spark, table.location.uri, shared_levels=0, folders=folders)
    files = files.withColumns(
        {**partition_columns, "name": F.substring_index("path", "/", -1)}
    )

    # An empty batch has no folder but may still be complete. Skip these for gold, where they have no state partition.
    ledger_batches = (
        [[batch] for batch in ledger.file.load()] if len(partition_columns) == 1 else []
    )
    by_partition = union_by_name(
        [files, create_small_df(spark, {"batch": "string"}, ledger_batches)]
    ).groupBy(*partition_columns)
    markers = by_partition.agg(F.max("modified_at").alias("modified_at")).withColumns(
        {
            "name": F.when(_status(ledger) == "done", "_SUCCESS").otherwise(""),
            "size_bytes": F.lit(0).cast("bigint"),
        }
    )
    partition_segments = (
        F.replace(name, F.lit("/"), F.lit("%2F"))
        for name in reversed(partition_columns)
    )
    path = F.concat_ws("/", F.lit(prefix), *partition_segments, "name")
    return union_by_name([files, markers]).select(
        path.alias("path"), "size_bytes", "modified_at"
    )

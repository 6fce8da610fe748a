"""Export sales facts as CSV files under ``fact_sales/<state>/<batch>/`` for non-Spark consumers."""

from __future__ import annotations

import re
from collections.abc import Collection
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.locations import Location
from smeltery.operators.sales import FACT_TYPES
from smeltery.runtime import map_concurrently, small_file_settings, create_small_df
from smeltery.sinks.formats import CSV
from smeltery.sinks.ledger import Ledger
from smeltery.sinks.partitioned import (
    SUPERSEDED,
    PartitionedTable,
    rebalance_for_write,
    folder_value,
    new_change_id,
    write_partitions,
)
from smeltery.tables import FACT_TABLE, ColumnTypes, ddl

_PARTITION_COLUMNS = ("state", "batch")
_SUPERSEDED_PARTITION_COLUMNS = ("change", *_PARTITION_COLUMNS)
_EMPTY_NAME = "%"
_HIDDEN_FOLDER_PATTERN = re.compile(r"^[._]|\.(?=_COPYING_$)")


def folder_name(value: str) -> str:
    """Percent-encode a value as a single path segment that tools will not treat as hidden."""
    return (
        _HIDDEN_FOLDER_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", quote(value, safe="")
        )
        or _EMPTY_NAME
    )


class CsvExport:
    """A CSV export of the gold layer. Each file has a header; state and batch are encoded in the path."""

    def __init__(
        self, spark: SparkSession, root: str, types: ColumnTypes = FACT_TYPES
    ) -> None:
        self.spark = spark
        self.location = Location(spark, root) / FACT_TABLE
        self.ledger = Ledger(self.location)
        self.types = types
        self.file_types = {
            name: sql_type
            for name, sql_type in types.items()
            if name not in _PARTITION_COLUMNS
        }
        archive_uri = (Location(spark, root) / SUPERSEDED / FACT_TABLE).uri
        self.superseded = PartitionedTable(
            spark,
            archive_uri,
            {**types, "change": "string"},
            _SUPERSEDED_PARTITION_COLUMNS,
            CSV,
        )

    def write(
        self, facts_df: DataFrame, batches: Collection[str] | None = None
    ) -> None:
        """Overwrite the given batches with ``facts_df``. Defaults to the batches present in the data.

        Spark only writes Hive-style partition names such as ``state=CA``, so one job writes all partitions
        to a staging directory and they are then renamed into place. Previous exports of these batches move to
        :attr:`superseded`, and a state with no remaining facts is left without a directory.
        """
        with self.location.staging_folder() as staging:
            write_partitions(
                rebalance_for_write(facts_df.select(*self.types), *_PARTITION_COLUMNS),
                staging.uri,
                _PARTITION_COLUMNS,
                CSV,
            )
            staged = {
                name: _index_by_published_name(state_dir)
                for name, state_dir in _index_by_published_name(staging).items()
            }
            batch_names = (
                set().union(*staged.values())
                if batches is None
                else set(map(folder_name, batches))
            )
            archive_dir = self.superseded.location / new_change_id()

            def publish_state(state: str) -> None:
                _swap_partitions(
                    self.location / state,
                    staged.get(state, {}),
                    batch_names,
                    archive_dir / _superseded_partition_name("state", state),
                )

            map_concurrently(
                self.spark,
                publish_state,
                staged.keys() | {folder.name for folder in self.location.children()},
            )

    def announce(self, batches: Collection[str]) -> None:
        """Write a ``_SUCCESS`` marker to each partition of the given batches, for consumers that poll for it."""
        batch_names = set(map(folder_name, batches))

        def write_success_markers(state_dir: Location) -> None:
            for marker in (
                folder / "_SUCCESS"
                for folder in state_dir.children()
                if folder.name in batch_names
            ):
                if not marker.exists():
                    marker.write_text("")

        map_concurrently(self.spark, write_success_markers, self.location.children())

    def read(self) -> DataFrame:
        """Read the exported facts. CSV cannot distinguish empty strings from nulls, so both are read as null."""
        if not self.location.children():
            return create_small_df(self.spark, self.types)
        with small_file_settings(self.spark):
            path_glob = f"{self.location.uri}/[^_]*/*"
            df = self.spark.read.load(
                path_glob, schema=ddl(self.file_types), recursiveFileLookup=True, **CSV
            )
        return df.select(
            *self.file_types,
            _decode_partition_value(-3).alias("state"),
            _decode_partition_value(-2).alias("batch"),
        )


def _swap_partitions(
    state_dir: Location,
    staged: dict[str, Location],
    batches: set[str],
    archive_dir: Location,
) -> None:
    """Move a state's partitions for ``batches`` to ``archive_dir`` and move the staged partitions into place."""
    published = {folder.name for folder in state_dir.children()}
    replaced = published & batches
    if replaced:
        archive_dir.make_folder()
    if staged:
        state_dir.make_folder()
    for batch in replaced | staged.keys():
        if batch in replaced:
            (state_dir / batch).move_to(
                archive_dir / _superseded_partition_name("batch", batch)
            )
        if batch in staged:
            staged[batch].move_to(state_dir / batch)
    if replaced and replaced == published and not staged:
        state_dir.move_to(archive_dir / "_emptied")


def _superseded_partition_name(column: str, published_name: str) -> str:
    """Convert a published directory name to a Hive-style name for Spark's partition discovery."""
    return f"{column}={quote(published_name, safe='')}"


def _index_by_published_name(staging_dir: Location) -> dict[str, Location]:
    return {folder_name(folder_value(child)): child for child in staging_dir.children()}


def _decode_partition_value(position: int) -> Column:
    """Reverse :func:`folder_name` on a file path segment. The path is a URI, so the value is double-encoded."""
    name = F.url_decode(
        F.split_part(F.col("_metadata.file_path"), F.lit("/"), F.lit(position))
    )
    return F.when(name == _EMPTY_NAME, "").otherwise(F.url_decode(name))

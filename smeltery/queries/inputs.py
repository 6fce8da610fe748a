"""Input sources for the named queries: a directory of tables or a lake's stored layers."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from smeltery.audits.funnel import SilverInputs
from smeltery.audits.lake import plain_listing
from smeltery.locations import Location
from smeltery.operators.cleaning import silver_rows
from smeltery.operators.retyping import cast_for_sales
from smeltery.operators.sales import (
    ALL_DETAILS,
    build_facts_from_bronze,
    build_lines_from_bronze,
    build_sales_lines,
    build_totals_from_bronze,
)
from smeltery.plans.lake import Lake
from smeltery.runtime import create_scratch_dir, create_small_df
from smeltery.settings import TRADING_STATES, GoldRules, SettingsError
from smeltery.sources.base import BatchSource
from smeltery.sources.csv_table import read_file_table
from smeltery.sources.deliveries import ParquetDeliveries, read_delivered
from smeltery.sources.listing import read_listing
from smeltery.tables import ORDERS, TABLES, Frames, Table

CSV_FILE_TABLE = "raw_csv_files.parquet"
OBJECT_LISTING = "bucket_objects.parquet"


def open_inputs(spark: SparkSession, path: str) -> Inputs:
    """Open ``path`` as a lake if it is a JSON settings file, otherwise as a directory of tables."""
    return (
        LakeInputs(Lake.from_file(spark, path))
        if _is_settings_file(path)
        else FolderInputs(spark, path)
    )


class Inputs(ABC):
    """Interface for reading the retail data at each pipeline stage.

    Attributes:
        source: Raw rows with ingestion metadata, before cleaning.
        rules: Gold rules defining the default state and the expected states.
    """

    source: BatchSource
    rules: GoldRules

    def bronze(self, table: Table) -> DataFrame:
        """Return a table's raw rows from all batches."""
        return self.source.read(table)

    def all_bronze(self, tables: Sequence[Table] = TABLES) -> Frames:
        """Return :meth:`bronze` for each of ``tables``."""
        return {table: self.bronze(table) for table in tables}

    def all_silver(self) -> Frames:
        """Return :meth:`silver` for all four tables."""
        return {table: self.silver(table) for table in TABLES}

    def totals(self) -> DataFrame:
        """Return the sales facts for queries that do not need customer attributes."""
        return self.facts()

    @abstractmethod
    def silver(self, table: Table) -> DataFrame:
        """Return a table's cleaned rows."""

    @abstractmethod
    def lines(self, details: Collection[Table] = ALL_DETAILS) -> DataFrame:
        """Return the sales lines, enriched from the tables in ``details``."""

    @abstractmethod
    def facts(self) -> DataFrame:
        """Return the sales facts."""

    @abstractmethod
    def csv_files(self) -> DataFrame:
        """Return one row per source CSV file."""

    @abstractmethod
    def cleaned(self) -> SilverInputs:
        """Return the silver tables and rejected orders for the silver-to-gold funnel audits."""

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return one row per object in the object store."""


class LakeInputs(Inputs):
    """Inputs backed by a lake. Each stage is read from its stored layer, so cleaning is not repeated."""

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.source = lake.delivered
        self.rules = lake.settings.gold_rules

    def bronze(self, table: Table) -> DataFrame:
        return self.source.read(self.lake.tables[table.name])

    def silver(self, table: Table) -> DataFrame:
        configured_table = self.lake.tables[table.name]
        return cast_for_sales(
            self.lake.silver.read(configured_table),
            configured_table,
            self.lake.settings.tables,
        )

    def cleaned(self) -> SilverInputs:
        silver = self.lake.silver
        orders = self.lake.tables[ORDERS.name]
        batch_rows = [[batch] for table in TABLES for batch in silver.versions(table)]
        orphans_df = cast_for_sales(
            silver.orphans(orders).read(silver.versions(orders)),
            orders,
            self.lake.settings.tables,
        )
        return SilverInputs.stored(
            create_small_df(self.lake.spark, {"batch": "string"}, batch_rows),
            self.all_silver(),
            orphans_df,
        )

    def listing(self) -> DataFrame:
        if self.lake.settings.raw_format != "csv":
            raise SettingsError(
                "this query needs a folder of tables, or a lake that is fed from CSV folders"
            )
        return plain_listing(self.lake)

    def lines(self, details: Collection[Table] = ALL_DETAILS) -> DataFrame:
        return build_sales_lines(self.all_silver(), details)

    def facts(self) -> DataFrame:
        return self.lake.gold.read()

    def csv_files(self) -> DataFrame:
        if isinstance(self.lake.raw, ParquetDeliveries):
            raise SettingsError("this query needs deliveries in CSV")
        return self.lake.raw.files()


class FolderInputs(Inputs):
    """Inputs backed by a directory of Parquet tables. Downstream stages are derived from the typed raw tables on read."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        if _is_settings_file(folder):
            raise SettingsError("this query needs a folder of tables, not a lake")
        self.spark = spark
        self.folder = str(folder)
        self.source = ParquetDeliveries(spark, self.folder)
        self.rules = GoldRules(TRADING_STATES)

    def delivered(self, table: Table) -> DataFrame:
        """Return a table's raw rows with the source file name instead of the file timestamp."""
        return read_delivered(self.spark, self.folder, table)

    def listing(self) -> DataFrame:
        return read_listing(self.spark, f"{self.folder}/{OBJECT_LISTING}")

    def cleaned(self) -> SilverInputs:
        return SilverInputs.derived(self.all_bronze())

    def silver(self, table: Table) -> DataFrame:
        return silver_rows(
            self.all_bronze([table, table.parent] if table.parent else [table]), table
        )

    def lines(self, details: Collection[Table] = ALL_DETAILS) -> DataFrame:
        return build_lines_from_bronze(self.all_bronze(), details)

    def totals(self) -> DataFrame:
        return build_totals_from_bronze(self.all_bronze())

    def facts(self) -> DataFrame:
        return build_facts_from_bronze(self.all_bronze())

    def csv_files(self) -> DataFrame:
        return read_file_table(self.spark, f"{self.folder}/{CSV_FILE_TABLE}")

    def new_lake(
        self, *, from_csv: bool = False, with_bronze: bool = False, **overrides: Any
    ) -> Lake:
        """Write a settings file for an empty lake in a scratch directory, and open the lake.

        Args:
            from_csv: Ingest the stores' CSV files instead of the typed raw tables.
            with_bronze: Persist a bronze layer. Otherwise the raw source serves as bronze.
            overrides: Additional settings. Settings for a layer are merged into its section.
        """
        root = create_scratch_dir(self.spark)
        parquet_config = {"raw_path": self.folder, "format": "parquet"}
        csv_config = {
            "raw_path": f"{self.folder}/{CSV_FILE_TABLE}",
            "format": "csv_table",
        }
        config = {
            "raw": csv_config if from_csv else parquet_config,
            "bronze": {"bronze_path": f"{root}/Bronze" if with_bronze else None},
            "silver": {"silver_path": f"{root}/Silver"},
            "gold": {"gold_path": f"{root}/Gold"},
            "expected_states": self.rules.expected_states,
            "default_state": self.rules.default_state,
        }
        for name, value in overrides.items():
            config[name] = (
                config[name] | value if isinstance(config.get(name), dict) else value
            )
        settings_file = Location(self.spark, root) / "settings.json"
        settings_file.write_text(json.dumps(config, indent=2))
        return Lake.from_file(self.spark, settings_file.uri)


def _is_settings_file(location: str) -> bool:
    return str(location).endswith(".json")

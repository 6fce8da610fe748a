"""Entry point that configures the layers and their jobs from a settings file."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import TypeVar

from pyspark.sql import SparkSession

from smeltery.locations import Location
from smeltery.operators.retyping import cast_for_sales
from smeltery.operators.sales import FACT_TYPES, build_sales_facts
from smeltery.plans.bronze import load_table
from smeltery.plans.gold import GoldJob, GoldReport, export_gold
from smeltery.plans.merges import HISTORY_TABLES
from smeltery.plans.silver import SilverJob
from smeltery.plans.star import StarSchema
from smeltery.runtime import map_concurrently, create_small_df
from smeltery.settings import Settings
from smeltery.sinks.csv_export import CsvExport
from smeltery.sinks.formats import FORMATS
from smeltery.sinks.layers import BATCH_JOB, BronzeLayer, GoldLayer, Layer, SilverLayer
from smeltery.sinks.partitioned import TARGET_FILE_BYTES
from smeltery.sources.base import BatchSource, RawSource
from smeltery.sources.csv_folders import CsvFolders
from smeltery.sources.csv_table import CsvFileTable, read_file_table
from smeltery.sources.deliveries import ParquetDeliveries
from smeltery.tables import TABLES, ColumnTypes, Table

BatchesByTable = dict[str, list[str]]
"""Batches by table name. Tables with no batches are omitted."""

Target = TypeVar("Target")


@dataclass(frozen=True)
class RunReport:
    """Summary of a run across all layers."""

    bronze: BatchesByTable
    silver: BatchesByTable
    gold: GoldReport
    exported: list[str]
    history: BatchesByTable
    star: list[str]

    @property
    def idle(self) -> bool:
        """Whether nothing was pending, in which case nothing was written."""
        return not (
            self.bronze
            or self.silver
            or self.gold.batches
            or self.exported
            or self.history
            or self.star
        )


@dataclass(frozen=True)
class Backlog:
    """The upstream batches that each layer has yet to process."""

    bronze: BatchesByTable
    silver: BatchesByTable
    gold: list[str]
    export: list[str]
    history: BatchesByTable = field(default_factory=dict)
    star: list[str] = field(default_factory=list)


class Lake:
    """The raw source and layers defined by one settings file.

    Each job processes only pending batches, so it can be scheduled at any frequency
    and restarted after a failure. Within a job, the four tables are independent and run
    concurrently; a failure in any of them fails the job.
    """

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        file_format = FORMATS[settings.layer_format]
        fact_types = _fact_types(spark, settings)
        self.spark = spark
        self.settings = settings
        self._step_size = settings.batches_per_step
        self.tables = {table.name: table for table in settings.tables}
        self.raw = _open_raw_source(spark, settings)
        self.bronze = (
            BronzeLayer(spark, settings.bronze_path, file_format)
            if settings.bronze_path
            else None
        )
        self.silver = SilverLayer(spark, settings.silver_path, file_format)
        self.gold = GoldLayer(spark, settings.gold_path, fact_types)
        self.export = (
            CsvExport(spark, settings.csv_path, fact_types)
            if settings.csv_path
            else None
        )
        self.star = (
            StarSchema(spark, settings.gold_path, settings.tables)
            if settings.star_schema
            else None
        )
        self.history = {
            name: table_cls(
                spark,
                f"{settings.history_path}/{name}",
                self.tables[table_cls.source_table.name],
            )
            for name, table_cls in HISTORY_TABLES.items()
            if settings.history_path
        }

    @classmethod
    def from_file(cls, spark: SparkSession, settings_uri: str) -> Lake:
        """Open the lake defined by a JSON settings file."""
        return cls(spark, Settings.from_file(spark, settings_uri))

    @property
    def delivered(self) -> BatchSource:
        """The source of rows with ingestion metadata: bronze, or the raw source if there is no bronze layer."""
        return self.bronze or self.raw

    def run(self) -> RunReport:
        """Run all jobs in order."""
        loaded = self.load_bronze()
        return replace(self.refresh(), bronze=loaded)

    def refresh(self) -> RunReport:
        """Run all jobs downstream of bronze."""
        silver = self.refine_silver()
        gold = self.build_gold()
        return RunReport(
            {},
            silver,
            gold,
            self.export_csv(),
            self.update_history(),
            self.update_star(),
        )

    def load_bronze(self, tables: Iterable[Table] = TABLES) -> BatchesByTable:
        """Ingest pending deliveries into bronze, if the lake has that layer."""
        if self.bronze is None:
            return {}
        load = partial(
            load_table,
            self.raw,
            self.bronze,
            rules=self.settings.bronze_rules,
            step_size=self._step_size,
        )
        return self._for_each(tables, load)

    def refine_silver(self, tables: Iterable[Table] = TABLES) -> BatchesByTable:
        """Clean pending batches and write them to the silver, quarantine and orphan tables."""
        return self._for_each(
            tables, lambda table: self.silver_job(table).run(step_size=self._step_size)
        )

    def build_gold(self) -> GoldReport:
        """Build the sales facts for pending batches, skipping those that are incomplete in silver."""
        return self.gold_job().run(
            skip=self._unfinished_silver(), step_size=self._step_size
        )

    def export_csv(self) -> list[str]:
        """Export new and rebuilt gold batches as CSV, if an export path is configured."""
        return (
            export_gold(self.gold, self.export, self._step_size) if self.export else []
        )

    def update_history(self) -> BatchesByTable:
        """Merge new and changed batches into the history tables, if a history path is configured."""
        return self._side_by_side(
            self.history, lambda table: table.catch_up(self.delivered, self._step_size)
        )

    def update_star(self) -> list[str]:
        """Load new and changed batches into the star schema, if it is enabled and silver is complete."""
        return (
            self.star.catch_up(self.silver, self._step_size)
            if self.star and not self._unfinished_silver()
            else []
        )

    def compact_bronze(self, file_bytes: int = TARGET_FILE_BYTES) -> BatchesByTable:
        """Compact the small files in each bronze batch, without changing rows or marking batches as pending."""
        if self.bronze is None:
            return {}
        return self._side_by_side(
            self.tables, partial(self.bronze.compact, file_bytes=file_bytes)
        )

    def backlog(self) -> Backlog:
        """Return the batches each job would process now, without writing anything."""

        def get_pending(
            source: BatchSource, layer: Layer, tables: Iterable[Table] = TABLES
        ) -> BatchesByTable:
            targets = self._declared(tables)
            return self._side_by_side(
                targets,
                lambda table: list(layer.ledger(table).pending(source.versions(table))),
            )

        batch_job_tables = [
            table
            for table in TABLES
            if self.bronze and self.bronze.feeder(table) in (None, BATCH_JOB)
        ]
        return Backlog(
            bronze=get_pending(self.raw, self.bronze, batch_job_tables),
            silver=get_pending(self.delivered, self.silver),
            gold=list(self.gold_job().pending()),
            export=(
                list(self.export.ledger.pending(self.gold.ledger.versions()))
                if self.export
                else []
            ),
            history=self._side_by_side(
                self.history, lambda table: list(table.pending(self.delivered))
            ),
            star=list(self.star.pending(self.silver)) if self.star else [],
        )

    def redo(self, batches: Collection[str]) -> RunReport:
        """Reprocess batches through all layers, e.g. after a settings change."""
        for table in self.tables.values():
            if self.bronze:
                self.bronze.claim(table)
            (self.bronze or self.silver).ledger(table).reopen(
                self.raw.versions(table).keys() & set(batches)
            )
        return self.run()

    def silver_job(self, table: Table) -> SilverJob:
        """Create the job that cleans one table using this lake's settings."""
        return SilverJob(
            self.delivered,
            self.silver,
            self.tables[table.name],
            self.settings.silver_rules,
        )

    def gold_job(self) -> GoldJob:
        """Create the job that builds the sales facts using this lake's settings."""
        return GoldJob(
            self.silver, self.gold, self.settings.gold_rules, self.settings.tables
        )

    def _unfinished_silver(self) -> set[str]:
        return set().union(
            *(self.silver.ledger(table).unfinished() for table in TABLES)
        )

    def _for_each(
        self, tables: Iterable[Table], job: Callable[[Table], list[str]]
    ) -> BatchesByTable:
        processed = self._side_by_side(self._declared(tables), job)
        if isinstance(self.raw, ParquetDeliveries):
            self.raw.save_notes()
        return processed

    def _declared(self, tables: Iterable[Table]) -> dict[str, Table]:
        return {table.name: self.tables[table.name] for table in tables}

    def _side_by_side(
        self, targets: Mapping[str, Target], job: Callable[[Target], list[str]]
    ) -> BatchesByTable:
        processed = map_concurrently(self.spark, job, targets.values())
        return {
            name: batches
            for name, batches in zip(targets, processed, strict=True)
            if batches
        }


def _open_raw_source(spark: SparkSession, settings: Settings) -> RawSource:
    if settings.raw_format == "parquet":
        return ParquetDeliveries(
            spark,
            settings.raw_path,
            notes=Location(spark, settings.silver_path) / "_deliveries",
        )
    if settings.raw_format == "csv_table":
        return CsvFileTable(lambda: read_file_table(spark, settings.raw_path))
    return CsvFolders(spark, settings.raw_path, settings.single_line_records)


def _fact_types(spark: SparkSession, settings: Settings) -> ColumnTypes:
    """Derive the fact table schema from the schemas of the four source tables."""
    if not settings.columns:
        return FACT_TYPES
    tables = settings.tables
    empty_dfs = {
        table: cast_for_sales(
            create_small_df(spark, table.stamped_types), table, tables
        )
        for table in tables
    }
    return dict(build_sales_facts(empty_dfs).dtypes)

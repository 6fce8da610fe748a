"""Job configuration loaded from a JSON file: layer paths and processing rules."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from smeltery.locations import Location
from smeltery.operators.retyping import mixed_type_keys
from smeltery.tables import (
    EXTRA_COLUMN,
    TABLE_NAMES,
    ColumnTypes,
    Table,
    declare_tables,
)

# The partition value for sales with no state, the fallback list of expected states, and the
# states in which the shop operates.
DEFAULT_STATE = "Unknown"
DEFAULT_EXPECTED_STATES = ("CA", "FL", "GA")
TRADING_STATES = ("CA", "FL", "GA", "IL", "MA", "NC", "NY", "OH", "TX", "WA")

RAW_FORMATS = ("csv", "csv_table", "parquet")
LAYER_FORMATS = ("parquet", "csv")

_RESERVED_COLUMNS = (
    "arrival",
    "batch",
    EXTRA_COLUMN,
    "file_name",
    "place",
    "reason",
    "table",
    "timestamp",
)

Rules = TypeVar("Rules")


class SettingsError(ValueError):
    """Raised when the settings are incomplete or malformed."""


@dataclass(frozen=True)
class BronzeRules:
    """Bronze ingestion options. All are disabled by default.

    Attributes:
        strict_columns: Fail on missing or extra columns instead of logging a warning.
        drop_copies: Drop exact duplicate rows. Does not affect the silver output.
        quarantine_bad_cells: Also store the raw text of CSV records with a value that fails type conversion.
        keep_extra_values: Also store the values of undeclared CSV columns in a side table.
        carry_extra_columns: Keep those values inline in each row in bronze, silver and the quarantine.
    """

    strict_columns: bool = False
    drop_copies: bool = False
    quarantine_bad_cells: bool = False
    keep_extra_values: bool = False
    carry_extra_columns: bool = False


@dataclass(frozen=True)
class SilverRules:
    """Silver cleaning options. All are disabled by default.

    Attributes:
        standardize: Trim strings and uppercase states.
        dedupe_backlog: Deduplicate by key across all batches of a run instead of within each batch.
        replay_daily: Match only parent rows from the same or an earlier batch, simulating
            one run per day.
    """

    standardize: bool = False
    dedupe_backlog: bool = False
    replay_daily: bool = False


@dataclass(frozen=True)
class GoldRules:
    """Partitioning and validation options for the sales facts.

    Attributes:
        expected_states: Facts for other states are reported but still written. If empty, defaults
            to the states of the customers in the run's batches.
        default_state: The partition value for facts with no state.
        record_completeness: Record, per batch, which states have sales and which expected states are missing.
    """

    expected_states: tuple[str, ...] = ()
    default_state: str = DEFAULT_STATE
    record_completeness: bool = False


@dataclass(frozen=True)
class Settings:
    """Layer paths and job rules. Paths may be any URI that Spark supports.

    Attributes:
        raw_format: ``csv`` for directories of CSV files, ``csv_table`` for a Parquet table with one
            row per CSV file, or ``parquet`` for source data that is already typed.
        single_line_records: Assume that no CSV field contains a line break, so that a large file
            can be split across tasks.
        bronze_path: If unset, the bronze layer is skipped and silver reads the raw data directly.
        csv_path: Optional output path for the CSV export of gold. May equal the gold path.
        history_path: Optional output path for current customers, active orders and address history.
        layer_format: The file format of bronze and silver.
        batches_per_step: The number of batches per commit, so that a long backlog can be
            resumed after a failure. Defaults to all batches.
        columns: Schema overrides by table name: columns to add or retype.
        compare_ids_as_text: Compare ids as strings, allowing their types to differ between tables.
        star_schema: Also store sales line items in gold as a star schema.
    """

    raw_path: str
    silver_path: str
    gold_path: str
    raw_format: str = "csv"
    single_line_records: bool = False
    bronze_path: str | None = None
    csv_path: str | None = None
    history_path: str | None = None
    layer_format: str = "parquet"
    batches_per_step: int | None = None
    columns: Mapping[str, ColumnTypes] = field(default_factory=dict)
    compare_ids_as_text: bool = False
    star_schema: bool = False
    bronze_rules: BronzeRules = BronzeRules()
    silver_rules: SilverRules = SilverRules()
    gold_rules: GoldRules = GoldRules()

    def __post_init__(self) -> None:
        if self.raw_format not in RAW_FORMATS:
            raise SettingsError(
                f"the raw format must be one of {RAW_FORMATS}, not {self.raw_format!r}"
            )
        if self.layer_format not in LAYER_FORMATS:
            raise SettingsError(
                f"the layer format must be one of {LAYER_FORMATS}, not {self.layer_format!r}"
            )
        step_size = self.batches_per_step
        if step_size is not None and not (isinstance(step_size, int) and step_size > 0):
            raise SettingsError("batches_per_step must be a positive whole number")
        if self.bronze_rules.carry_extra_columns and (
            self.raw_format == "parquet" or self.layer_format == "csv"
        ):
            raise SettingsError(
                "carry_extra_columns needs deliveries in CSV and layers in Parquet"
            )
        self._check_paths()
        self._check_columns()

    @property
    def tables(self) -> tuple[Table, ...]:
        """The four table definitions with the configured schema overrides applied."""
        return declare_tables(self.columns, self.bronze_rules.carry_extra_columns)

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from a parsed settings file. Unknown keys are ignored."""
        raw, bronze, silver, gold, paths, columns = (
            _get_section(config, name)
            for name in ("raw", "bronze", "silver", "gold", "paths", "columns")
        )
        states = config.get("expected_states") or []
        if not isinstance(states, list) or not all(
            isinstance(state, str) for state in states
        ):
            raise SettingsError("expected_states must be a list of strings")
        return cls(
            raw_path=raw.get("raw_path") or paths.get("output_folder"),
            raw_format=raw.get("format", "csv"),
            single_line_records=_parse_flag(raw, "single_line_records"),
            bronze_path=bronze.get("bronze_path"),
            silver_path=silver.get("silver_path"),
            gold_path=gold.get("gold_path"),
            csv_path=gold.get("csv_path"),
            history_path=_get_section(config, "history").get("history_path"),
            layer_format=config.get("layer_format", "parquet"),
            batches_per_step=config.get("batches_per_step"),
            columns={name: _get_section(columns, name) for name in columns},
            compare_ids_as_text=_parse_flag(config, "compare_ids_as_text"),
            star_schema=_parse_flag(gold, "star_schema"),
            bronze_rules=_parse_flags(BronzeRules, bronze),
            silver_rules=_parse_flags(SilverRules, silver),
            gold_rules=GoldRules(
                tuple(sorted(set(states))),
                config.get("default_state") or DEFAULT_STATE,
                _parse_flag(gold, "record_completeness"),
            ),
        )

    @classmethod
    def from_file(cls, spark: SparkSession, uri: str) -> Settings:
        """Read a JSON settings file from any file system that Spark supports."""
        file = Location(spark, uri)
        if not file.exists():
            raise SettingsError(f"there is no file {uri}")
        try:
            return cls.from_dict(json.loads(file.read_text()))
        except json.JSONDecodeError as error:
            raise SettingsError(f"{uri} is not valid JSON: {error}") from error

    def _check_paths(self) -> None:
        for name in ("raw_path", "silver_path", "gold_path"):
            if not getattr(self, name):
                raise SettingsError(f"{name} is required")
        paths = [self.raw_path, self.bronze_path, self.silver_path, self.gold_path]
        configured_paths = [path.rstrip("/") for path in paths if path]
        if len(set(configured_paths)) < len(configured_paths):
            raise SettingsError("each layer needs a path of its own")

    def _check_columns(self) -> None:
        for table_name, types in self.columns.items():
            if table_name not in TABLE_NAMES:
                raise SettingsError(f"there is no table {table_name!r}")
            for name in types:
                if not name.isidentifier() or name.lower() in _RESERVED_COLUMNS:
                    raise SettingsError(f"{name!r} cannot be the name of a column")
        if (
            mixed_keys := mixed_type_keys(self.tables)
        ) and not self.compare_ids_as_text:
            raise SettingsError(
                f"{mixed_keys[0]} must have the same type in every table, unless compare_ids_as_text is set"
            )


def _get_section(config: Mapping[str, Any], name: str) -> Mapping[str, Any]:
    section = config.get(name) or {}
    if not isinstance(section, Mapping):
        raise SettingsError(f"{name} must be an object")
    return section


def _parse_flags(rules: type[Rules], section: Mapping[str, Any]) -> Rules:
    return rules(
        **{flag.name: _parse_flag(section, flag.name) for flag in fields(rules)}
    )


def _parse_flag(section: Mapping[str, Any], name: str) -> bool:
    value = section.get(name, False)
    if not isinstance(value, bool):
        raise SettingsError(f"{name} must be true or false")
    return value

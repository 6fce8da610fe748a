"""Tests for settings parsing and validation, and for resolving the expected states."""

from pathlib import Path

import pytest

from smeltery.audits.states import resolve_states
from smeltery.settings import GoldRules, Settings, SettingsError
from smeltery.tables import CUSTOMERS
from tests.rows import DAY_1, DAY_2, customer_row, create_bronze_df, values

MINIMAL_SETTINGS = {
    "raw": {"raw_path": "/lake/Raw"},
    "silver": {"silver_path": "/lake/S"},
    "gold": {"gold_path": "/lake/G"},
}


def test_defaults():
    assert Settings.from_dict(MINIMAL_SETTINGS) == Settings(
        "/lake/Raw", "/lake/S", "/lake/G", "csv"
    )


def test_example_settings_are_valid(spark):
    settings = Settings.from_file(
        spark, str(Path(__file__).parents[1] / "examples" / "settings.json")
    )
    assert settings.gold_rules == GoldRules(("CA", "FL", "GA"))


def test_raw_path_falls_back_to_exporter_output_folder():
    assert (
        Settings.from_dict(
            {**MINIMAL_SETTINGS, "raw": None, "paths": {"output_folder": "/lake/"}}
        ).raw_path
        == "/lake/"
    )


def test_expected_states_are_deduplicated():
    settings = Settings.from_dict(
        {
            **MINIMAL_SETTINGS,
            "expected_states": ["TX", "CA", "TX"],
            "default_state": "?",
        }
    )
    assert settings.gold_rules == GoldRules(("CA", "TX"), "?")


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"gold": {}}, "gold_path is required"),
        ({"gold": {"gold_path": "/lake/Raw/"}}, "a path of its own"),
        ({"raw": {"raw_path": "/lake/Raw", "format": "xml"}}, "raw format"),
        ({"expected_states": "CA"}, "list of strings"),
        ({"silver": {"silver_path": "/lake/S", "standardize": "no"}}, "true or false"),
        ({"batches_per_step": 0}, "positive whole number"),
        (
            {"columns": {"raw_orders": {"batch": "string"}}},
            "cannot be the name of a column",
        ),
        (
            {"columns": {"raw_orders": {"order_id": "string"}}},
            "same type in every table",
        ),
    ],
)
def test_invalid_settings_raise_descriptive_errors(change, message):
    with pytest.raises(SettingsError, match=message):
        Settings.from_dict({**MINIMAL_SETTINGS, **change})


@pytest.mark.parametrize(
    ("pending", "configured", "expected"),
    [
        ([DAY_1], ["WA", "OH", "WA"], [("OH", "configured"), ("WA", "configured")]),
        ([DAY_1, DAY_2], [], [("TX", "customers")]),
        ([DAY_2], [], [("Unknown", "fallback")]),
        ([], [], [("CA", "default"), ("FL", "default"), ("GA", "default")]),
    ],
)
def test_resolve_states_follows_fallback_order(spark, pending, configured, expected):
    customers_df = create_bronze_df(
        spark,
        CUSTOMERS,
        [
            customer_row(1, "TX"),
            customer_row(2, "", DAY_2),
            customer_row(3, None, DAY_2),
        ],
    )
    assert values(resolve_states(customers_df, pending, configured)) == expected

"""Edge-case tests for column expressions."""

import csv
import io
from datetime import date
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smeltery.functions.casts import compatible_type_mask, narrowest_type, parse_as
from smeltery.functions.csv_text import BYTE_ORDER_MARK, parse_header, split_file
from smeltery.functions.dates import date_key, key_date, leading_date, week_start
from smeltery.functions.stamps import (
    file_stamp,
    is_late,
    format_epoch_hour,
    stamp_seconds,
)
from smeltery.functions.text import ascii_upper, match_form, or_default
from smeltery.runtime import create_small_df


def evaluate_expression(spark, expression, inputs):
    df = create_small_df(spark, {"text": "string"}, [(text,) for text in inputs])
    return dict(df.select("text", expression(F.col("text"))).collect())


def assert_expression_results(spark, expression, expected):
    assert evaluate_expression(spark, expression, expected) == expected


def test_file_stamp_extracts_first_timestamp_before_csv_extension(spark):
    expected = {
        "orders_20240210_230327.csv": "20240210_230327",
        "a_00000000_999999.csv_20240210_230327.csv": "00000000_999999",
        "orders_20240210_230327.csv.tmp": "20240210_230327",
        "old.csv_20240210_230327.csv": "20240210_230327",
        "orders_20240210_230327 (1).csv": "",
        "orders_20240210_230327.CSV": "",
        "orders_٢٠٢٤٠٢١٠_230327.csv": "",
    }
    assert_expression_results(spark, file_stamp, expected)


def test_stamp_seconds_uses_utc_and_returns_null_for_invalid_timestamps(spark):
    expected = {
        "19700101_000001": 1,
        "19691231_235959": -1,
        "20240310_023000": 1710037800,
        **dict.fromkeys(
            [
                "20240230_000000",
                "20240301_240000",
                "20240301_235960",
                "00000000_000000",
                "",
            ]
        ),
    }
    assert_expression_results(spark, stamp_seconds, expected)


def test_hourly_timestamps_round_trip_through_epoch_hours(spark):
    expected = {
        "19691231_180000": "19691231_180000",
        "20240310_020000": "20240310_020000",
        "": None,
    }
    assert_expression_results(
        spark,
        lambda timestamp: format_epoch_hour(F.floor(stamp_seconds(timestamp) / 3600)),
        expected,
    )


def test_file_is_late_when_dated_after_batch_date(spark):
    expected = {"20240301_235959": False, "20240302_000000": True, "": False}
    assert_expression_results(
        spark, lambda timestamp: is_late(timestamp, F.lit("2024-03-01")), expected
    )


def test_leading_date_requires_valid_iso_date(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "2024-02-29T10:00 or so": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023-02-29",
                "20240229",
                "2024-2-9",
                " 2024-02-29",
                "2024",
                "0000-00-00",
                "",
                None,
            ]
        ),
    }
    assert_expression_results(spark, leading_date, expected)


def test_date_keys_convert_to_and_from_dates(spark):
    assert_expression_results(
        spark,
        lambda text: date_key(leading_date(text)),
        {"0999-01-02": "09990102", "n/a": None},
    )
    assert_expression_results(
        spark, key_date, {"20240229": date(2024, 2, 29), None: None}
    )


def test_weeks_start_on_monday(spark):
    expected = {"2024-03-03": date(2024, 2, 26), "2024-03-04": date(2024, 3, 4)}
    assert_expression_results(
        spark, lambda text: week_start(leading_date(text)), expected
    )


def test_text_normalization_affects_only_ascii_letters_and_spaces(spark):
    assert_expression_results(spark, ascii_upper, {"ca ßé": "CA ßé"})
    assert_expression_results(
        spark, match_form, {"  ÉVA   Lee\t ": "Éva lee\t", "  ": None}
    )
    assert_expression_results(
        spark, lambda text: or_default(text, "?"), {"": "?", None: "?", " ": " "}
    )


def test_numeric_parsing_is_strict(spark):
    invalid_cases = dict.fromkeys([" 1", "1\n", "+1", "1e3", "1.", "٣", "-"])
    assert_expression_results(
        spark,
        lambda text: parse_as(text, "int"),
        {"-2147483648": -(2**31), "2147483648": None, "007": 7, **invalid_cases},
    )
    decimal_cases = {
        "1.5": Decimal("1.50"),
        "1.505": None,
        "9" * 17: None,
        "0" * 50 + "1": Decimal(1),
        **invalid_cases,
    }
    assert_expression_results(
        spark, lambda text: parse_as(text, "decimal(18,2)"), decimal_cases
    )


def test_type_inference_selects_narrowest_compatible_type(spark):
    expected = {
        "-7": "int",
        "2147483648": "bigint",
        "9" * 38: "decimal",
        "9" * 39: "double",
        "0.5": "double",
        "tRUE": "boolean",
        "2024-02-29": "date",
        "2024-03-10T02:30:00": "timestamp",
        **dict.fromkeys(
            ["2024-02-30", "2024-02-29 24:00:00", ".5", "falſe", None], "string"
        ),
    }
    assert_expression_results(
        spark, lambda text: narrowest_type(compatible_type_mask(text)), expected
    )


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    lines=st.lists(
        st.lists(st.text(',"\r\n\\ aé🎁', max_size=6), min_size=1, max_size=4),
        max_size=6,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    start=st.sampled_from(["", BYTE_ORDER_MARK, f"{BYTE_ORDER_MARK}\n\r\n"]),
)
def test_csv_parser_round_trips_csv_writer_output(spark, lines, quoting, start):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, quoting=quoting).writerows(lines)
    content = start + buffer.getvalue()
    parsed = evaluate_expression(
        spark, lambda text: F.struct(split_file(text), parse_header(text)), [content]
    )[content]
    assert tuple(parsed) == (lines, lines[0] if lines else [])


def test_csv_parser_handles_large_cell_and_wide_record(spark):
    content = '"' + 'a""\n' * 300_000 + '"' + ",b" * 100_000
    assert evaluate_expression(spark, split_file, [content])[content] == [
        ['a"\n' * 300_000, *["b"] * 100_000]
    ]

"""Tests for column functions on edge cases that lenient parsers mishandle."""

import math
from datetime import date, datetime
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import lit

from lotloom.functions import markup, numbers, quoted_csv, text, times
from lotloom.operators.cleaning import (
    names_a_date,
    normalize_nulls,
    parse_timestamp_columns,
)
from tests.building import table
from tests.rough_tables import EDGE_CASE_TEXTS


def apply(spark, column_fn, dtype, values):
    df = table(spark, f"position int, value {dtype}", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("position", column_fn("value")).collect())
    ]


def assert_maps(spark, column_fn, dtype, expected):
    assert dict(zip(expected, apply(spark, column_fn, dtype, expected))) == expected


def test_parse_timestamp_requires_valid_time_in_exact_format(strained_spark):
    valid = [
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00",
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
    ]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-02-01T00:00:00",
        "2024-02-01 24:00:00",
        "2024-02-01 00:00:00\n",
        "",
        None,
    ]
    invalid += [
        "2024-2-1 0:0:0",
        "2024-02-01",
        "2024-02-01 00:00:00.5",
        "0000-01-01 00:00:00",
        "2024-02-01 00:00:60",
    ]
    expected = {
        value: datetime.fromisoformat(value) for value in valid
    } | dict.fromkeys(invalid)
    assert_maps(strained_spark, times.parse_timestamp, "string", expected)


def test_parse_day_requires_valid_date_in_exact_format(spark):
    invalid = dict.fromkeys(
        [
            "20240230",
            "00000101",
            "2024-02-12",
            "2024021",
            "202402011",
            " 20240201",
            None,
        ]
    )
    assert_maps(
        spark, times.parse_day, "string", {"20240229": date(2024, 2, 29)} | invalid
    )


def test_floor_timestamp_rounds_down_not_towards_epoch(strained_spark):
    expected = {
        datetime(1969, 12, 31, 23, 59, 59, 900000): datetime(1969, 12, 31, 23),
        datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2),
        None: None,
    }
    assert_maps(
        strained_spark,
        lambda value: times.floor_timestamp(value, times.HOUR),
        "timestamp_ntz",
        expected,
    )


def test_compact_timestamp_keeps_trailing_zeros(strained_spark):
    expected = {
        datetime(2024, 3, 10, 2, 30): "20240310023000000",
        datetime(2024, 1, 2, 3, 4, 5, 60000): "20240102030405060",
    }
    assert_maps(
        strained_spark,
        lambda value: times.format_compact_timestamp(value, 17),
        "timestamp_ntz",
        expected,
    )


@pytest.mark.parametrize(
    ("run_date", "previous_day", "closing", "month_to_date"),
    [
        ("02-28", "02-27 02-28", "02-27 02-28", "02-01 02-29"),
        ("02-29", "02-28 02-29", "02-28 03-01", "02-01 03-01"),
        ("03-01", "02-29 03-01", "02-29 03-01", "02-01 03-02"),
    ],
)
def test_reporting_windows_around_month_end(
    spark, run_date, previous_day, closing, month_to_date
):
    (windows,) = (
        spark.range(1)
        .select(times.reporting_windows(lit(date.fromisoformat(f"2024-{run_date}"))))
        .first()
    )
    assert [f"{w.begin_day:%m-%d} {w.end_day:%m-%d}" for w in windows] == [
        previous_day,
        closing,
        month_to_date,
    ]


def test_reporting_window_rejects_unknown_kind(spark):
    with pytest.raises(ValueError, match="weekly"):
        times.reporting_window(date(2024, 1, 1), "weekly")


def test_parse_unsigned_int_accepts_only_ascii_digits(spark):
    invalid = dict.fromkeys(["1000", "", "+1", "-1", " 1", "1\n", "2.0", "１", None])
    assert_maps(
        spark,
        lambda value: text.parse_unsigned_int(value, 3),
        "string",
        {"007": 7, "0": 0} | invalid,
    )


def test_map_codes_uses_default_for_null_or_unmapped_code(spark):
    expected = {"F": "003", "f": "001", None: "001"}
    assert_maps(
        spark,
        lambda value: text.map_codes(value, {"F": "003"}, "001"),
        "string",
        expected,
    )


def test_folder_names_are_path_safe_and_round_trip(spark):
    names = apply(spark, text.to_folder_name, "string", EDGE_CASE_TEXTS)
    assert all(name.isascii() and not set(name) & set("/%*= ") for name in names)
    assert apply(spark, text.from_folder_name, "string", names) == EDGE_CASE_TEXTS


def test_safe_ratio_returns_zero_for_invalid_divisor_or_overflow(spark):
    divisors = [4.0, 0.0, None, math.nan, math.inf, 5e-324]
    assert apply(
        spark, lambda value: numbers.safe_ratio(lit(60.0), value), "double", divisors
    ) == [15, 0, 0, 0, 0, 0]


def test_xml_escaping_round_trips(spark):
    documents = apply(
        spark,
        lambda value: markup.xml_element("box", markup.escape(value)),
        "string",
        EDGE_CASE_TEXTS,
    )
    assert [
        ElementTree.fromstring(document).text or "" for document in documents
    ] == EDGE_CASE_TEXTS


def test_extract_element_text_requires_both_tags_in_order(spark):
    expected = {
        "<a>1</a><a>2</a>": "1",
        "<a></a>": "",
        "</a><a>": None,
        "<a>x\n<a>y</a>": "x\n<a>y",
        None: None,
    }
    expected |= {
        "a>0<ba>1&lt;a>&lt;&amp;gt;</a&gt;": "<&amp;gt;",
        "&lt;/a&gt;2&lt;/a&gt;": None,
    }
    assert_maps(
        spark, lambda value: markup.extract_element_text(value, "a"), "string", expected
    )


def test_quoted_csv_leaves_only_selected_numbers_unquoted(spark):
    df = table(
        spark,
        "lot string, n decimal(18,3), pieces bigint",
        [('a"b', Decimal(3), 100), (None, None, None)],
    )
    records = {
        record
        for (record,) in df.select(
            quoted_csv.format_record(df.columns, unquoted={"n"})
        ).collect()
    }
    assert quoted_csv.format_header(df.columns) == '"lot","n","pieces",""'
    assert records == {'"a""b",3.000,"100",""', '"","","",""'}


def test_timestamp_parsing_and_null_normalization_select_columns_by_name(spark):
    timestamp = "2024-01-02 03:04:05"
    df = table(
        spark,
        "mfg_date string, datecode string, note string, size double",
        [(timestamp, timestamp, "NaT", math.nan)],
    )
    cleaned_df = parse_timestamp_columns(
        normalize_nulls(df, ["note", "size"]), names_a_date
    )
    assert tuple(cleaned_df.first()) == (
        datetime.fromisoformat(timestamp),
        timestamp,
        None,
        None,
    )

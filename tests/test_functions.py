"""Tests that compare column functions with Python's datetime, number and CSV handling."""

import csv
import io
import math
from datetime import UTC, datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from quarterwatt.functions.clock import calendar_columns, next_quarter_hour
from quarterwatt.functions.numbers import price_change_columns, finite_or_null
from quarterwatt.functions.parsing import (
    split_csv_fields,
    split_csv_lines,
    unquote_csv_field,
    parse_number,
    parse_timestamp,
)
from quarterwatt.functions.text import (
    format_fixed_point,
    format_period,
    format_run_timestamp,
)
from tests.market import timestamp_at
from tests.outputs import collect_tuples

TIMESTAMP_STRATEGY = st.datetimes(
    datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
)


def evaluate_columns(spark, inputs, data_type, *columns):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    results = collect_tuples(
        df.select(*(column.alias(f"c{index}") for index, column in enumerate(columns)))
    )
    return [result if len(columns) > 1 else result[0] for result in results]


@given(st.lists(TIMESTAMP_STRATEGY, min_size=40, max_size=60))
def test_calendar_columns_use_utc_regardless_of_session_time_zone(spark, timestamps):
    fields = calendar_columns(
        "x",
        "date_utc",
        "hour",
        "minute",
        "second_utc",
        "weekday",
        "month",
        "quarter",
        "is_weekend",
    )
    assert evaluate_columns(
        spark, timestamps, "timestamp", *fields.values(), format_run_timestamp("x")
    ) == [
        (
            t.date(),
            t.hour,
            t.minute,
            t.second,
            t.weekday(),
            t.month,
            (t.month + 2) // 3,
            t.weekday() > 4,
            f"{t:%Y%m%d_%H%M%S}",
        )
        for t in timestamps
    ]


def test_next_quarter_hour_is_strictly_later(spark):
    timestamps = [
        timestamp_at("14:01"),
        timestamp_at("14:14:59.999999"),
        timestamp_at("14:15"),
        timestamp_at("23:31"),
    ]
    assert evaluate_columns(
        spark,
        timestamps,
        "timestamp",
        next_quarter_hour("x"),
        format_period(next_quarter_hour("x")),
    ) == [
        (timestamp_at("14:15"), "14:15 - 14:30"),
        (timestamp_at("14:15"), "14:15 - 14:30"),
        (timestamp_at("14:30"), "14:30 - 14:45"),
        (timestamp_at("23:45"), "23:45 - 00:00"),
    ]


def test_timestamps_are_parsed_strictly(spark):
    valid = [
        "2025-11-01 14:01:00",
        "2025-11-01T14:01:00Z",
        "2025-11-01T15:01:00+01:00",
        "2025-11-01 10:31:00-03:30",
    ]
    invalid_suffixes = [
        "ZZ",
        "+01:00Z",
        "+0100",
        "+01:60",
        ".5",
        " ",
        "\n",
        "z",
        " UTC",
    ]
    other_invalid = [
        None,
        "",
        "now",
        "2025-02-29 00:00:00",
        "2025-11-01 14:01:60",
        "0000-01-01 00:00:00",
        "2025-11-01 14:01",
    ]
    invalid = [valid[0] + suffix for suffix in invalid_suffixes] + other_invalid
    assert evaluate_columns(spark, valid + invalid, "string", parse_timestamp("x")) == [
        timestamp_at("14:01")
    ] * 4 + [None] * len(invalid)


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "12.5": 12.5,
        "-3": -3.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1.25e+01": 12.5,
        "1E-2": 0.01,
    }
    invalid = [
        None,
        "",
        "-",
        ".",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "12,5",
        "12.5 EUR",
        "−3",
        "٣",
        "0x10",
        "1f",
        "1\n",
    ]
    assert evaluate_columns(spark, [*valid, *invalid], "string", parse_number("x")) == [
        *valid.values()
    ] + [None] * len(invalid)


@given(
    st.lists(
        st.lists(st.text('ab ,"é', max_size=6), min_size=2, max_size=5),
        min_size=40,
        max_size=60,
    )
)
@example([["note, " + '"' * 200_000, "1"]])
def test_csv_field_parsing_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    parsed = evaluate_columns(
        spark,
        buffer.getvalue().splitlines(),
        "string",
        transform(split_csv_fields(col("x")), unquote_csv_field),
    )
    assert parsed == [[value.strip(" ") for value in record] for record in records]


def test_split_csv_lines_drops_bom_and_empty_lines(spark):
    assert evaluate_columns(
        spark, ["\ufeffa\r\n\r\n \nb\n", ""], "string", split_csv_lines("x")
    ) == [["a", " ", "b"], []]


@given(
    st.lists(
        st.integers(-(10**9), 10**9).map(lambda n: n / 200) | st.floats(-1e12, 1e12),
        min_size=60,
        max_size=80,
    )
)
@example([0.125, 0.375, 2.675, 1.005, 0.005, -0.005, -0.004, -0.0, 0.05, 0.25, -1234.5])
def test_format_fixed_point_rounds_exact_binary_value(spark, numbers):
    formatted = evaluate_columns(
        spark, numbers, "double", format_fixed_point("x", 2), format_fixed_point("x", 1)
    )
    assert formatted == [(f"{number:z.2f}", f"{number:z.1f}") for number in numbers]


def test_non_finite_values_become_null(spark):
    assert (
        evaluate_columns(
            spark,
            [1.0, math.nan, math.inf, -math.inf, None],
            "double",
            finite_or_null("x"),
        )
        == [1.0] + [None] * 4
    )


def test_price_change_pct_is_relative_to_signed_current_price(spark):
    prices_df = spark.createDataFrame(
        [(50.0, 60.0), (-50.0, -40.0), (0.0, 10.0), (0.0, None)],
        "now double, then double",
    )
    changes = collect_tuples(
        prices_df.withColumns(price_change_columns("now", "then")),
        "price_change",
        "price_change_pct",
    )
    assert changes == [
        pytest.approx((10, 20)),
        pytest.approx((10, -20)),
        (10, 0),
        (None, None),
    ]

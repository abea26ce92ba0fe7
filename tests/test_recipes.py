"""Tests with small inputs and hand-computed expected results."""

import pytest
from pyspark.sql.functions import col, lit

from quarterwatt import jobs
from quarterwatt.functions.clock import MINUTE, QUARTER_HOUR
from quarterwatt.operators.splits import (
    SPLIT,
    TRAIN_VALIDATION_TEST_SPLIT,
    count_rows_by_split,
)
from quarterwatt.operators.timeline import POSITION, SERIES_ROW_COUNT
from tests.market import timestamp_at, make_price_rows, write_tables
from tests.outputs import collect_tuples, values

RAMP_STDDEV = pytest.approx(44.721360)


@pytest.fixture
def ramp_dir(tmp_path) -> str:
    return write_tables(
        tmp_path,
        imbalance_forecast=make_price_rows(
            timestamp_at("14:00"), MINUTE, [10.0 * step for step in range(20)]
        ),
        imbalance_actual=make_price_rows(
            timestamp_at("14:00"), QUARTER_HOUR, [50.0, -20.0, 80.0]
        ),
        dam_prices=make_price_rows(timestamp_at("14:00"), QUARTER_HOUR, [60.0, 70.0]),
        prediction_requests=[
            {"request_id": 1, "zone_id": 1, "requested_at": timestamp_at("14:17:40")}
        ],
    )


def test_minute_feature_table_on_linear_ramp(spark, ramp_dir):
    rows = collect_tuples(
        jobs.minute_feature_table(spark, ramp_dir).orderBy("datetime_utc")
    )
    assert len(rows) == 5
    assert rows[0] == (
        1,
        timestamp_at("14:15"),
        150,
        timestamp_at("14:30"),
        80,
        70,
        14,
        15,
        5,
        11,
        4,
        1,
        140,
        0,
        120,
        RAMP_STDDEV,
        80,
    )


def test_outer_align_on_linear_ramp(spark, ramp_dir):
    aligned_df = jobs.outer_align(spark, ramp_dir).orderBy("datetime_utc")
    assert collect_tuples(aligned_df.drop("zone_id", "datetime_utc")) == [
        (50, 60, 70),
        (-20, 70, 170),
        (80, None, None),
    ]


def test_cutoff_serving_row_and_report_on_linear_ramp(spark, ramp_dir):
    assert collect_tuples(jobs.cutoff_serving_row(spark, ramp_dir)) == [
        (
            1,
            1,
            timestamp_at("14:17"),
            timestamp_at("14:30"),
            170,
            100,
            14,
            30,
            5,
            11,
            100,
            RAMP_STDDEV,
            160,
            150,
            140,
        )
    ]
    report_rows = collect_tuples(
        jobs.format_report(spark, ramp_dir), "run_stamp", "period", "change_text"
    )
    assert report_rows == [
        ("20251101_141740", "14:30 - 14:45", "-100.00 EUR/MWh (-58.8%)")
    ]


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [(1, (0, 0, 1)), (90, (62, 14, 14)), (105_422, (73_795, 15_813, 15_814))],
)
def test_split_sizes_use_double_precision(spark, rows, sizes):
    numbered_df = spark.range(rows).select(
        col("id").alias(POSITION), lit(rows).alias(SERIES_ROW_COUNT)
    )
    split_counts = count_rows_by_split(
        numbered_df.withColumn(SPLIT, TRAIN_VALIDATION_TEST_SPLIT.label())
    )
    assert (
        split_counts["train"],
        split_counts["validation"],
        split_counts["test"],
    ) == sizes

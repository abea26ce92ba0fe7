"""Tests for feature drift and prediction intervals."""

import json
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from quarterwatt import jobs
from quarterwatt.operators.timeline import MAX_SERIES_ROWS_KEY
from quarterwatt.plans.evaluation.intervals import with_prediction_intervals
from quarterwatt.plans.quality.drift import compute_feature_drift
from quarterwatt.plans.quality.serving_skew import COMPARED_FEATURES

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


@pytest.mark.parametrize("series_limit", [64, 100_000])
def test_drift_matches_kolmogorov_smirnov_distance(spark, configure, series_limit):
    configure(MAX_SERIES_ROWS_KEY, series_limit)
    rng = np.random.default_rng(0)
    baseline = rng.normal(0, 5, 700).round(1)
    recent = rng.normal(1, 8, 200).round(1)
    samples_by_zone = {
        1: (baseline.tolist(), recent.tolist()),
        2: ([3.0, 4.0, None], [3.0, 3.0, 4.0, 4.0, float("nan")]),
        3: ([1.0, 2.0], [5.0]),
        4: ([1.0], []),
    }
    rows = [
        (zone, bool(period), price)
        for zone, samples in samples_by_zone.items()
        for period in (0, 1)
        for price in samples[period]
    ]
    df = spark.createDataFrame(rows, "zone_id long, new boolean, price double")
    actual = {
        row.zone_id: row[2:]
        for row in compute_feature_drift(df, col("new"), ["price"]).collect()
    }
    ks_distance = max(
        abs((baseline <= price).mean() - (recent <= price).mean())
        for price in [*baseline, *recent]
    )
    assert actual.pop(1) == pytest.approx(
        (700, 200, recent.mean() - baseline.mean(), ks_distance)
    )
    assert actual == {2: (2, 4, 0, 0), 3: (2, 1, 3.5, 1), 4: (1, 0, None, None)}


def test_drift_report_covers_every_zone_and_feature(spark, small_dir):
    report = jobs.feature_drift_report(spark, small_dir).toPandas()
    assert len(report) == report.zone_id.nunique() * len(COMPARED_FEATURES) > 0
    assert (
        report.ks_distance.dropna().between(0, 1).all() and report.ks_distance.max() > 0
    )


def test_prediction_intervals_use_residuals_from_same_lead_time(spark):
    schema = "datetime_utc timestamp, actual double, predicted double"
    near_period_end = NOON + timedelta(seconds=870)
    mid_period = NOON + timedelta(minutes=7)
    calibration_rows = [(NOON, 10.0 * step, 50.0) for step in range(11)] + [
        (near_period_end, 52.0, 50.0)
    ]
    predictions_df = spark.createDataFrame(
        [(timestamp, None, 100.0) for timestamp in (NOON, near_period_end, mid_period)],
        schema,
    )
    interval_rows = with_prediction_intervals(
        predictions_df, spark.createDataFrame(calibration_rows, schema), 80
    ).collect()
    assert sorted(row[3:] for row in interval_rows) == [
        (1, 102, 102),
        (8, None, None),
        (15, 60, 140),
    ]
    with pytest.raises(ValueError):
        with_prediction_intervals(predictions_df, predictions_df, 120)

"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import col, timestamp_seconds, when

from quarterwatt import jobs
from quarterwatt.columns import PRICE, ROW_ID, TIMESTAMP, ZONE
from quarterwatt.operators.loads import get_partitioned_prices, prepare_asof_prices
from quarterwatt.operators.timeline import Timeline


@pytest.fixture
def plan_of(spark, small_dir, configure, capsys):
    """Return a function that captures a job's physical plan, with auto-broadcast disabled to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(job) -> str:
        job(spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("calendar_features", 0),
        ("resample_mean", 1),
        ("inner_align", 2),
        ("actual_vs_predicted", 1),
        ("sequence_windows", 1),
        ("minute_feature_table", 1),
        ("incomplete_row_report", 1),
    ],
)
def test_rows_are_shuffled_at_most_once(plan_of, name, shuffles):
    assert plan_of(getattr(jobs, name)).count("Exchange ") == shuffles


def test_minute_table_joins_and_windows_share_one_sort(plan_of):
    assert plan_of(jobs.minute_feature_table).count("- Sort ") == 1


def test_hot_timestamp_duplicates_are_partially_aggregated_before_shuffle(
    spark, capsys
):
    row_id = col("id")
    timestamp = timestamp_seconds(when(row_id % 3 == 0, 0).otherwise(row_id))
    prices_df = spark.range(150_000).withColumns(
        {ROW_ID: row_id, ZONE: row_id * 0, TIMESTAMP: timestamp, PRICE: row_id / 2}
    )
    timeline = Timeline.measure(prices_df)
    assert timeline.has_hot_value
    for series_df in (
        get_partitioned_prices(prices_df, timeline),
        prepare_asof_prices(prices_df, timeline),
    ):
        series_df.explain()
        assert "partial_max_by" in capsys.readouterr().out


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    scans = re.findall(r"FileScan .*", plan_of(jobs.minute_feature_table))
    assert len(scans) == 3
    assert all(
        "IsNotNull(datetime_utc)" in scan and "hour_utc" not in scan for scan in scans
    )


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("minute_feature_table", 6, 7),
        ("cutoff_serving_row", 4, 6),
        ("unkeyed_series_features", 3, 5),
        ("sort_by_time", 2, 3),
        ("describe_numeric", 3, 7),
    ],
)
def test_sliced_series_plans_limit_scans_and_shuffles_and_avoid_slow_operators(
    plan_of, short_slices, name, scans, shuffles
):
    plan = plan_of(getattr(jobs, name))
    assert "_slice" in plan
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python", plan)
    assert plan.count("FileScan ") <= scans and plan.count("- Exchange ") <= shuffles

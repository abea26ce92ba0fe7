"""Tests that validate approximate and randomized jobs against exact reference results."""

import math

import numpy as np
import pandas as pd
import pytest

from quarterwatt import jobs
from quarterwatt.operators.splits import split_randomly
from quarterwatt.operators.timeline import MAX_SERIES_ROWS_KEY
from tests.comparison import assert_same_rows, run_reference_query

RANK_ERROR = 0.001


def assert_near_quantile(estimate, sample, probability):
    assert (sample < estimate).mean() <= probability + RANK_ERROR
    assert (sample <= estimate).mean() >= probability - RANK_ERROR


def test_approx_describe(spark, medium_dir):
    rows = jobs.approx_describe(spark, medium_dir).collect()
    assert len(rows) == 10
    for row in rows:
        column = pd.read_parquet(f"{medium_dir}/{row.table_name}.parquet")[
            row.column_name
        ]
        sample = column[np.isfinite(column)]
        expected = (
            len(sample),
            sample.mean(),
            sample.std(),
            sample.min(),
            sample.max(),
        )
        assert (
            row.value_count,
            row.mean_value,
            row.std_value,
            row.min_value,
            row.max_value,
        ) == pytest.approx(expected)
        for probability, estimate in {
            0.25: row.p25,
            0.5: row.p50,
            0.75: row.p75,
        }.items():
            assert_near_quantile(estimate, sample, probability)


def test_shuffled_split_has_exact_sizes_and_is_independent_of_partitioning_and_other_zones(
    spark, medium_dir, configure
):
    split_df = jobs.shuffled_split(spark, medium_dir)
    assert_same_rows(
        split_df.selectExpr("zone_id", "datetime_utc", "price_eur_mwh AS price"),
        run_reference_query("current_actuals", medium_dir),
    )
    for _, zone_pdf in split_df.toArrow().to_pandas().groupby("zone_id"):
        assert set(zone_pdf.zone_rows) == {len(zone_pdf)}
        assert (
            set(zone_pdf.test_rows)
            == {math.ceil(len(zone_pdf) / 5)}
            == {(zone_pdf.split == "test").sum()}
        )

    large_zones_df = split_df.where("zone_rows > 100").select(
        "zone_id", "datetime_utc", "split"
    )
    configure(MAX_SERIES_ROWS_KEY, 50)
    resplit_df = split_randomly(large_zones_df.drop("split").repartition(3), seed=42)
    assert_same_rows(resplit_df.select(large_zones_df.columns), large_zones_df)


def test_shuffled_split_has_no_temporal_bias(spark):
    series_df = spark.range(2_000).selectExpr(
        "1L AS zone_id", "timestamp_seconds(id * 900) AS datetime_utc", "id"
    )
    first_half_fraction = (
        split_randomly(series_df, seed=42).where("split = 'test' AND id < 1000").count()
        / 400
    )
    assert 0.4 < first_half_fraction < 0.6

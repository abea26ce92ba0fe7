"""Tests for the side outputs and idempotency of batch jobs."""

import json
from datetime import datetime

import pandas as pd
import pytest

from quarterwatt import jobs
from quarterwatt.functions.clock import QUARTER_HOUR
from quarterwatt.storage.histories import open_delivery_quarantine
from quarterwatt.storage.keyed_table import KeyedTable
from quarterwatt.storage.workspace import JobFolder
from tests.comparison import assert_same_rows, run_reference_query
from tests.market import timestamp_at, make_price_rows, write_tables
from tests.outputs import (
    read_csv_lines,
    read_latest_report,
    get_latest_run_dir,
    collect_tuples,
    values,
)


def count_by_reason(quarantine: KeyedTable) -> dict[str, int]:
    return dict(quarantine.read().groupBy("reason").count().collect())


def test_csv_load_is_idempotent_for_history_and_quarantine(
    spark, awkward_dir, tmp_path
):
    quarantine = open_delivery_quarantine(
        JobFolder.open(spark, "csv_history_load", str(tmp_path))
    )
    first_run_df = jobs.csv_history_load(spark, awkward_dir, str(tmp_path))
    quarantine_counts = count_by_reason(quarantine)
    invalid_timestamp_count = sum(
        run_reference_query("csv_parse_audit", awkward_dir)["bad_stamps"].to_pylist()
    )
    assert quarantine_counts == {
        "empty file": 3,
        "missing column": 2,
        "no data lines": 1,
        "invalid stamp": invalid_timestamp_count,
    }
    assert_same_rows(
        jobs.csv_history_load(spark, awkward_dir, str(tmp_path)), first_run_df
    )
    assert count_by_reason(quarantine) == quarantine_counts


@pytest.mark.parametrize("name", ["dam_latest_merge", "feed_history_upsert"])
def test_upsert_is_idempotent(spark, awkward_dir, tmp_path, name):
    first_run_df, second_run_df = (
        getattr(jobs, name)(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert set(values(first_run_df, "change")) == {"inserted", "updated", "kept"}
    assert set(values(second_run_df, "change")) == {"kept"}
    assert_same_rows(second_run_df.drop("change"), first_run_df.drop("change"))
    assert len(pd.read_parquet(max((tmp_path / name / "quarantine").iterdir())))


def test_weather_measure_is_duplicate_only_if_non_constant_and_non_null_values_match(
    spark, tmp_path
):
    rows = make_price_rows(timestamp_at("00:00"), QUARTER_HOUR, [None] * 6)
    for step, row in enumerate(rows):
        row |= {
            "temperature_2m": 5.0,
            "wind_speed_10m": 5.0,
            "shortwave_radiation": None if step else 0.0,
        }
        row |= {
            "precipitation": float(step),
            "surface_pressure": float(step) if step % 2 else None,
        }
    result_df = jobs.weather_measure_check(
        spark, write_tables(tmp_path, weather_forecast=rows)
    )
    assert collect_tuples(
        result_df.dropna(subset=["copy_of"]), "measure", "copy_of"
    ) == [("surface_pressure", "precipitation")]


def test_predictions_are_published_in_three_layouts_per_run(spark, small_dir, tmp_path):
    for hour in (9, 10, 10):
        row_count = jobs.prediction_csv_sink(
            spark, small_dir, str(tmp_path), datetime(2024, 4, 1, hour)
        ).count()
    run_dirs = sorted((tmp_path / "prediction_csv_sink").iterdir())
    assert [run_dir.name for run_dir in run_dirs] == [
        "20240401_090000",
        "20240401_100000",
    ]
    layouts = {
        "tagged": ("datetime_utc,price_eur_mwh,type", row_count),
        "submission": ("datetime_utc,price_eur_mwh", row_count // 2),
        "attachment": ("timestamp,price_type,price_eur_mwh", row_count),
    }
    for run_dir in run_dirs:
        for layout, (columns, count) in layouts.items():
            headers, lines = read_csv_lines(run_dir / layout)
            assert (headers, len(lines)) == ({f"request_id,zone_id,{columns}"}, count)
    assert {
        line.split(",")[3] for line in read_csv_lines(run_dirs[0] / "attachment")[1]
    } == {"当前价格", "预测价格"}


def test_exported_splits_can_be_read_independently(spark, small_dir, tmp_path):
    examples_df = jobs.assemble_features(spark, small_dir, str(tmp_path))
    run_dir = get_latest_run_dir(tmp_path, "assemble_features")
    for split, count in examples_df.groupBy("split").count().collect():
        assert len(pd.read_parquet(run_dir / "examples" / f"split={split}")) == count
    feature_metadata = json.loads((run_dir / "features.json").read_text())
    assert feature_metadata["names"][:3] == ["forecast_price", "dam_price", "dayofweek"]
    assert feature_metadata["categories"] == {
        "dayofweek": 7,
        "month": 13,
        "quarter": 5,
        "is_weekend": 2,
    }
    assert (
        len(examples_df.schema["features"].metadata["ml_attr"]["attrs"]["nominal"]) == 4
    )


def test_csv_to_minute_features_reports_counts(spark, awkward_dir, tmp_path):
    features_df = jobs.csv_to_minute_features(spark, awkward_dir, str(tmp_path))
    assert read_latest_report(tmp_path, "csv_to_minute_features") == {
        "input_rows": run_reference_query("csv_history_load", awkward_dir)
        .to_pandas()
        .dataset.value_counts()
        .to_dict(),
        "feature_rows": features_df.count(),
        "files_lacking_a_column": 2,
    }


def test_zones_with_incomplete_latest_row_are_reported(spark, awkward_dir, tmp_path):
    served_count = jobs.minute_serving_row(spark, awkward_dir, str(tmp_path)).count()
    latest_pdf = pd.read_parquet(
        get_latest_run_dir(tmp_path, "minute_serving_row") / "newest_rows"
    )
    incomplete_count = (latest_pdf.missing.map(len) > 0).sum()
    assert (
        0
        < incomplete_count
        == len(latest_pdf) - served_count
        == read_latest_report(tmp_path, "minute_serving_row")["incomplete_zones"]
    )


def test_stored_ranges_invert_minmax_scaling(spark, small_dir, tmp_path):
    sort_keys = ["zone_id", "datetime_utc"]
    scaled_pdf = (
        jobs.minmax_scale(spark, small_dir, str(tmp_path)).toArrow().to_pandas()
    )
    joined_pdf = scaled_pdf.merge(
        pd.read_parquet(get_latest_run_dir(tmp_path, "minmax_scale") / "ranges")
    ).sort_values(sort_keys)
    restored = joined_pdf.eval(
        "cloud_cover * (cloud_cover_max - cloud_cover_min) + cloud_cover_min"
    )
    original = (
        run_reference_query("current_weather", small_dir)
        .to_pandas()
        .sort_values(sort_keys)
        .cloud_cover
    )
    assert restored.tolist() == pytest.approx(original.tolist(), nan_ok=True)

"""Tests for CSV directory input, strict mode and feed payload parsing."""

import io
import json
import os

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from quarterwatt import jobs
from quarterwatt.sources.polls import parse_polls
from quarterwatt.validation import InputError
from tests.comparison import assert_same_rows, run_reference_query
from tests.market import timestamp_at, write_delivery_folder
from tests.outputs import get_latest_run_dir, collect_tuples


@pytest.fixture(scope="module")
def csv_dir(awkward_dir, tmp_path_factory) -> str:
    return write_delivery_folder(awkward_dir, tmp_path_factory.mktemp("deliveries"))


@pytest.mark.parametrize(
    "name", ["csv_history_load", "csv_to_minute_features", "weather_csv_scan"]
)
def test_csv_directory_input_matches_table_input(spark, awkward_dir, csv_dir, name):
    assert_same_rows(
        getattr(jobs, name)(spark, "unused", csv_dir=csv_dir),
        run_reference_query(name, awkward_dir),
    )


def test_unpartitioned_files_load_as_one_zone_and_newer_file_takes_precedence(
    spark, tmp_path
):
    for name, price, mtime in [
        ("dam_latest.csv", 2, 2_000),
        ("dam_prices.csv", 1, 1_000),
    ]:
        (tmp_path / name).write_text(
            f"datetime_utc,price_eur_mwh\n2025-11-01 10:00:00,{price}\n"
        )
        os.utime(tmp_path / name, (mtime, mtime))
    (tmp_path / "Weather_forecast.csv").write_text(
        "valid_at,cloud_cover\n2025-11-01 10:00:00,80\n"
    )

    history_df = jobs.csv_history_load(spark, "unused", csv_dir=str(tmp_path))
    assert collect_tuples(history_df.drop("file_id")) == [
        (0, "dam", timestamp_at("10:00"), 2.0)
    ]
    weather_df = jobs.weather_csv_scan(
        spark, "unused", csv_dir=str(tmp_path), time_column="valid_at"
    )
    assert collect_tuples(
        weather_df, "datetime_utc", "cloud_cover", "precipitation"
    ) == [(timestamp_at("10:00"), 80.0, None)]


def test_strict_scan_fails_on_invalid_timestamp(spark, awkward_dir):
    with pytest.raises(PySparkException, match="Invalid stamp in line"):
        jobs.csv_series_scan(spark, awkward_dir, strict=True).collect()


def test_strict_contract_check_reports_all_violations_before_failing(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(
        InputError, match=r"(?s)3 required inputs.*'actual'.*'dam'.*'forecast'"
    ):
        jobs.input_contract_check(spark, awkward_dir, str(tmp_path), strict=True)
    assert (
        len(
            pd.read_parquet(
                get_latest_run_dir(tmp_path, "input_contract_check") / "problems"
            )
        )
        == 3
    )


def test_only_valid_json_objects_produce_records(spark):
    valid_json = '{"results": [{"imbalanceprice": 1.5}, 7, {"imbalanceprice": "2"}, {"imbalanceprice": 1e999}]}'
    # Synthetic corruptions of the payload above.
    invalid_payloads = [valid_json[:length] for length in range(len(valid_json))] + [
        valid_json + suffix for suffix in ("}", "]", ",", " x", valid_json)
    ]
    invalid_payloads += [
        valid_json.replace("1.5", "NaN"),
        valid_json.replace('"', "'"),
        valid_json.replace("results", "Results"),
        f"[{valid_json}]",
    ]
    polls_df = spark.createDataFrame(
        list(enumerate([f" {valid_json}\n", *invalid_payloads])),
        "poll_id long, payload string",
    )
    records_df = parse_polls(polls_df).where("position IS NOT NULL")
    assert collect_tuples(records_df, "poll_id", "price_eur_mwh") == [
        (0, 1.5),
        (0, None),
        (0, None),
        (0, None),
    ]


def test_surrounding_text_invalidates_payload_but_malformed_elements_are_isolated(
    spark,
):
    record = '{"datetime": "2025-11-01T10:00:00Z", "imbalanceprice": 1.5}'
    # Synthetic malformed payloads.
    payloads = [
        f'{{"results": [{record}]}},"x":1',
        f'null,"answer":{{"results": [{record}]}}',
        f'{{"results": [{record}]}},"x"]',
        json.dumps(f'{{"results": [{record}]}}'),
        f'{{"results": [7, {{"a": 1, "a": 2, "imbalanceprice": 3}}, {json.dumps(record)}, {record}]}}',
    ]
    polls_df = spark.createDataFrame(
        list(enumerate(payloads)), "poll_id long, payload string"
    )
    records_df = parse_polls(polls_df).where("position IS NOT NULL")
    assert collect_tuples(
        records_df, "poll_id", "position", "datetime_utc", "price_eur_mwh"
    ) == [
        (4, 0, None, None),
        (4, 1, None, 3.0),
        (4, 2, None, None),
        (4, 3, timestamp_at("10:00"), 1.5),
    ]

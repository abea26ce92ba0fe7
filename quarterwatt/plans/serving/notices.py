"""Jobs that publish a prediction for each request, using the day-ahead price as a model-free baseline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.cluster import run_together
from quarterwatt.columns import PRICE, TIMESTAMP, ZONE
from quarterwatt.features.requests import (
    REQUEST_KEYS,
    baseline_predictions,
    request_timeline,
    timed_requests,
)
from quarterwatt.operators.loads import prepare_asof_prices
from quarterwatt.plans.serving.layouts import (
    TYPE,
    to_attachment_format,
    to_report_format,
    to_submission_format,
    to_long_format,
)
from quarterwatt.sources.tables import DAM_HISTORY, FORECASTS, REQUESTS, read_tables
from quarterwatt.storage.exports import format_run_name, write_csv
from quarterwatt.storage.workspace import JobFolder, materialize


def prediction_csv_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write each request's current price and prediction in the long (`tagged`), submission and attachment formats.

    The three CSV directories are written under a directory named after `run_time`. A rerun overwrites
    that run's output only. Returns the long-format rows as read back from the written files.
    """
    run_dir = JobFolder.open(
        spark, "prediction_csv_sink", output_dir
    ) / format_run_name(run_time)
    long_df = to_long_format(
        materialize(_predict_baseline(spark, data_dir)), REQUEST_KEYS
    )
    written_df, _, _ = run_together(
        spark,
        lambda: write_csv(long_df, f"{run_dir}/tagged", replace=True),
        lambda: write_csv(
            to_submission_format(long_df), f"{run_dir}/submission", replace=True
        ),
        lambda: write_csv(
            to_attachment_format(long_df, REQUEST_KEYS),
            f"{run_dir}/attachment",
            replace=True,
        ),
    )
    return written_df.select("request_id", TYPE, ZONE, TIMESTAMP, PRICE)


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request's notification text: run timestamp, delivery period, both prices and the price change."""
    return to_report_format(
        _predict_baseline(spark, data_dir), REQUEST_KEYS, run_time="requested_at"
    )


def _predict_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, forecast, dam = read_tables(
        spark, data_dir, REQUESTS, FORECASTS, DAM_HISTORY
    )
    requests = timed_requests(requests)
    timeline = request_timeline(requests, forecast, dam)
    return baseline_predictions(
        requests,
        prepare_asof_prices(forecast, timeline),
        prepare_asof_prices(dam, timeline),
        timeline,
    )

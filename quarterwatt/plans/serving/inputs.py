"""Feature rows used as model input at inference time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, isnotnull

from quarterwatt.columns import TIMESTAMP
from quarterwatt.features.aligned import cutoff_rows
from quarterwatt.features.histories import Histories, select_dataset_series
from quarterwatt.features.minute import (
    MINUTE_COLUMNS,
    MINUTE_FEATURES,
    build_latest_minute_rows,
)
from quarterwatt.features.requests import request_timeline, timed_requests
from quarterwatt.functions.numbers import null_column_names
from quarterwatt.operators.loads import prepare_asof_prices
from quarterwatt.operators.timeline import Timeline
from quarterwatt.sources.polls import get_last_published_prices, parse_polls, read_polls
from quarterwatt.sources.tables import (
    DAM_LATEST,
    FORECASTS,
    REQUESTS,
    read_table,
    read_tables,
)
from quarterwatt.storage.workspace import JobFolder, materialize


def minute_serving_row(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each zone's latest feature row from the live feed and the latest day-ahead prices.

    The label may be null. A zone is dropped if its latest row is missing a feature, because an older row
    would predict a past quarter-hour. The `newest_rows` table lists each zone's missing features.
    """
    return build_live_minute_rows(
        JobFolder.open(spark, "minute_serving_row", output_dir), data_dir
    )


def build_live_minute_rows(folder: JobFolder, data_dir: str) -> DataFrame:
    """Build the `minute_serving_row` result in the given job folder, so other jobs can run it as a step."""
    dam = read_table(folder.spark, data_dir, DAM_LATEST)
    polls = read_polls(folder.spark, data_dir, "forecast", "actual")
    published_prices = materialize(
        get_last_published_prices(
            materialize(parse_polls(polls).where(isnotnull(TIMESTAMP)))
        )
    )
    timeline = Timeline.measure(published_prices, dam)
    forecast = select_dataset_series(published_prices, "forecast")
    actual = select_dataset_series(published_prices, "actual")
    latest_rows = build_latest_minute_rows(
        Histories(forecast, actual, prepare_asof_prices(dam, timeline), timeline)
    )

    latest_rows = folder.save(
        latest_rows.withColumn("missing", null_column_names(MINUTE_FEATURES.names)),
        "newest_rows",
    )
    is_complete = array_size("missing") == 0
    folder.report(
        incomplete_zones=latest_rows.where(~is_complete).count(),
        listed_in=folder.result("newest_rows"),
    )
    return latest_rows.where(is_complete).select(MINUTE_COLUMNS)


def cutoff_serving_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the aligned model's point-in-time inputs for each request, using no forecast after its cutoff minute."""
    forecast, requests = read_tables(spark, data_dir, FORECASTS, REQUESTS)
    requests = timed_requests(requests)
    timeline = request_timeline(requests, forecast)
    return cutoff_rows(requests, prepare_asof_prices(forecast, timeline), timeline)

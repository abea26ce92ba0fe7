"""Joins between series of different frequencies. Unless noted, the latest version of each timestamp is used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterwatt.columns import (
    ACTUAL_PRICE,
    DAM_PRICE,
    FORECAST_PRICE,
    PRICE,
    TIMESTAMP,
    WEATHER_MEASURES,
    ZONE,
)
from quarterwatt.features.histories import weather_lookup
from quarterwatt.features.minute import SPREAD
from quarterwatt.features.quarter_hour import quarter_hour_axis
from quarterwatt.features.requests import CURRENT_PRICE, PREDICTED_PRICE
from quarterwatt.functions.clock import QUARTER_HOUR, floor_time
from quarterwatt.functions.numbers import price_change_columns
from quarterwatt.operators.align import BUCKET, bucket_means, bucket_totals, with_label
from quarterwatt.operators.asof import Lookup, asof_join
from quarterwatt.operators.loads import prepare_asof_prices
from quarterwatt.operators.timeline import Timeline
from quarterwatt.operators.versions import get_latest_prices
from quarterwatt.sources.tables import (
    ACTUALS,
    DAM_HISTORY,
    FORECASTS,
    PRICE_HISTORIES,
    WEATHER,
    read_table,
    read_tables,
)


def next_bucket_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each forecast with the settled price of the strictly next quarter-hour, or null if there is none."""
    forecast, actual = read_tables(spark, data_dir, FORECASTS, ACTUALS)
    return with_label(
        get_latest_prices(forecast, FORECAST_PRICE), get_latest_prices(actual)
    )


def asof_join_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each forecast to the most recent day-ahead row, with no age limit, and compute the spread."""
    forecast, dam = read_tables(spark, data_dir, FORECASTS, DAM_HISTORY)
    timeline = Timeline.measure(forecast, dam)
    dam_lookup = Lookup(
        prepare_asof_prices(dam, timeline), {"dam_time": TIMESTAMP, DAM_PRICE: PRICE}
    )
    joined = asof_join(
        prepare_asof_prices(forecast, timeline, FORECAST_PRICE), timeline, dam_lookup
    )
    spread = col(FORECAST_PRICE) - col(DAM_PRICE)
    return joined.select(
        ZONE, TIMESTAMP, FORECAST_PRICE, *dam_lookup.columns, spread.alias(SPREAD)
    )


def weather_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each settled price to the most recent weather forecast, with a one-hour tolerance."""
    actual, weather = read_tables(spark, data_dir, ACTUALS, WEATHER)
    joined = asof_join(
        get_latest_prices(actual, ACTUAL_PRICE),
        Timeline.measure(actual, weather),
        weather_lookup(weather),
    )
    return joined.select(
        ZONE, TIMESTAMP, ACTUAL_PRICE, "weather_time", *WEATHER_MEASURES
    )


def outer_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the settled, day-ahead and quarter-hour mean forecast prices on zone and timestamp."""
    return quarter_hour_axis(*read_tables(spark, data_dir, *PRICE_HISTORIES))


def inner_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join forecast and settled prices on zone and timestamp, at microsecond precision."""
    forecast, actual = read_tables(spark, data_dir, FORECASTS, ACTUALS)
    return get_latest_prices(forecast, FORECAST_PRICE).join(
        get_latest_prices(actual, ACTUAL_PRICE), [ZONE, TIMESTAMP]
    )


def resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample forecasts, including duplicates, to quarter-hour means. Empty buckets are omitted."""
    return bucket_means(bucket_totals(read_table(spark, data_dir, FORECASTS))).drop(
        "price_sum"
    )


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price and percentage change from the current quarter-hour's settled price to each forecast."""
    forecast, actual = read_tables(spark, data_dir, FORECASTS, ACTUALS)
    current_prices = get_latest_prices(actual, CURRENT_PRICE).withColumnRenamed(
        TIMESTAMP, BUCKET
    )
    return (
        get_latest_prices(forecast, PREDICTED_PRICE)
        .withColumn(BUCKET, floor_time(TIMESTAMP, QUARTER_HOUR))
        .join(current_prices, [ZONE, BUCKET], "left")
        .select(ZONE, TIMESTAMP, CURRENT_PRICE, PREDICTED_PRICE)
        .withColumns(price_change_columns(CURRENT_PRICE, PREDICTED_PRICE))
    )

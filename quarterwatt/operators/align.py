"""Align time series of different frequencies on common timestamps."""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from quarterwatt.columns import (
    FORECAST_PRICE,
    PRICE,
    TIMESTAMP,
    TARGET_PRICE,
    TARGET_TIMESTAMP,
    ZONE,
)
from quarterwatt.functions.clock import QUARTER_HOUR, floor_time, next_quarter_hour
from quarterwatt.operators.versions import get_timestamped_versions

BUCKET = "bucket_start"


def bucket_totals(
    prices_df: DataFrame, interval: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Count and sum all timestamped rows of a price table, including duplicates, per zone and time bucket."""
    return (
        get_timestamped_versions(prices_df)
        .groupBy(ZONE, floor_time(TIMESTAMP, interval).alias(BUCKET))
        .agg(
            count("*").alias("row_count"),
            count(PRICE).alias("price_count"),
            F.sum(PRICE).alias("price_sum"),
        )
    )


def bucket_means(totals_df: DataFrame) -> DataFrame:
    """Add the mean forecast price to the output of `bucket_totals`; it is null for buckets without prices."""
    return totals_df.withColumn(FORECAST_PRICE, try_divide("price_sum", "price_count"))


def quarter_hour_means(forecast_df: DataFrame) -> DataFrame:
    """Resample forecasts to quarter-hour means, timestamped at the start of each quarter-hour."""
    return bucket_means(bucket_totals(forecast_df)).select(
        ZONE, col(BUCKET).alias(TIMESTAMP), FORECAST_PRICE
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def outer_join_series(*series_dfs: DataFrame) -> DataFrame:
    """Full outer join any number of deduplicated series on zone and timestamp in a single shuffle."""
    unioned_df = union_by_name(*series_dfs)
    value_cols = [name for name in unioned_df.columns if name not in (ZONE, TIMESTAMP)]
    return unioned_df.groupBy(ZONE, TIMESTAMP).agg(
        *(F.max(name).alias(name) for name in value_cols)
    )


def with_label(df: DataFrame, actual_df: DataFrame, how: str = "left") -> DataFrame:
    """Add the start of each row's next quarter-hour and the settled price at exactly that timestamp."""
    labels_df = actual_df.withColumnsRenamed(
        {TIMESTAMP: TARGET_TIMESTAMP, PRICE: TARGET_PRICE}
    )
    labelled_df = df.withColumn(TARGET_TIMESTAMP, next_quarter_hour(TIMESTAMP)).join(
        labels_df, [ZONE, TARGET_TIMESTAMP], how
    )
    return labelled_df.select(*df.columns, TARGET_TIMESTAMP, TARGET_PRICE)

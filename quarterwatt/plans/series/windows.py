"""Calendar features, row numbering, lags, rolling statistics and forward fills for individual series."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lag,
    lit,
    stddev_samp,
    when,
)

from quarterwatt.cluster import run_together
from quarterwatt.columns import PRICE, ROW_ID, TIMESTAMP, ZONE
from quarterwatt.features.histories import read_series
from quarterwatt.features.minute import HISTORY_ROWS, MEAN_ROWS
from quarterwatt.features.sequence import LOOK_BACK
from quarterwatt.functions.clock import (
    MINUTE,
    QUARTER_HOUR,
    calendar_columns,
    floor_time,
    next_quarter_hour,
    shift_time,
)
from quarterwatt.functions.rolling import (
    lag_columns,
    agg_over_full_preceding_window,
    preceding_window,
    trailing_window,
)
from quarterwatt.operators.timeline import POSITION, SERIES_ROW_COUNT, Timeline
from quarterwatt.operators.versions import get_latest_prices, get_timestamped_versions
from quarterwatt.sources.tables import ACTUALS, FORECASTS, read_table
from quarterwatt.storage.workspace import materialize


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive time buckets, the next delivery period and calendar fields for each raw forecast row."""
    period_cols = {
        "minute_start": floor_time(TIMESTAMP, MINUTE),
        "bucket_start": floor_time(TIMESTAMP, QUARTER_HOUR),
        "next_start": next_quarter_hour(TIMESTAMP),
        "next_end": shift_time(next_quarter_hour(TIMESTAMP), QUARTER_HOUR),
    }
    calendar_cols = calendar_columns(
        TIMESTAMP, "hour", "minute", "dayofweek", "month", "quarter", "is_weekend"
    )
    return (
        read_table(spark, data_dir, FORECASTS)
        .select(ROW_ID, ZONE, TIMESTAMP)
        .withColumns(period_cols | calendar_cols)
    )


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all forecast versions by timestamp and row ID: globally, and ascending and descending per zone."""
    versions = get_timestamped_versions(read_table(spark, data_dir, FORECASTS))
    zone_timeline, global_timeline = run_together(
        spark,
        lambda: Timeline.measure(versions, order=(TIMESTAMP, ROW_ID)),
        lambda: Timeline.measure(versions, keys=(), order=(TIMESTAMP, ROW_ID)),
    )
    columns = [ROW_ID, ZONE, TIMESTAMP, PRICE]
    position_cols = {
        "zone_position": col(POSITION),
        "zone_position_desc": col(SERIES_ROW_COUNT) - 1 - col(POSITION),
    }
    numbered_by_zone = (
        zone_timeline.number(versions.distinct())
        .withColumns(position_cols)
        .select(*columns, *position_cols)
    )
    return global_timeline.number(global_timeline.settle(numbered_by_zone)).select(
        *columns, POSITION, *position_cols
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add price lags of 1, 2, 3, 4 and 15 rows to each forecast."""
    offsets = (1, 2, 3, 4, 15)
    series, timeline = read_series(spark, data_dir, FORECASTS, max(offsets))
    return timeline.merge(
        timeline.look_back(
            series, max(offsets), lag_columns(PRICE, timeline.window, offsets)
        )
    )


def rolling_stats_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the mean of the previous 5 rows and the standard deviation of the previous 15 to each forecast.

    Each statistic is null unless its window is full and has no missing prices.
    """
    series, timeline = read_series(spark, data_dir, FORECASTS, HISTORY_ROWS)
    return timeline.merge(
        timeline.look_back(
            series, HISTORY_ROWS, _build_rolling_stats(PRICE, timeline.window)
        )
    )


def rolling_stats_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the count, mean and standard deviation of non-null settled prices over a trailing 15-row window."""
    series, timeline = read_series(spark, data_dir, ACTUALS, HISTORY_ROWS)
    window = trailing_window(timeline.window, HISTORY_ROWS)
    rolling_stats = {
        "price_count": count(PRICE).over(window).cast("int"),
        "mean_15": avg(PRICE).over(window),
        "std_15": stddev_samp(PRICE).over(window),
    }
    return timeline.merge(timeline.look_back(series, HISTORY_ROWS, rolling_stats))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill forecast prices and record each value's source timestamp. `price_or_zero` fills leading nulls with 0."""
    series, timeline = read_series(spark, data_dir, FORECASTS)
    fill_cols = {
        "price_filled": col(PRICE),
        "filled_from": when(isnotnull(PRICE), col(TIMESTAMP)),
    }
    filled = timeline.merge(
        timeline.fill_forward(series.withColumns(fill_cols), list(fill_cols))
    )
    return filled.withColumn("price_or_zero", coalesce("price_filled", lit(0.0)))


def sequence_windows(
    spark: SparkSession, data_dir: str, length: int = LOOK_BACK
) -> DataFrame:
    """Build sliding windows of `length` non-null forecast prices, oldest first, labelled with the next such price."""
    series, timeline = read_series(spark, data_dir, FORECASTS)
    window_cols = {
        "window_start": lag(TIMESTAMP, length).over(timeline.window),
        "inputs": collect_list(PRICE).over(preceding_window(timeline.window, length)),
    }
    samples = timeline.look_back(
        series.dropna(subset=[PRICE]), length, window_cols
    ).where(isnotnull("window_start"))
    return samples.select(ZONE, TIMESTAMP, *window_cols, col(PRICE).alias("label"))


def unkeyed_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute position, lags, rolling statistics and forward fill for a series with no partition key.

    The series is the maximum forecast across all zones at each timestamp.
    """
    forecast = get_latest_prices(read_table(spark, data_dir, FORECASTS))
    series = materialize(forecast.groupBy(TIMESTAMP).agg(F.max(PRICE).alias("price")))
    timeline = Timeline.measure(series, keys=())
    history_cols = lag_columns(
        "price", timeline.window, (1, HISTORY_ROWS)
    ) | _build_rolling_stats("price", timeline.window)
    features = timeline.look_back(series, HISTORY_ROWS, history_cols).withColumn(
        "price_filled", col("price")
    )
    features = timeline.number(features, fill=["price_filled"])
    return features.select(TIMESTAMP, POSITION, "price", *history_cols, "price_filled")


def _build_rolling_stats(value_col: str, window: WindowSpec) -> dict[str, Column]:
    return {
        "mean_5": agg_over_full_preceding_window(avg, value_col, window, MEAN_ROWS),
        "std_15": agg_over_full_preceding_window(
            stddev_samp, value_col, window, HISTORY_ROWS
        ),
    }

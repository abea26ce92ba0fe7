"""Point-in-time minute features for each forecast, labelled with the next quarter-hour's settled price."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, col, desc, stddev_samp

from quarterwatt.columns import (
    DAM_PRICE,
    FORECAST_PRICE,
    PRICE,
    TIMESTAMP,
    TARGET_PRICE,
    TARGET_TIMESTAMP,
    ZONE,
)
from quarterwatt.features.feature_set import FeatureSet
from quarterwatt.features.histories import Histories, dam_lookup, label_lookup
from quarterwatt.functions.clock import calendar_columns, next_quarter_hour
from quarterwatt.functions.rolling import lag_columns, agg_over_full_preceding_window
from quarterwatt.operators.asof import Lookup, asof_join
from quarterwatt.operators.ends import RANK, top_n_per_zone
from quarterwatt.operators.timeline import Timeline

HISTORY_ROWS = 15
MEAN_ROWS = 5

ROLLING_MEAN = "forecast_rolling_mean_5min"
ROLLING_STD = "forecast_rolling_std_15min"
SPREAD = "forecast_vs_dam"
HISTORY_COLUMNS = (
    "forecast_price_lag_1min",
    "forecast_price_lag_15min",
    ROLLING_MEAN,
    ROLLING_STD,
)

_CATEGORY_CARDINALITIES = {"dayofweek": 7, "month": 13, "quarter": 5, "is_weekend": 2}
_CALENDAR_COLUMNS = ("hour", "minute", *_CATEGORY_CARDINALITIES)

MINUTE_FEATURES = FeatureSet(
    (FORECAST_PRICE, DAM_PRICE, *_CATEGORY_CARDINALITIES, *HISTORY_COLUMNS, SPREAD),
    TARGET_PRICE,
    _CATEGORY_CARDINALITIES,
)

_COLUMN_TYPES = {
    ZONE: "bigint",
    TIMESTAMP: "timestamp",
    FORECAST_PRICE: "double",
    TARGET_TIMESTAMP: "timestamp",
    TARGET_PRICE: "double",
    DAM_PRICE: "double",
    **dict.fromkeys(_CALENDAR_COLUMNS, "int"),
    **dict.fromkeys([*HISTORY_COLUMNS, SPREAD], "double"),
}
MINUTE_COLUMNS = list(_COLUMN_TYPES)


def minute_schema(column_names: Iterable[str]) -> str:
    """Return the DDL schema for the given columns of the minute table."""
    return ", ".join(f"{name} {_COLUMN_TYPES[name]}" for name in column_names)


def history_columns(window: WindowSpec) -> dict[str, Column]:
    """Return the lags, rolling mean and rolling standard deviation of `forecast_price` from the 15 preceding rows."""
    return {
        **lag_columns(
            FORECAST_PRICE, window, (1, HISTORY_ROWS), "forecast_price_lag_{}min"
        ),
        ROLLING_MEAN: agg_over_full_preceding_window(
            avg, FORECAST_PRICE, window, MEAN_ROWS
        ),
        ROLLING_STD: agg_over_full_preceding_window(
            stddev_samp, FORECAST_PRICE, window, HISTORY_ROWS
        ),
    }


def build_minute_features(
    forecast_df: DataFrame,
    dam_df: DataFrame,
    timeline: Timeline,
    *extra_lookups: Lookup,
) -> DataFrame:
    """Add the features and any extra lookup columns to every forecast, keeping incomplete rows.

    The joins and the windows share one shuffle and one sort.
    """
    padded_df = timeline.split(
        forecast_df.withColumnRenamed(PRICE, FORECAST_PRICE), HISTORY_ROWS
    )
    joined_df = asof_join(padded_df, timeline, dam_lookup(dam_df), *extra_lookups)
    return with_derived_columns(
        timeline.own_rows(joined_df.withColumns(history_columns(timeline.window)))
    )


def with_derived_columns(df: DataFrame) -> DataFrame:
    """Add the row-level derived columns: target timestamp, price spread and calendar fields."""
    derived_columns = {
        TARGET_TIMESTAMP: next_quarter_hour(TIMESTAMP),
        SPREAD: col(FORECAST_PRICE) - col(DAM_PRICE),
    }
    return df.withColumns(
        derived_columns | calendar_columns(TIMESTAMP, *_CALENDAR_COLUMNS)
    )


def build_labelled_minute_rows(
    histories: Histories, *extra_lookups: Lookup
) -> DataFrame:
    """Return every forecast with its features and label, keeping incomplete rows."""
    return build_minute_features(
        histories.forecast,
        histories.dam,
        histories.timeline,
        label_lookup(histories.actual),
        *extra_lookups,
    )


def build_minute_training_rows(histories: Histories) -> DataFrame:
    """Return the rows that have a label and all features. Incomplete rows are dropped after windowing."""
    return build_labelled_minute_rows(histories).dropna(
        subset=[FORECAST_PRICE, TARGET_PRICE, DAM_PRICE, *HISTORY_COLUMNS]
    )


def build_latest_minute_rows(histories: Histories) -> DataFrame:
    """Return the latest row per zone, even if incomplete, using only the forecasts in its lookback window."""
    recent_df = top_n_per_zone(histories.forecast, HISTORY_ROWS + 1, desc(TIMESTAMP))
    return (
        build_labelled_minute_rows(replace(histories, forecast=recent_df))
        .where(col(RANK) == 1)
        .select(MINUTE_COLUMNS)
    )

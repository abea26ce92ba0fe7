"""Train/test split strategies for the price series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)

from quarterwatt.columns import PRICE, TIMESTAMP, ZONE
from quarterwatt.features.histories import read_series
from quarterwatt.operators.quantiles import approximate_quantiles
from quarterwatt.operators.splits import (
    HOLDOUT_SPLIT,
    SPLIT,
    TRAIN_VALIDATION_TEST_SPLIT,
    split_randomly,
    split_chronologically,
)
from quarterwatt.operators.timeline import POSITION, SERIES_ROW_COUNT
from quarterwatt.operators.versions import get_latest_prices
from quarterwatt.sources.tables import ACTUALS, FORECASTS, read_table
from quarterwatt.storage.workspace import materialize


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each forecast series chronologically by row position: 70/15/15 as `split` and 80/20 as `holdout`."""
    split_df = split_chronologically(
        *read_series(spark, data_dir, FORECASTS), TRAIN_VALIDATION_TEST_SPLIT
    )
    return split_df.select(
        ZONE, TIMESTAMP, PRICE, POSITION, SPLIT, HOLDOUT_SPLIT.label().alias("holdout")
    )


def shared_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all zones at the same two timestamps to prevent look-ahead leakage across zones in a pooled model.

    The boundaries are the approximate 70th and 85th percentiles of the forecast timestamps, deduplicated
    within each zone. The per-zone counts are exact.
    """
    timestamps = materialize(
        read_table(spark, data_dir, FORECASTS)
        .select(ZONE, TIMESTAMP)
        .dropna(subset=[TIMESTAMP])
        .distinct()
    )
    quantile_levels = {
        "train_end": TRAIN_VALIDATION_TEST_SPLIT.train_end,
        "validation_end": TRAIN_VALIDATION_TEST_SPLIT.validation_end,
    }
    boundaries = timestamps.agg(
        *approximate_quantiles(unix_micros(TIMESTAMP), quantile_levels)
    ).first()
    train_end, validation_end = (
        timestamp_micros(lit(boundary).cast("long")) for boundary in boundaries
    )
    timestamp = col(TIMESTAMP)
    return timestamps.groupBy(ZONE).agg(
        count("*").alias("row_count"),
        train_end.alias("train_end"),
        validation_end.alias("validation_end"),
        count_if(timestamp <= train_end).alias("train_rows"),
        count_if((timestamp > train_end) & (timestamp <= validation_end)).alias(
            "validation_rows"
        ),
        count_if(timestamp > validation_end).alias("test_rows"),
    )


def shuffled_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Apply a reproducible random 80/20 split with exact sizes to each settled-price series."""
    table = read_table(spark, data_dir, ACTUALS)
    split_df = split_randomly(get_latest_prices(table), seed, like=table)
    return split_df.select(
        ZONE,
        TIMESTAMP,
        PRICE,
        col(SERIES_ROW_COUNT).alias("zone_rows"),
        "test_rows",
        SPLIT,
    )

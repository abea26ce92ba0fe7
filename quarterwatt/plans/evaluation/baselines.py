"""Error metrics for baseline predictions, the benchmarks that a trained model has to beat."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lag, lit

from quarterwatt.columns import (
    ACTUAL,
    PREDICTED,
    PRICE,
    TIMESTAMP,
    TARGET_TIMESTAMP,
    ZONE,
)
from quarterwatt.features.histories import Histories, read_series
from quarterwatt.functions.clock import (
    MICROSECOND,
    MINUTE,
    to_micros,
    micros_between,
    utc_hour,
)
from quarterwatt.operators.align import union_by_name
from quarterwatt.operators.asof import Lookup, asof_join
from quarterwatt.operators.metrics import (
    ERROR,
    build_error_metrics,
    build_partial_error_aggs,
    compute_forecast_errors,
    build_final_error_aggs,
    prediction_error,
)
from quarterwatt.operators.quantiles import approximate_quantiles
from quarterwatt.operators.splits import (
    HOLDOUT_SPLIT,
    TEST,
    filter_splits,
    split_chronologically,
)
from quarterwatt.operators.versions import get_latest_prices
from quarterwatt.sources.tables import ACTUALS, FORECASTS, read_tables


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the published forecast's error against the next quarter-hour's settled price, per zone and overall."""
    partial_aggs_df = (
        _load_forecast_errors(spark, data_dir)
        .groupBy(ZONE)
        .agg(*build_partial_error_aggs())
    )
    zone_metrics_df = (
        partial_aggs_df.groupBy(ZONE)
        .agg(*build_final_error_aggs())
        .withColumn("scope", lit("zone"))
    )
    overall_metrics_df = partial_aggs_df.agg(*build_final_error_aggs()).withColumn(
        "scope", lit("all")
    )
    return union_by_name(zone_metrics_df, overall_metrics_df).select(
        "scope", ZONE, "pair_count", "mae", "mse", "rmse"
    )


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the published forecast's error by UTC delivery hour and lead time, rounded up to whole minutes."""
    lead_minutes = ceil(
        micros_between(TIMESTAMP, TARGET_TIMESTAMP) / to_micros(MINUTE)
    ).cast("int")
    return (
        _load_forecast_errors(spark, data_dir)
        .groupBy(
            utc_hour(TARGET_TIMESTAMP).alias("target_hour"),
            lead_minutes.alias("lead_minutes"),
        )
        .agg(
            count("*").alias("pair_count"),
            *build_error_metrics(col(ERROR), "bias", "mae", "rmse")
        )
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the absolute forecast error per zone, which a mean would hide."""
    abs_error = F.abs(ERROR)
    quantiles = approximate_quantiles(abs_error, {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    grouped_by_zone = _load_forecast_errors(spark, data_dir).groupBy(ZONE)
    return grouped_by_zone.agg(
        count("*").alias("pair_count"), *quantiles, F.max(abs_error).alias("max_error")
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20% of each zone's settled prices, each with the previous price as its prediction."""
    actuals_df, timeline = read_series(spark, data_dir, ACTUALS, overlap=1)
    predictions_df = timeline.look_back(
        actuals_df, 1, {ACTUAL: col(PRICE), PREDICTED: lag(PRICE).over(timeline.window)}
    )
    test_df = filter_splits(
        split_chronologically(
            predictions_df.dropna(subset=[ACTUAL, PREDICTED]), timeline, HOLDOUT_SPLIT
        ),
        TEST,
    )
    return test_df.select(
        ZONE, TIMESTAMP, ACTUAL, PREDICTED, prediction_error().alias(ERROR)
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of the last forecast, the day-ahead price and the previous settled price, per zone.

    All three are evaluated on the same rows: the settled prices for which every baseline has a prediction.
    """
    histories = Histories.read(spark, data_dir)
    lookups = [
        Lookup(histories.forecast, {"last_forecast": PRICE}, delay=MICROSECOND),
        Lookup(histories.dam, {"day_ahead": PRICE}),
        Lookup(histories.actual, {"last_actual": PRICE}, delay=MICROSECOND),
    ]
    baseline_columns = [name for lookup in lookups for name in lookup.columns]
    return (
        asof_join(
            histories.actual.withColumnRenamed(PRICE, ACTUAL),
            histories.timeline,
            *lookups
        )
        .dropna(subset=[ACTUAL, *baseline_columns])
        .unpivot([ZONE, ACTUAL], baseline_columns, "baseline", PREDICTED)
        .groupBy(ZONE, "baseline")
        .agg(
            count("*").alias("row_count"),
            *build_error_metrics(prediction_error(), "mae", "rmse")
        )
    )


def _load_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_forecast_errors(
        *map(get_latest_prices, read_tables(spark, data_dir, FORECASTS, ACTUALS))
    )

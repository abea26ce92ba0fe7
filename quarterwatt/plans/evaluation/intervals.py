"""Prediction intervals estimated from the model's residuals on held-out rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, ceil, col, unix_micros

from quarterwatt.columns import ACTUAL, PREDICTED, TIMESTAMP, TARGET_PRICE, ZONE
from quarterwatt.features.histories import Histories
from quarterwatt.features.minute import MINUTE_FEATURES
from quarterwatt.functions.clock import next_quarter_hour
from quarterwatt.models.boosted_model import BoostedModel
from quarterwatt.models.boosting import BoostingSettings, fit_boosted
from quarterwatt.operators.quantiles import exact_quantiles
from quarterwatt.operators.splits import SPLIT, TEST, VALIDATION, filter_splits
from quarterwatt.plans.evaluation.boosted import minute_examples
from quarterwatt.storage.workspace import JobFolder, materialize

LEAD_MINUTES = "lead_minutes"

_MICROS_PER_MINUTE = 60_000_000


def prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    percent: int = 80,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Score the test split with the boosted model and add prediction intervals with nominal coverage `percent`.

    The intervals are calibrated on the validation split. The run report gives their empirical coverage on
    the test split and their mean width. A model is trained unless `model_path` points to a saved one.
    """
    folder = JobFolder.open(spark, "prediction_intervals", output_dir)
    examples_df = minute_examples(Histories.read(spark, data_dir))
    model = (
        BoostedModel.load(spark, model_path)
        if model_path
        else fit_boosted(examples_df, MINUTE_FEATURES, settings)
    )
    scored_df = model.predict(
        filter_splits(examples_df, VALIDATION, TEST)
    ).withColumnRenamed(TARGET_PRICE, ACTUAL)
    scored_df = materialize(scored_df.select(ZONE, TIMESTAMP, SPLIT, ACTUAL, PREDICTED))
    intervals_df = folder.save(
        with_prediction_intervals(
            filter_splits(scored_df, TEST).drop(SPLIT),
            filter_splits(scored_df, VALIDATION),
            percent,
        ),
        "intervals",
    )
    is_covered = col(ACTUAL).between(col("lower"), col("upper"))
    width = col("upper") - col("lower")
    coverage, mean_width = intervals_df.agg(
        avg(is_covered.cast("int")), avg(width)
    ).first()
    folder.report(percent=percent, coverage=coverage, mean_width=mean_width)
    return intervals_df


def with_prediction_intervals(
    predictions_df: DataFrame, calibration_df: DataFrame, percent: int
) -> DataFrame:
    """Add `lead_minutes`, plus `lower` and `upper` from the central `percent` of calibration residuals per lead time.

    The bounds are null for a lead time with no calibration rows. There are only 15 lead times, so the
    residual quantiles are broadcast.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"A band cannot hold {percent}% of the prices")
    lead_minutes = ceil(
        (unix_micros(next_quarter_hour(TIMESTAMP)) - unix_micros(TIMESTAMP))
        / _MICROS_PER_MINUTE
    ).cast("int")
    residuals_df = calibration_df.select(
        lead_minutes.alias(LEAD_MINUTES), (col(ACTUAL) - col(PREDICTED)).alias("error")
    )
    quantile_levels = {"lower": (100 - percent) / 200, "upper": (100 + percent) / 200}
    quantiles_df = broadcast(
        exact_quantiles(residuals_df, [LEAD_MINUTES], "error", quantile_levels)
    )
    bounds = ((col(PREDICTED) + col(name)).alias(name) for name in quantile_levels)
    return (
        predictions_df.withColumn(LEAD_MINUTES, lead_minutes)
        .join(quantiles_df, LEAD_MINUTES, "left")
        .select(*predictions_df.columns, LEAD_MINUTES, *bounds)
    )

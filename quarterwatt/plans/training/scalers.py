"""Jobs that fit, save, apply and invert min-max scalers. Fitted statistics are saved to the `ranges` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lag

from quarterwatt.cluster import run_together
from quarterwatt.columns import (
    ACTUAL,
    PREDICTED,
    PRICE,
    TIMESTAMP,
    WEATHER_MEASURES,
    ZONE,
)
from quarterwatt.features.histories import read_series
from quarterwatt.operators.scaling import extent, fit_ranges, minimum, scale, unscale
from quarterwatt.operators.splits import (
    HOLDOUT_SPLIT,
    TEST,
    TRAIN,
    filter_splits,
    split_chronologically,
)
from quarterwatt.operators.timeline import Timeline
from quarterwatt.operators.versions import get_latest_values
from quarterwatt.sources.tables import ACTUALS, WEATHER, read_table
from quarterwatt.storage.workspace import JobFolder


def minmax_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale each weather measure to [0, 1] per zone. Constant measures map to 0 and nulls are preserved."""
    folder = JobFolder.open(spark, "minmax_scale", output_dir)
    table = read_table(spark, data_dir, WEATHER)
    weather = get_latest_values(table, WEATHER_MEASURES)
    timeline, ranges = run_together(
        spark,
        lambda: Timeline.measure(table),
        lambda: folder.save(fit_ranges(weather, WEATHER_MEASURES), "ranges"),
    )
    return timeline.attach(weather, ranges).select(
        ZONE, TIMESTAMP, *(scale(name).alias(name) for name in WEATHER_MEASURES)
    )


def minmax_inverse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a scaler on each zone's training split of settled prices, then transform and inverse-transform the test split.

    The prediction is the scaled previous price, so the round trip can be checked against the input.
    """
    folder = JobFolder.open(spark, "minmax_inverse", output_dir)
    series, timeline = read_series(spark, data_dir, ACTUALS)
    lagged = timeline.look_back(
        series.dropna(subset=[PRICE]), 1, {"previous": lag(PRICE).over(timeline.window)}
    )
    split_df = timeline.settle(split_chronologically(lagged, timeline, HOLDOUT_SPLIT))
    ranges = folder.save(fit_ranges(filter_splits(split_df, TRAIN), [PRICE]), "ranges")
    scaled_cols = {
        "scaled": scale(PRICE),
        "predicted_scaled": scale("previous", like=PRICE),
    }
    return (
        timeline.attach(filter_splits(split_df, TEST), ranges)
        .withColumns(
            {"train_min": minimum(PRICE), "train_range": extent(PRICE), **scaled_cols}
        )
        .withColumns(
            {
                ACTUAL: unscale("scaled", like=PRICE),
                PREDICTED: unscale("predicted_scaled", like=PRICE),
            }
        )
        .select(
            ZONE, TIMESTAMP, "train_min", "train_range", *scaled_cols, ACTUAL, PREDICTED
        )
    )

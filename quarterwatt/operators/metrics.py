"""Error metrics for predictions and forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt, try_divide

from quarterwatt.columns import ACTUAL, PREDICTED, PRICE, TARGET_PRICE
from quarterwatt.operators.align import with_label

ERROR = "error"


def build_error_metrics(error: Column, *metric_names: str) -> list[Column]:
    """Build the requested aggregates of an error column. Supports `bias`, `mae`, `mse` and `rmse`."""
    mse = avg(error * error)
    metrics = {
        "bias": avg(error),
        "mae": avg(F.abs(error)),
        "mse": mse,
        "rmse": sqrt(mse),
    }
    return [metrics[name].alias(name) for name in metric_names]


def prediction_error(
    actual_col: str = ACTUAL, predicted_col: str = PREDICTED
) -> Column:
    """Return the signed error, predicted minus actual."""
    return col(predicted_col) - col(actual_col)


def compute_overall_metrics(
    scored_df: DataFrame, actual_col: str = ACTUAL, predicted_col: str = PREDICTED
) -> dict[str, float | None]:
    """Compute `mae`, `mse` and `rmse` over all rows of a scored DataFrame."""
    return (
        scored_df.agg(
            *build_error_metrics(
                prediction_error(actual_col, predicted_col), "mae", "mse", "rmse"
            )
        )
        .first()
        .asDict()
    )


def compute_forecast_errors(forecast_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return the forecasts whose next quarter-hour has settled, with `error` as forecast minus settled price."""
    labelled_df = with_label(
        forecast_df.dropna(subset=[PRICE]),
        actual_df.dropna(subset=[PRICE]),
        how="inner",
    )
    return labelled_df.withColumn(ERROR, prediction_error(TARGET_PRICE, PRICE))


def build_partial_error_aggs() -> list[Column]:
    """Build additive partial aggregates of the `error` column, which unlike means can be rolled up further."""
    error = col(ERROR)
    return [
        count(error).alias("pairs"),
        F.sum(F.abs(error)).alias("absolute_sum"),
        F.sum(error * error).alias("squared_sum"),
    ]


def build_final_error_aggs() -> list[Column]:
    """Build aggregates that roll up `build_partial_error_aggs` results into `pair_count`, `mae`, `mse` and `rmse`."""
    pair_count = coalesce(F.sum("pairs"), lit(0))
    mae, mse = (
        try_divide(F.sum(sum_col), pair_count)
        for sum_col in ("absolute_sum", "squared_sum")
    )
    return [
        pair_count.alias("pair_count"),
        mae.alias("mae"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
    ]

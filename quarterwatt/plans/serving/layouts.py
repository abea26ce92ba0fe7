"""Output formats for predictions: wide, long (two rows tagged by type) and text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from quarterwatt.columns import PRICE, TIMESTAMP, ZONE
from quarterwatt.features.requests import (
    CURRENT_PRICE,
    CUTOFF,
    PREDICTED_PRICE,
    TARGET_TIME,
)
from quarterwatt.functions.numbers import price_change_columns
from quarterwatt.functions.text import (
    change_text,
    format_period,
    format_price,
    format_run_timestamp,
)

TYPE = "type"
CURRENT = "current_forecast"
PREDICTION = "prediction"

# The Chinese labels that consumers of the attachment format expect: "current price", "predicted price".
ATTACHMENT_LABELS = {CURRENT: "当前价格", PREDICTION: "预测价格"}


def to_long_format(
    predictions: DataFrame, keys: Sequence[str], current_time_col: str = CUTOFF
) -> DataFrame:
    """Unpivot each prediction into two rows: the current price at `current_time_col` and the prediction at its target time."""

    def build_row_struct(time_col: str, price_col: str, row_type: str) -> Column:
        return struct(
            col(time_col).alias(TIMESTAMP),
            col(price_col).alias(PRICE),
            lit(row_type).alias(TYPE),
        )

    row_structs = array(
        build_row_struct(current_time_col, CURRENT_PRICE, CURRENT),
        build_row_struct(TARGET_TIME, PREDICTED_PRICE, PREDICTION),
    )
    return predictions.select(*keys, inline(row_structs))


def to_wide_format(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot long-format rows to one row per prediction. This is the inverse of `to_long_format`."""

    def pivot_value(column: str, row_type: str) -> Column:
        return F.max(when(col(TYPE) == row_type, col(column)))

    return long_df.groupBy(*keys).agg(
        pivot_value(TIMESTAMP, CURRENT).alias(CUTOFF),
        pivot_value(TIMESTAMP, PREDICTION).alias(TARGET_TIME),
        pivot_value(PRICE, CURRENT).alias(CURRENT_PRICE),
        pivot_value(PRICE, PREDICTION).alias(PREDICTED_PRICE),
    )


def to_submission_format(long_df: DataFrame) -> DataFrame:
    """Keep only the prediction rows and drop the type column."""
    return long_df.where(col(TYPE) == PREDICTION).drop(TYPE)


def to_attachment_format(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map both row types to the column names and labels of the attachment format."""
    labelled = long_df.replace(ATTACHMENT_LABELS, subset=[TYPE])
    return labelled.select(
        *keys, col(TIMESTAMP).alias("timestamp"), col(TYPE).alias("price_type"), PRICE
    )


def with_run_metrics(df: DataFrame, **metrics: float | str) -> DataFrame:
    """Add run-level metrics, such as the model's test error, as literal columns."""
    return df.withColumns({name: lit(value) for name, value in metrics.items()})


def to_report_format(
    predictions: DataFrame, keys: Sequence[str], run_time: str
) -> DataFrame:
    """Build the notification text and its formatted fields for each wide-format prediction."""
    text_cols = {
        "run_stamp": format_run_timestamp(run_time),
        "period": format_period(TARGET_TIME),
        "current_text": format_price(CURRENT_PRICE),
        "predicted_text": format_price(PREDICTED_PRICE),
        "change_text": change_text(
            *price_change_columns(CURRENT_PRICE, PREDICTED_PRICE).values()
        ),
    }
    report = format_string(
        "Imbalance price outlook for zone %d, run %s. Delivery %s UTC. "
        "Current price: %s. Predicted price: %s. Change: %s.",
        col(ZONE),
        *(coalesce(name, lit("unknown")) for name in text_cols),
    )
    return predictions.withColumns(text_cols).select(
        *keys, *text_cols, report.alias("report")
    )

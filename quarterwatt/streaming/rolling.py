"""Lag and rolling-window features for streaming forecasts."""

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.columns import FORECAST_PRICE, PRICE, TIMESTAMP, ZONE
from quarterwatt.features.minute import (
    HISTORY_COLUMNS,
    HISTORY_ROWS,
    history_columns,
    minute_schema,
)
from quarterwatt.operators.timeline import Timeline
from quarterwatt.operators.versions import get_timestamped_versions
from quarterwatt.sources.tables import FORECASTS
from quarterwatt.storage.keyed_table import KeyedTable
from quarterwatt.storage.workspace import JobFolder
from quarterwatt.streaming.history import absorb_forecasts, loaded_prices
from quarterwatt.streaming.landing import read_landing_stream, process_available


def stream_rolling_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain lags, rolling mean and volatility per forecast. A late row also updates the 15 rows that follow it."""
    folder = JobFolder.open(spark, "stream_rolling_features", output_dir)
    history = loaded_prices(folder, FORECASTS)
    schema = minute_schema([ZONE, TIMESTAMP, FORECAST_PRICE, *HISTORY_COLUMNS])
    features_table = KeyedTable(spark, folder / "features", schema, [ZONE, TIMESTAMP])

    def process_batch(forecasts_df: DataFrame, batch_id: int) -> None:
        with absorb_forecasts(folder, history, forecasts_df) as (context_df, refresh):
            timeline = Timeline.measure(context_df)
            series_df = context_df.withColumnRenamed(PRICE, FORECAST_PRICE)
            features_df = timeline.look_back(
                series_df, HISTORY_ROWS, history_columns(timeline.window)
            )
            features_table.upsert(refresh.stale.narrow(features_df))

    process_available(
        get_timestamped_versions(
            read_landing_stream(folder, data_dir, FORECASTS, landing_dir)
        ),
        folder,
        process_batch,
    )
    return features_table.read()

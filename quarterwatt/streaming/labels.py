"""Build training data incrementally by labelling forecasts as actual prices arrive."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from quarterwatt.cluster import run_together
from quarterwatt.columns import (
    FORECAST_PRICE,
    PRICE,
    ROW_ID,
    TIMESTAMP,
    TABLE_NAME,
    ZONE,
)
from quarterwatt.functions.clock import QUARTER_HOUR, shift_time
from quarterwatt.operators.align import with_label
from quarterwatt.operators.incremental import Scope, blocks_of
from quarterwatt.operators.versions import get_timestamped_versions
from quarterwatt.sources.tables import ACTUALS, FORECASTS
from quarterwatt.storage.keyed_table import KeyedTable
from quarterwatt.storage.workspace import JobFolder
from quarterwatt.streaming.history import loaded_prices
from quarterwatt.streaming.landing import read_landing_stream, process_available

_LABELLED_SCHEMA = (
    "zone_id bigint, datetime_utc timestamp, forecast_price double, "
    "target_timestamp timestamp, target_actual_price double"
)


def stream_label_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Label each forecast with the next quarter-hour's actual price. Either side may arrive first or be revised.

    Both sides are upserted into history tables. Each micro-batch recomputes the join for the hours containing
    its rows and their matches, which are a quarter-hour later for a forecast and earlier for an actual price.
    """
    folder = JobFolder.open(spark, "stream_label_join", output_dir)
    forecast_history = loaded_prices(folder, FORECASTS)
    actual_history = loaded_prices(folder, ACTUALS)
    labelled_table = KeyedTable(
        spark, folder / "labelled", _LABELLED_SCHEMA, [ZONE, TIMESTAMP]
    )

    def read_tagged_stream(table_name: str, match_offset: timedelta) -> DataFrame:
        stream_df = get_timestamped_versions(
            read_landing_stream(folder, data_dir, table_name, landing_dir)
        )
        return stream_df.withColumns(
            {
                TABLE_NAME: lit(table_name),
                "partner_stamp": shift_time(TIMESTAMP, match_offset),
            }
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys_df = batch_df.select(
            ZONE, explode(array(TIMESTAMP, "partner_stamp")).alias(TIMESTAMP)
        )
        scope, _, _ = run_together(
            spark,
            lambda: Scope.of(blocks_of(affected_keys_df)),
            lambda: forecast_history.upsert(
                batch_df.where(col(TABLE_NAME) == FORECASTS)
            ),
            lambda: actual_history.upsert(batch_df.where(col(TABLE_NAME) == ACTUALS)),
        )
        forecasts_df = forecast_history.read(scope).withColumnRenamed(
            PRICE, FORECAST_PRICE
        )
        labelled_table.upsert(
            with_label(
                forecasts_df, actual_history.read(scope).drop(ROW_ID), how="inner"
            )
        )

    streams = run_together(
        spark,
        partial(read_tagged_stream, FORECASTS, QUARTER_HOUR),
        partial(read_tagged_stream, ACTUALS, -QUARTER_HOUR),
    )
    process_available(DataFrame.unionByName(*streams), folder, process_batch)
    return labelled_table.read()

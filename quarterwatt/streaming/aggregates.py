"""Streaming aggregates: the current price, quarter-hour means and daily forecast error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, struct

from quarterwatt.cluster import cached, run_together
from quarterwatt.columns import PRICE, ROW_ID, TIMESTAMP, TARGET_TIMESTAMP, ZONE
from quarterwatt.features.requests import CURRENT_PRICE
from quarterwatt.functions.clock import DAY, QUARTER_HOUR, shift_time, utc_date
from quarterwatt.operators.align import BUCKET, bucket_means, bucket_totals
from quarterwatt.operators.ends import get_latest_versions
from quarterwatt.operators.incremental import Scope, blocks_of
from quarterwatt.operators.metrics import (
    build_partial_error_aggs,
    compute_forecast_errors,
    build_final_error_aggs,
)
from quarterwatt.operators.versions import (
    get_latest_prices,
    get_timestamped_versions,
    deduplicate_by_precedence,
)
from quarterwatt.sources.tables import ACTUALS, FORECASTS, read_table
from quarterwatt.storage.keyed_table import KeyedTable
from quarterwatt.storage.workspace import JobFolder
from quarterwatt.streaming.history import in_time_order
from quarterwatt.streaming.landing import read_landing_stream, process_available

_LATEST_PRICE_SCHEMA = (
    "zone_id bigint, datetime_utc timestamp, row_id bigint, current_price double"
)
_BUCKET_MEANS_SCHEMA = (
    "zone_id bigint, bucket_start timestamp, row_count bigint, price_count bigint, forecast_price double, "
    "price_sum double, batch_id bigint"
)
_QUARTER_HOUR_ERRORS_SCHEMA = "zone_id bigint, datetime_utc timestamp, row_id bigint, pairs bigint, absolute_sum double, squared_sum double"
_DAILY_ERRORS_SCHEMA = (
    "zone_id bigint, target_date date, pair_count bigint, mae double, rmse double"
)


def stream_latest_price(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest version of each zone's most recent forecast. Streaming state is one row per zone."""
    folder = JobFolder.open(spark, "stream_latest_price", output_dir)
    table = KeyedTable(
        spark,
        folder / "latest",
        _LATEST_PRICE_SCHEMA,
        [ZONE],
        struct(TIMESTAMP, ROW_ID),
        time=None,
    )
    latest_df = get_latest_versions(
        read_landing_stream(folder, data_dir, FORECASTS, landing_dir)
    ).withColumnRenamed(PRICE, CURRENT_PRICE)
    process_available(
        latest_df,
        folder,
        lambda batch_df, _: table.upsert(batch_df),
        output_mode="update",
    )
    return table.read()


def stream_resample_mean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain the mean forecast per quarter-hour, including duplicate forecasts and incomplete buckets.

    Each micro-batch adds its counts and sums to the stored totals. Every row records the ID of the last
    batch applied to it, so a batch replayed after a failure is not double-counted.
    """
    folder = JobFolder.open(spark, "stream_resample_mean", output_dir)
    table = KeyedTable(
        spark, folder / "means", _BUCKET_MEANS_SCHEMA, [ZONE, BUCKET], time=BUCKET
    )

    def process_batch(forecasts_df: DataFrame, batch_id: int) -> None:
        with cached(bucket_totals(forecasts_df)) as batch_totals_df:
            existing_df = table.read(Scope.of(blocks_of(batch_totals_df, BUCKET)))
            totals_df = (
                batch_totals_df.unionByName(existing_df, allowMissingColumns=True)
                .groupBy(ZONE, BUCKET)
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in ("row_count", "price_count", "price_sum")
                    ),
                    (
                        bool_or(isnull("batch_id"))
                        & ~F.max("batch_id").eqNullSafe(batch_id)
                    ).alias("changed"),
                )
            )
            table.upsert(
                bucket_means(totals_df.where("changed")).withColumn(
                    "batch_id", lit(batch_id).cast("long")
                )
            )

    process_available(
        read_landing_stream(folder, data_dir, FORECASTS, landing_dir),
        folder,
        process_batch,
    )
    return table.read().drop("price_sum", "batch_id")


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain daily error metrics per zone for the stored forecasts as actual prices arrive and are revised.

    Partial aggregates are stored per actual price and replaced on revision. Days affected by a micro-batch
    are then re-aggregated from them. The forecasts are cleaned and sorted once, at startup.
    """
    folder = JobFolder.open(spark, "stream_error_monitor", output_dir)
    forecasts_df = in_time_order(
        get_latest_prices(read_table(spark, data_dir, FORECASTS))
    )
    quarter_hour_errors = KeyedTable(
        spark,
        folder / "quarter_errors",
        _QUARTER_HOUR_ERRORS_SCHEMA,
        [ZONE, TIMESTAMP],
        ROW_ID,
    )
    daily_errors = KeyedTable(
        spark,
        folder / "daily_errors",
        _DAILY_ERRORS_SCHEMA,
        [ZONE, "target_date"],
        time=None,
    )

    def process_batch(actuals_df: DataFrame, batch_id: int) -> None:
        with cached(
            deduplicate_by_precedence(
                get_timestamped_versions(actuals_df), [ZONE, TIMESTAMP], ROW_ID
            )
        ) as latest_actuals_df:
            forecast_scope, day_scope = run_together(
                spark,
                lambda: Scope.of(
                    blocks_of(latest_actuals_df, shift_time(TIMESTAMP, -QUARTER_HOUR))
                ),
                lambda: Scope.of(blocks_of(latest_actuals_df, span=DAY), DAY),
            )
            errors_df = compute_forecast_errors(
                forecast_scope.narrow(forecasts_df), latest_actuals_df.drop(ROW_ID)
            )
            totals_df = errors_df.groupBy(
                ZONE, col(TARGET_TIMESTAMP).alias(TIMESTAMP)
            ).agg(*build_partial_error_aggs())
            quarter_hour_errors.upsert(
                latest_actuals_df.join(totals_df, [ZONE, TIMESTAMP], "left")
            )
            grouped_by_day = quarter_hour_errors.read(day_scope).groupBy(
                ZONE, utc_date(TIMESTAMP).alias("target_date")
            )
            daily_errors.upsert(
                grouped_by_day.agg(*build_final_error_aggs()),
                deleted=col("pair_count") == 0,
            )

    process_available(
        read_landing_stream(folder, data_dir, ACTUALS, landing_dir),
        folder,
        process_batch,
    )
    return daily_errors.read()

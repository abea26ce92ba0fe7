"""Training-serving skew checks: compare served feature values with those later used for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, struct

from quarterwatt.columns import (
    DAM_PRICE,
    FORECAST_PRICE,
    PRICE_DATASETS,
    TIMESTAMP,
    ZONE,
)
from quarterwatt.features.histories import (
    Histories,
    get_price_updates,
    select_dataset_series,
)
from quarterwatt.features.minute import (
    HISTORY_COLUMNS,
    SPREAD,
    build_minute_features,
    build_minute_training_rows,
)
from quarterwatt.operators.timeline import Timeline
from quarterwatt.operators.versions import get_latest_prices, upsert_rows
from quarterwatt.sources.polls import (
    get_first_published_prices,
    parse_polls,
    read_polls,
)
from quarterwatt.sources.tables import DAM_LATEST, PRICE_HISTORIES, read_tables
from quarterwatt.storage.workspace import materialize

COMPARED_FEATURES = (FORECAST_PRICE, DAM_PRICE, *HISTORY_COLUMNS, SPREAD)
SKEW_TOLERANCE = 0.005


def serving_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the skew between values served from the live feed and training values, per zone and price feature.

    Serving rows use the forecasts as first published. Training rows are built after upserting the
    feed's last published prices and the latest day-ahead prices into the histories.
    """
    *tables, dam_latest = read_tables(spark, data_dir, *PRICE_HISTORIES, DAM_LATEST)
    records = materialize(
        parse_polls(read_polls(spark, data_dir, "forecast", "actual")).where(
            isnotnull(TIMESTAMP)
        )
    )
    updates = materialize(get_price_updates(records, dam_latest))
    timeline = Timeline.measure(*tables, records)
    upserted = (
        upsert_rows(get_latest_prices(table), select_dataset_series(updates, name))
        for name, table in zip(PRICE_DATASETS, tables)
    )
    histories = Histories(*map(timeline.settle, upserted), timeline)
    serving_df = build_minute_features(
        select_dataset_series(get_first_published_prices(records), "forecast"),
        histories.dam,
        timeline,
    )
    return compute_feature_skew(
        serving_df.dropna(subset=COMPARED_FEATURES),
        build_minute_training_rows(histories),
    )


def compute_feature_skew(serving_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Summarize serving minus training values, joined on zone and timestamp.

    The difference statistics are null for a zone with no matching rows.
    """
    joined = serving_df.join(
        training_df.select(ZONE, TIMESTAMP, struct(*COMPARED_FEATURES).alias("stored")),
        [ZONE, TIMESTAMP],
        "left",
    )
    differences = joined.select(
        ZONE,
        *((col(name) - col("stored")[name]).alias(name) for name in COMPARED_FEATURES)
    )
    abs_diff = F.abs("difference")
    return (
        differences.unpivot(ZONE, COMPARED_FEATURES, "feature", "difference")
        .groupBy(ZONE, "feature")
        .agg(
            count("*").alias("served_rows"),
            count("difference").alias("pair_count"),
            count_if(abs_diff > SKEW_TOLERANCE).alias("differing_pairs"),
            avg("difference").alias("bias"),
            avg(abs_diff).alias("mean_abs_diff"),
            F.max(abs_diff).alias("max_abs_diff"),
        )
    )

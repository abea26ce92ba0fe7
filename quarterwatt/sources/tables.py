"""Read input tables, each stored as a Parquet file or directory named `<table>.parquet`.

A price history can also be read from the upserted table maintained by an ingest job, so that job's output
directory can serve as input to other jobs. Single-market price tables may omit `zone_id` and `row_id`.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from quarterwatt.cluster import run_together
from quarterwatt.columns import (
    DATASET,
    PRICE,
    PRICE_DATASETS,
    ROW_ID,
    TIMESTAMP,
    TABLE_NAME,
    WEATHER_MEASURES,
    ZONE,
)
from quarterwatt.storage import files
from quarterwatt.storage.histories import CHANGE_TYPE, price_history_table
from quarterwatt.validation import InputError, require_columns

FORECASTS = "imbalance_forecast"
ACTUALS = "imbalance_actual"
DAM_HISTORY = "dam_prices"
DAM_LATEST = "dam_latest"
WEATHER = "weather_forecast"
DELIVERIES = "csv_files"
POLLS = "feed_polls"
REQUESTS = "prediction_requests"
NETWORK_WEIGHTS = "network_weights"

PRICE_HISTORIES = (FORECASTS, ACTUALS, DAM_HISTORY)
_DATASET_BY_TABLE = dict(zip(PRICE_HISTORIES, PRICE_DATASETS))

REQUIRED_COLUMNS = {
    **dict.fromkeys([*PRICE_HISTORIES, DAM_LATEST], (ROW_ID, ZONE, TIMESTAMP, PRICE)),
    WEATHER: (ROW_ID, ZONE, TIMESTAMP, *WEATHER_MEASURES),
    DELIVERIES: ("file_id", ZONE, DATASET, "csv_text"),
    POLLS: ("poll_id", ZONE, DATASET, "payload"),
    REQUESTS: ("request_id", ZONE, "requested_at"),
    NETWORK_WEIGHTS: ("tensor_name", "row_no", "weights"),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the input directory."""
    return f"{data_dir}/{name}.parquet"


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Open the named tables. Fails on a missing column, or with the names of all missing tables."""
    dfs = run_together(
        spark, *(partial(_open, spark, data_dir, name) for name in names)
    )
    missing_paths = [
        get_table_path(data_dir, name) for name, df in zip(names, dfs) if df is None
    ]
    if missing_paths:
        raise InputError(f"Missing input tables: {', '.join(missing_paths)}")
    for name, df in zip(names, dfs):
        require_columns(df, REQUIRED_COLUMNS[name], name)
    return dfs


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single input table."""
    return read_tables(spark, data_dir, name)[0]


def map_and_union_tables(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` to each named table and union the results, with `table_name` as the first column."""
    dfs = read_tables(spark, data_dir, *names)
    transformed_dfs = (
        transform(df).select(lit(name).alias(TABLE_NAME), "*")
        for name, df in zip(names, dfs)
    )
    return reduce(DataFrame.unionByName, transformed_dfs)


def _open(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    if files.exists(spark, get_table_path(data_dir, name)):
        df = spark.read.parquet(get_table_path(data_dir, name))
        is_single_market = PRICE in REQUIRED_COLUMNS[name] and ZONE not in df.columns
        return _with_default_zone(df, name) if is_single_market else df
    if (
        name in _DATASET_BY_TABLE
        and (
            history := price_history_table(
                spark, f"{data_dir}/{_DATASET_BY_TABLE[name]}"
            )
        ).exists()
    ):
        return (
            history.read()
            .select(lit(0).cast("long").alias(ROW_ID), "*")
            .drop(CHANGE_TYPE)
        )
    return None


def _with_default_zone(df: DataFrame, name: str) -> DataFrame:
    """Assign zone 0. A missing `row_id` is replaced by a hash, a deterministic tiebreaker for duplicate timestamps."""
    require_columns(df, (TIMESTAMP, PRICE), name)
    # The optimizer would constant-fold a literal zone out of join conditions, resulting in nested loop joins.
    zone = xxhash64(TIMESTAMP) % 1
    return df.withColumns(
        {ZONE: zone}
        | ({} if ROW_ID in df.columns else {ROW_ID: xxhash64(TIMESTAMP, PRICE)})
    )

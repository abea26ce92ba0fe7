"""Head and tail previews of each series. Rows with a null price are included in the ranking."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit

from quarterwatt.columns import PRICE, TIMESTAMP, ZONE
from quarterwatt.operators.ends import (
    RANK,
    get_latest_prices,
    get_latest_versions,
    get_earliest_prices,
)
from quarterwatt.sources.tables import (
    ACTUALS,
    FORECASTS,
    PRICE_HISTORIES,
    map_and_union_tables,
    read_table,
)


def tail_mean(spark: SparkSession, data_dir: str, rows: int = 15) -> DataFrame:
    """Compute the mean, count and time range of each zone's latest forecasts."""
    latest_forecasts = get_latest_prices(read_table(spark, data_dir, FORECASTS), rows)
    return latest_forecasts.groupBy(ZONE).agg(
        count("*").cast("int").alias("row_count"),
        count(PRICE).cast("int").alias("price_count"),
        F.min(TIMESTAMP).alias("first_stamp"),
        F.max(TIMESTAMP).alias("last_stamp"),
        avg(PRICE).alias("mean_price"),
    )


def latest_n(spark: SparkSession, data_dir: str, rows: int = 48) -> DataFrame:
    """Return each zone's latest settled prices for display with a prediction. The latest has `recency` 1."""
    latest_prices = get_latest_prices(read_table(spark, data_dir, ACTUALS), rows)
    return latest_prices.select(ZONE, TIMESTAMP, col(RANK).alias("recency"), PRICE)


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per zone in each price history, even if its price is missing."""
    return map_and_union_tables(spark, data_dir, PRICE_HISTORIES, get_latest_versions)


def head_tail_preview(
    spark: SparkSession, data_dir: str, head_rows: int = 10, tail_rows: int = 5
) -> DataFrame:
    """Return each zone's earliest and latest forecasts, with their position in the full series."""
    table = read_table(spark, data_dir, FORECASTS)
    timestamp_counts = table.groupBy(ZONE).agg(
        count_distinct(TIMESTAMP).alias("stamps")
    )

    def build_section(name: str, df: DataFrame, position: Column) -> DataFrame:
        return df.select(
            ZONE,
            lit(name).alias("section"),
            TIMESTAMP,
            position.cast("long").alias("position"),
            PRICE,
        )

    head = build_section("head", get_earliest_prices(table, head_rows), col(RANK) - 1)
    tail = build_section(
        "tail",
        get_latest_prices(table, tail_rows).join(timestamp_counts, ZONE),
        col("stamps") - col(RANK),
    )
    return head.unionByName(tail)

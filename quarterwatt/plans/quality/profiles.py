"""Data profiling of the raw stored tables: row counts, missing values and distributions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnan,
    isnull,
    lit,
    stddev_samp,
    struct,
)

from quarterwatt.columns import PRICE, TIMESTAMP, TABLE_NAME, WEATHER_MEASURES, ZONE
from quarterwatt.functions.numbers import finite_or_null
from quarterwatt.operators.quantiles import approximate_quantiles, exact_description
from quarterwatt.sources.tables import (
    DAM_LATEST,
    PRICE_HISTORIES,
    WEATHER,
    map_and_union_tables,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, distinct timestamp count and time range per zone in each price history."""

    def summarize(table: DataFrame) -> DataFrame:
        return table.groupBy(ZONE).agg(
            lit(len(table.columns)).alias("column_count"),
            count("*").alias("row_count"),
            count_distinct(TIMESTAMP).alias("stamp_count"),
            F.min(TIMESTAMP).alias("first_stamp"),
            F.max(TIMESTAMP).alias("last_stamp"),
        )

    return map_and_union_tables(spark, data_dir, PRICE_HISTORIES, summarize)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and null or NaN count of each column in the price and weather tables."""

    def profile_column(name: str, dtype: str) -> Column:
        is_missing = (
            isnull(name) | isnan(name) if dtype in ("double", "float") else isnull(name)
        )
        return struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            count("*").alias("row_count"),
            count_if(is_missing).alias("missing_count"),
        )

    def profile_table(table: DataFrame) -> DataFrame:
        return _aggregate_to_rows(
            table, (profile_column(name, dtype) for name, dtype in table.dtypes)
        )

    return map_and_union_tables(
        spark, data_dir, [*PRICE_HISTORIES, DAM_LATEST, WEATHER], profile_table
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of finite prices per history and zone."""
    finite_price = finite_or_null(PRICE).alias("price")
    prices = map_and_union_tables(
        spark, data_dir, PRICE_HISTORIES, lambda table: table.select(ZONE, finite_price)
    )
    return exact_description(prices, [TABLE_NAME, ZONE], "price", QUARTILES)


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with approximate quartiles for each price and weather column across all zones."""

    def describe_column(name: str) -> Column:
        summary_aggs = _build_summary_aggs(
            col(name), "value", *approximate_quantiles(name, QUARTILES)
        )
        return struct(lit(name).alias("column_name"), *summary_aggs)

    def describe_table(table: DataFrame) -> DataFrame:
        measures = [
            name for name in (PRICE, *WEATHER_MEASURES) if name in table.columns
        ]
        finite_values = table.select(
            *(finite_or_null(name).alias(name) for name in measures)
        )
        return _aggregate_to_rows(finite_values, map(describe_column, measures))

    return map_and_union_tables(
        spark, data_dir, [*PRICE_HISTORIES, WEATHER], describe_table
    )


def _build_summary_aggs(
    value: Column, base_name: str, *quantiles: Column
) -> list[Column]:
    return [
        count(value).alias(f"{base_name}_count"),
        avg(value).alias(f"mean_{base_name}"),
        stddev_samp(value).alias(f"std_{base_name}"),
        F.min(value).alias(f"min_{base_name}"),
        *quantiles,
        F.max(value).alias(f"max_{base_name}"),
    ]


def _aggregate_to_rows(table: DataFrame, aggregates: Iterable[Column]) -> DataFrame:
    """Compute structs of aggregates in one pass, and return each as a row, even for an empty table."""
    return table.agg(array(*aggregates).alias("structs")).select(inline("structs"))

"""The forecast, actual and day-ahead price series used by every feature pipeline."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from quarterwatt.columns import (
    DAM_PRICE,
    DATASET,
    PRICE,
    PRICE_DATASETS,
    TIMESTAMP,
    TARGET_PRICE,
    WEATHER_MEASURES,
    ZONE,
)
from quarterwatt.functions.clock import (
    HOUR,
    MICROSECOND,
    QUARTER_HOUR,
    micros_since_bucket_start,
)
from quarterwatt.functions.numbers import finite_or_null
from quarterwatt.operators.asof import Lookup
from quarterwatt.operators.loads import get_partitioned_prices, prepare_asof_prices
from quarterwatt.operators.timeline import Timeline
from quarterwatt.operators.versions import (
    get_latest_prices,
    get_latest_values,
    upsert_rows,
)
from quarterwatt.sources.polls import get_last_published_prices
from quarterwatt.sources.tables import PRICE_HISTORIES, read_table, read_tables
from quarterwatt.storage.keyed_table import KeyedTable


@dataclass(frozen=True)
class Histories:
    """Series of (zone, timestamp, price) prepared for as-of joins, and the timeline used to join them."""

    forecast: DataFrame
    actual: DataFrame
    dam: DataFrame
    timeline: Timeline

    @classmethod
    def from_tables(
        cls, forecast: DataFrame, actual: DataFrame, dam: DataFrame
    ) -> "Histories":
        """Build from three raw price tables, which may contain duplicates and revisions."""
        timeline = Timeline.measure(forecast, actual, dam)
        return cls(
            *(prepare_asof_prices(df, timeline) for df in (forecast, actual, dam)),
            timeline
        )

    @classmethod
    def from_series(
        cls, forecast: DataFrame, actual: DataFrame, dam: DataFrame
    ) -> "Histories":
        """Build from three series that are already cleaned and cheap to scan."""
        return cls(forecast, actual, dam, Timeline.measure(forecast, actual, dam))

    @classmethod
    def from_stored(cls, tables: Mapping[str, KeyedTable]) -> "Histories":
        """Build from the current snapshots of the upserted `forecast`, `actual` and `dam` tables."""
        return cls.from_series(
            *(
                tables[name].read().select(ZONE, TIMESTAMP, PRICE)
                for name in PRICE_DATASETS
            )
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Histories":
        """Read the price history tables from `data_dir`."""
        return cls.from_tables(*read_tables(spark, data_dir, *PRICE_HISTORIES))


def read_series(
    spark: SparkSession, data_dir: str, name: str, overlap: int = 0
) -> tuple[DataFrame, Timeline]:
    """Read a price table and return its series from `get_partitioned_prices`, along with its timeline."""
    df = read_table(spark, data_dir, name)
    timeline = Timeline.measure(df)
    return get_partitioned_prices(df, timeline, overlap), timeline


def dam_lookup(dam_df: DataFrame) -> Lookup:
    """Return an as-of lookup of the day-ahead price as `dam_price`, with no staleness limit."""
    return Lookup(dam_df, {DAM_PRICE: PRICE})


def label_lookup(actual_df: DataFrame) -> Lookup:
    """Return an as-of lookup of the next quarter-hour's settled price, by shifting prices back 15 minutes.

    Using a lookup lets the label share the day-ahead join's shuffle instead of adding another.
    """
    aligned_df = actual_df.where(
        micros_since_bucket_start(TIMESTAMP, QUARTER_HOUR) == 0
    )
    return Lookup(
        aligned_df,
        {TARGET_PRICE: PRICE},
        delay=-QUARTER_HOUR,
        tolerance=QUARTER_HOUR - MICROSECOND,
    )


def weather_lookup(weather_df: DataFrame) -> Lookup:
    """Return an as-of lookup of the weather forecast and its `weather_time`, with a one-hour tolerance."""
    column_mapping = {"weather_time": TIMESTAMP} | {
        name: name for name in WEATHER_MEASURES
    }
    return Lookup(
        get_latest_values(weather_df, WEATHER_MEASURES), column_mapping, tolerance=HOUR
    )


def get_latest_valid_dam(dam_latest_df: DataFrame) -> DataFrame:
    """Return the most recently loaded finite day-ahead price for each zone and timestamp."""
    return get_latest_prices(dam_latest_df.where(isnotnull(finite_or_null(PRICE))))


def upsert_dam_history(
    dam_history_df: DataFrame, dam_latest_df: DataFrame
) -> DataFrame:
    """Upsert the latest valid day-ahead prices into the deduplicated day-ahead history."""
    return upsert_rows(
        get_latest_prices(dam_history_df), get_latest_valid_dam(dam_latest_df)
    )


def get_price_updates(records_df: DataFrame, dam_latest_df: DataFrame) -> DataFrame:
    """Return the rows to upsert, tagged by `dataset`: the last published feed prices and latest day-ahead prices."""
    published_df = get_last_published_prices(records_df.where(isnull("reason")))
    return published_df.unionByName(
        get_latest_valid_dam(dam_latest_df).withColumn(DATASET, lit("dam"))
    )


def select_dataset_series(prices_df: DataFrame, dataset: str) -> DataFrame:
    """Select the (zone, timestamp, price) series of one dataset from a multi-dataset table."""
    return prices_df.where(col(DATASET) == dataset).select(ZONE, TIMESTAMP, PRICE)

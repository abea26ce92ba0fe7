"""Data quality reports on duplicates, gaps and incomplete rows, which would otherwise silently distort features."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    struct,
)

from quarterwatt.columns import (
    DAM_PRICE,
    FORECAST_PRICE,
    PRICE,
    ROW_ID,
    TIMESTAMP,
    TABLE_NAME,
    TARGET_PRICE,
    ZONE,
)
from quarterwatt.features.histories import Histories
from quarterwatt.features.minute import ROLLING_STD, build_labelled_minute_rows
from quarterwatt.functions.clock import (
    MINUTE,
    QUARTER_HOUR,
    STORED_CALENDAR_FIELDS,
    calendar_columns,
    floor_time,
    micros_between,
    count_whole_intervals,
)
from quarterwatt.functions.numbers import all_not_null, finite_or_null
from quarterwatt.operators.timeline import Timeline
from quarterwatt.operators.versions import (
    deduplicate_mostly_unique,
    get_timestamped_versions,
)
from quarterwatt.sources.tables import (
    ACTUALS,
    DAM_HISTORY,
    FORECASTS,
    PRICE_HISTORIES,
    map_and_union_tables,
    read_table,
    read_tables,
)

CADENCES = {FORECASTS: MINUTE, ACTUALS: QUARTER_HOUR, DAM_HISTORY: QUARTER_HOUR}


def duplicate_stamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate timestamps in each price history and the version that deduplication keeps."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        grouped_by_timestamp = get_timestamped_versions(df).groupBy(ZONE, TIMESTAMP)
        return grouped_by_timestamp.agg(
            count("*").alias("row_count"),
            count_distinct(ROW_ID).alias("versions"),
            F.min(PRICE).alias("min_price"),
            F.max(PRICE).alias("max_price"),
            F.max(ROW_ID).alias("kept_row_id"),
            max_by(PRICE, ROW_ID).alias("kept_price"),
        ).where(col("row_count") > 1)

    return map_and_union_tables(spark, data_dir, PRICE_HISTORIES, find_duplicates)


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gaps in each price history: consecutive timestamps at least twice the cadence apart."""
    tables = read_tables(spark, data_dir, *CADENCES)
    timeline = Timeline.measure(*tables)
    reports = (
        find_gaps(table, cadence, timeline).select(lit(name).alias(TABLE_NAME), "*")
        for table, (name, cadence) in zip(tables, CADENCES.items())
    )
    return reduce(DataFrame.unionByName, reports)


def find_gaps(df: DataFrame, cadence: timedelta, timeline: Timeline) -> DataFrame:
    """Find the gaps in one table.

    No gap fits inside a time bucket of twice the cadence, so only each bucket's first and last timestamps are sorted.
    """
    buckets_df = (
        df.where(isnotnull(TIMESTAMP))
        .groupBy(ZONE, floor_time(TIMESTAMP, 2 * cadence))
        .agg(F.min(TIMESTAMP).alias(TIMESTAMP), F.max(TIMESTAMP).alias("last_stamp"))
        .select(ZONE, TIMESTAMP, "last_stamp")
    )
    missing_steps = (
        count_whole_intervals(micros_between("gap_start", TIMESTAMP), cadence) - 1
    )
    return (
        timeline.look_back(
            buckets_df, 1, {"gap_start": lag("last_stamp").over(timeline.window)}
        )
        .select(
            ZONE,
            "gap_start",
            col(TIMESTAMP).alias("gap_end"),
            missing_steps.alias("missing_steps"),
        )
        .where(col("missing_steps") > 0)
    )


def timestamp_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every forecast history row version with its date and time fields recomputed from the timestamp.

    `repaired` flags the rows whose stored fields were null or wrong, for instance in local time.
    """
    derived_columns = calendar_columns(TIMESTAMP, *STORED_CALENDAR_FIELDS)
    fields_match = struct(*STORED_CALENDAR_FIELDS) == struct(
        *(column.alias(name) for name, column in derived_columns.items())
    )
    forecasts_df = read_table(spark, data_dir, FORECASTS)
    timestamped_df = forecasts_df.where(isnotnull(TIMESTAMP))
    versions_df = timestamped_df.select(
        ROW_ID,
        ZONE,
        TIMESTAMP,
        finite_or_null(PRICE).alias(PRICE),
        (~fields_match).alias("repaired"),
    )
    deduplicated_df = deduplicate_mostly_unique(
        versions_df,
        [ROW_ID],
        forecasts_df.count(),
        lambda df, keys: df.dropDuplicates(keys),
    )
    return deduplicated_df.withColumns(derived_columns).select(
        ROW_ID, ZONE, TIMESTAMP, *STORED_CALENDAR_FIELDS, PRICE, "repaired"
    )


def incomplete_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the forecasts excluded from training, per zone and reason. A row may count under several reasons."""
    required_columns = {
        "no_price": FORECAST_PRICE,
        "no_label": TARGET_PRICE,
        "no_dam": DAM_PRICE,
        "short_history": ROLLING_STD,
    }
    grouped_by_zone = build_labelled_minute_rows(
        Histories.read(spark, data_dir)
    ).groupBy(ZONE)
    return grouped_by_zone.agg(
        count("*").alias("forecast_rows"),
        *(
            count_if(isnull(column)).alias(reason)
            for reason, column in required_columns.items()
        ),
        count_if(all_not_null(required_columns.values())).alias("complete_rows"),
    )

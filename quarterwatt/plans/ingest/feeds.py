"""Jobs that parse live feed responses into tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    isnotnull,
    max_by,
    row_number,
    when,
)

from quarterwatt.columns import DATASET, PRICE, TIMESTAMP, ZONE
from quarterwatt.functions.clock import STORED_CALENDAR_FIELDS, calendar_columns
from quarterwatt.operators.versions import deduplicate_by_precedence
from quarterwatt.sources.polls import (
    explode_results,
    parse_polls,
    read_polls,
    with_results,
)
from quarterwatt.sources.rest import (
    DEFAULT_LIMIT,
    DEFAULT_TIMEOUT_SECONDS,
    FEED_FORMAT,
    register_feed_source,
)
from quarterwatt.sources.tables import POLLS, read_table
from quarterwatt.storage.workspace import make_scratch_folder

SNAPSHOT_RECORDS = 10


def json_records_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten recorded responses to one row per record. Polls are deduplicated and invalid fields become null."""
    records_df = parse_polls(read_polls(spark, data_dir)).where(isnotnull("position"))
    return records_df.select(
        "poll_id", "position", ZONE, DATASET, TIMESTAMP, PRICE
    ).distinct()


def feed_snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten newest records from each zone's latest non-empty forecast and live-actual responses."""
    non_empty_poll_id = when(array_size("results") > 0, col("poll_id"))
    latest_polls_df = (
        with_results(read_polls(spark, data_dir, "forecast", "actual_live"))
        .groupBy(ZONE, DATASET)
        .agg(
            F.max(non_empty_poll_id).alias("poll_id"),
            max_by("results", non_empty_poll_id).alias("results"),
        )
    )
    recency_window = Window.partitionBy(ZONE, DATASET).orderBy(
        desc(TIMESTAMP), "position"
    )
    return (
        explode_results(latest_polls_df)
        .where(isnotnull(TIMESTAMP))
        .withColumn("position", row_number().over(recency_window) - 1)
        .where(col("position") < SNAPSHOT_RECORDS)
        .withColumns(calendar_columns(TIMESTAMP, *STORED_CALENDAR_FIELDS))
        .select(
            ZONE,
            DATASET,
            "position",
            "poll_id",
            TIMESTAMP,
            *STORED_CALENDAR_FIELDS,
            PRICE
        )
    )


def rest_feed_scan(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Request the latest records from each zone's feeds once. A failed request yields one row with `ok` false.

    The feed is replayed: each request returns the latest recorded poll for its zone and dataset.
    """
    recording_path = make_scratch_folder(spark, "recording")
    deduplicate_by_precedence(
        read_table(spark, data_dir, POLLS), [ZONE, DATASET], "poll_id"
    ).write.mode("append").parquet(recording_path)
    register_feed_source(spark)
    reader = spark.read.format(FEED_FORMAT).options(
        limit=limit, timeout=DEFAULT_TIMEOUT_SECONDS
    )
    responses_df = reader.options(transport="replay", recording=recording_path).load()
    records_df = explode_results(
        with_results(responses_df).withColumn("results", F.slice("results", 1, limit))
    )
    records_df = records_df.withColumn("ok", isnotnull("position")).fillna(
        {"position": 0}
    )
    return records_df.select(ZONE, DATASET, "position", "ok", TIMESTAMP, PRICE)

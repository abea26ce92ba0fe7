"""Data quality checks for the live price feed and the weather forecasts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    inline,
    isnull,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from quarterwatt.cluster import spread
from quarterwatt.columns import DATASET, PRICE, TIMESTAMP, WEATHER_MEASURES, ZONE
from quarterwatt.functions.clock import SECOND, to_micros, micros_between
from quarterwatt.operators.versions import get_latest_values
from quarterwatt.sources.polls import (
    first_published_precedence,
    last_published_precedence,
    parse_polls,
    read_polls,
)
from quarterwatt.sources.tables import POLLS, WEATHER, read_table
from quarterwatt.validation import require_columns


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per zone and dataset, the number of polls with no valid record and the data freshness of the rest.

    Freshness is the age of a poll's latest price, so a feed that responds with stale data shows a large age.
    Duplicate polls are counted once.
    """
    polls = read_table(spark, data_dir, POLLS)
    require_columns(polls, ["polled_at"], POLLS)
    records = parse_polls(spread(polls))
    valid_timestamp = when(isnull("reason"), col(TIMESTAMP))
    per_poll = records.groupBy(ZONE, DATASET, "poll_id", "polled_at").agg(
        F.max(valid_timestamp).alias("newest")
    )
    age_seconds = micros_between("newest", "polled_at") / to_micros(SECOND)
    return per_poll.groupBy(ZONE, DATASET).agg(
        count("*").alias("polls"),
        count_if(isnull("newest")).alias("unusable_polls"),
        avg(age_seconds).alias("mean_age_seconds"),
        F.max(age_seconds).alias("max_age_seconds"),
        F.max("newest").alias("newest_stamp"),
    )


def feed_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and size of price revisions between first and last publication, per zone and dataset.

    Models are trained on revised prices but served first-published ones, so this measures training-serving skew.
    """
    records = parse_polls(read_polls(spark, data_dir)).where(isnull("reason"))
    first_price = max_by(PRICE, first_published_precedence())
    last_price = max_by(PRICE, last_published_precedence())
    per_timestamp = records.groupBy(ZONE, DATASET, TIMESTAMP).agg(
        F.abs(last_price - first_price).alias("moved")
    )
    revision = nullif("moved", lit(0.0))
    return per_timestamp.groupBy(ZONE, DATASET).agg(
        count("*").alias("stamps"),
        count(revision).alias("revised_stamps"),
        avg(revision).alias("mean_revision"),
        F.max(revision).alias("max_revision"),
    )


def weather_measure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the weather measures in each zone that are constant or duplicate an earlier measure.

    Such measures add no information and should be excluded from models. A measure is a duplicate if it
    is not constant and equals the other measure on every row where it is itself non-null.
    """
    weather = get_latest_values(read_table(spark, data_dir, WEATHER), WEATHER_MEASURES)

    def build_measure_check(index: int, name: str) -> Column:
        varies = F.min(name) < F.max(name)
        duplicate_matches = [
            when(varies & bool_and(isnull(name) | equal_null(name, other)), other)
            for other in WEATHER_MEASURES[:index]
        ]
        return struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            (~varies).alias("is_constant"),
            coalesce(*duplicate_matches, lit(None).cast("string")).alias("copy_of"),
        )

    checks = array(
        *(
            build_measure_check(index, name)
            for index, name in enumerate(WEATHER_MEASURES)
        )
    )
    return (
        weather.groupBy(ZONE)
        .agg(checks.alias("verdicts"))
        .select(ZONE, inline("verdicts"))
    )

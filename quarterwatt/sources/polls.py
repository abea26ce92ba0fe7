"""Parse live feed responses: JSON payloads that contain the latest records of one series."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    concat,
    from_json,
    isnotnull,
    isnull,
    lit,
    md5,
    posexplode_outer,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)

from quarterwatt.cluster import spread
from quarterwatt.columns import DATASET, PRICE, TIMESTAMP, ZONE
from quarterwatt.functions.numbers import finite_or_null
from quarterwatt.functions.parsing import parse_timestamp
from quarterwatt.operators.versions import (
    deduplicate_mostly_unique,
    deduplicate_by_precedence,
)
from quarterwatt.sources.tables import POLLS, REQUIRED_COLUMNS, read_table

POLL_SCHEMA = "poll_id bigint, zone_id bigint, dataset string, payload string"
RECORD_SCHEMA = "struct<datetime: string, imbalanceprice: double>"

UNREADABLE_PAYLOAD = "unreadable payload"
NO_RECORDS = "no records"
INVALID_TIMESTAMP = "invalid stamp"
INVALID_PRICE = "invalid price"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_polls(spark: SparkSession, data_dir: str, *datasets: str) -> DataFrame:
    """Read the recorded polls for the given datasets, or for all datasets if none are given."""
    polls_df = read_table(spark, data_dir, POLLS).select(*REQUIRED_COLUMNS[POLLS])
    return spread(
        polls_df.where(col(DATASET).isin(*datasets)) if datasets else polls_df
    )


def with_results(polls_df: DataFrame) -> DataFrame:
    """Add the parsed `results` array, which is null unless the payload is a single JSON object containing it.

    A field of the wrong type or an element that is not an object becomes null without affecting the
    rest. The rare payloads with non-object elements are parsed a second time, element by element.
    """
    # Mask escaped quotes so that a string element containing JSON is not parsed as an object.
    masked_payload = regexp_replace("payload", r'\\(["\\]|u0022)', "_")
    fallback_results = transform(
        _parse_results(masked_payload, "string"),
        lambda element: from_json(element, RECORD_SCHEMA),
    )
    results = coalesce(_parse_results(col("payload"), RECORD_SCHEMA), fallback_results)
    return polls_df.withColumn(
        "results", when(_is_single_json_object(col("payload")), results)
    )


def explode_results(polls_df: DataFrame) -> DataFrame:
    """Explode `results` into one row per element. A poll with no elements yields one row with a null `position`.

    `reason` is null for records with a valid timestamp and price. Otherwise it describes the error, and
    `detail` holds the record as JSON.
    """
    passthrough_columns = [
        name for name in polls_df.columns if name not in ("payload", "results")
    ]
    reason = (
        when(col("_unreadable"), UNREADABLE_PAYLOAD)
        .when(isnull("position"), NO_RECORDS)
        .when(isnull(TIMESTAMP), INVALID_TIMESTAMP)
        .when(isnull(PRICE), INVALID_PRICE)
    )
    return (
        polls_df.withColumn("_unreadable", isnull("results"))
        .select(
            *passthrough_columns,
            "_unreadable",
            posexplode_outer("results").alias("position", "_record"),
        )
        .withColumns(
            {
                TIMESTAMP: parse_timestamp("_record.datetime"),
                PRICE: finite_or_null("_record.imbalanceprice"),
            }
        )
        .withColumn("reason", reason)
        .select(
            *passthrough_columns,
            "position",
            TIMESTAMP,
            PRICE,
            "reason",
            when(isnotnull("reason"), to_json("_record")).alias("detail"),
        )
    )


def parse_polls(polls_df: DataFrame) -> DataFrame:
    """Parse poll payloads into records. See `explode_results` for the output format."""
    return explode_results(with_results(polls_df))


def first_published_precedence() -> Column:
    """Return a deduplication precedence that prefers the earliest poll, then its first element."""
    return struct(bitwise_not("poll_id"), bitwise_not("position"))


def last_published_precedence() -> Column:
    """Return a deduplication precedence that prefers the latest poll, then its first element."""
    return struct("poll_id", bitwise_not("position"))


def get_last_published_prices(records: DataFrame) -> DataFrame:
    """Deduplicate stored records to the last published price per zone, dataset and timestamp."""
    return _deduplicate_prices(records, last_published_precedence())


def get_first_published_prices(records: DataFrame) -> DataFrame:
    """Deduplicate stored records to the first published price per zone, dataset and timestamp."""
    return _deduplicate_prices(records, first_published_precedence())


def _deduplicate_prices(records: DataFrame, precedence: Column) -> DataFrame:
    keys = [ZONE, DATASET, TIMESTAMP]
    versions_df = records.select(*keys, PRICE, "poll_id", "position")
    return deduplicate_mostly_unique(
        versions_df,
        keys,
        versions_df.count(),
        partial(deduplicate_by_precedence, precedence=precedence),
    ).select(*keys, PRICE)


def _parse_results(payload: Column, element_type: str) -> Column:
    return from_json(payload, f"results array<{element_type}>", _STRICT_JSON_OPTIONS)[
        "results"
    ]


def _is_single_json_object(payload: Column) -> Column:
    """Check that the payload is exactly one JSON object.

    `from_json` ignores trailing text, so the payload is wrapped in an array with a sentinel it cannot contain.
    """
    sentinel = md5(payload)
    wrapped_payload = concat(lit("["), payload, lit(',"'), sentinel, lit('"]'))
    elements = from_json(wrapped_payload, "array<string>", _STRICT_JSON_OPTIONS)
    return payload.rlike(r"^\s*\{") & (F.slice(elements, 2, 2) == array(sentinel))

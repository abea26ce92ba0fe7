"""Deduplication and upserts for rows with duplicates and revisions."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, max_by, spark_partition_id

from quarterwatt.cluster import task_count, task_rows
from quarterwatt.columns import PRICE, ROW_ID, TIMESTAMP, ZONE
from quarterwatt.functions.numbers import finite_or_null

_SAMPLES_PER_TASK = 50
_SOURCE = "_source"


def deduplicate_by_precedence(
    rows: DataFrame, keys: Sequence[str], precedence: Column | str
) -> DataFrame:
    """Return the row with the highest precedence for each key. Tied rows must be exact duplicates.

    This uses an aggregate rather than a window, so partial aggregation reduces each task's
    duplicates of a key to one row before the shuffle, however many there are.
    """
    value_aggs = [
        max_by(name, precedence).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*value_aggs).select(rows.columns)


def deduplicate_mostly_unique(
    rows: DataFrame,
    keys: Sequence[str],
    row_count: int,
    deduplicate: Callable[[DataFrame, list], DataFrame],
) -> DataFrame:
    """Deduplicate stored rows whose keys are mostly unique.

    `deduplicate` must keep one row per value of the keys it is given. `row_count` is an upper bound on the input size.

    With mostly unique keys, partial aggregation saves nothing and holds a whole input split in memory, so
    large inputs are first repartitioned by key into as many partitions as their size requires. If a hot key
    alone would fill a task, rows are deduplicated per source partition before the global deduplication.
    """
    max_task_rows = task_rows(rows.sparkSession)
    if row_count <= max_task_rows:
        return deduplicate(rows, list(keys))
    num_partitions = task_count(
        rows.sparkSession, row_count, least=1, most=max_task_rows
    )
    sample_counts_df = (
        rows.select(*keys)
        .sample(min(1.0, _SAMPLES_PER_TASK / max_task_rows), seed=0)
        .groupBy(*keys)
        .count()
    )
    if not sample_counts_df.where(col("count") >= _SAMPLES_PER_TASK).isEmpty():
        salted_df = rows.withColumn(_SOURCE, spark_partition_id()).repartition(
            num_partitions, *keys, _SOURCE
        )
        rows = deduplicate(salted_df, [*keys, _SOURCE]).drop(_SOURCE)
    return deduplicate(rows.repartition(num_partitions, *keys), list(keys))


def get_timestamped_versions(
    table: DataFrame,
    value_columns: Sequence[str] = (PRICE,),
    keys: Sequence[str] = (ZONE,),
) -> DataFrame:
    """Return all row versions with a non-null timestamp, replacing non-finite values with null."""
    return table.where(isnotnull(TIMESTAMP)).select(
        *keys,
        TIMESTAMP,
        ROW_ID,
        *(finite_or_null(name).alias(name) for name in value_columns)
    )


def get_latest_values(table: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stored table to one row per zone and timestamp, keeping the latest load."""
    keep_latest = partial(deduplicate_by_precedence, precedence=ROW_ID)
    return deduplicate_mostly_unique(
        get_timestamped_versions(table, value_columns),
        [ZONE, TIMESTAMP],
        table.count(),
        keep_latest,
    ).drop(ROW_ID)


def get_latest_prices(table: DataFrame, name: str = PRICE) -> DataFrame:
    """Return the latest price per zone and timestamp, with the price column renamed to `name`."""
    return get_latest_values(table, [PRICE]).withColumnRenamed(PRICE, name)


def upsert_rows(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str] = (ZONE, TIMESTAMP),
) -> DataFrame:
    """Return all incoming rows, plus the stored rows with no matching incoming key."""
    return stored_df.join(
        incoming_df.select(*keys), list(keys), "left_anti"
    ).unionByName(incoming_df)

"""Shared DataFrame helpers. To tolerate skew, none of them requires all rows of a key to be in one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from quarterwatt.storage.workspace import materialize

MAX_BROADCAST_BYTES = 32 << 20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def broadcast_if_small(
    materialized_df: DataFrame, row_bytes: Column | int = 64
) -> DataFrame:
    """Add a broadcast hint if the estimated size fits, to avoid shuffling the texts on the other side of the join.

    A DataFrame larger than MAX_BROADCAST_BYTES gets a sort-merge join hint instead.
    """
    estimated_bytes = (
        materialized_df.agg(F.sum(lit(row_bytes).cast("long"))).first()[0] or 0
    )
    return (
        broadcast(materialized_df)
        if estimated_bytes <= MAX_BROADCAST_BYTES
        else materialized_df.hint("merge")
    )


def partition_count(
    spark: SparkSession, total_size: int = 0, max_partition_size: int = 1
) -> int:
    """Return the session's shuffle partition count, increased if needed to stay within `max_partition_size`."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_size / max_partition_size),
    )


def with_duplicate_groups(
    rows: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Add the smallest id (`first_id`) and row count (`copies`) of each group of rows with equal, non-null keys.

    The aggregation and join are salted, so even a heavily skewed key is spread across many tasks.
    """
    salted_df = rows.withColumn(
        "_salt", pmod(xxhash64(id_column), lit(partition_count(rows.sparkSession)))
    )
    partial_aggs = salted_df.groupBy(*keys, "_salt").agg(
        F.min(id_column).alias("first_id"), count("*").alias("copies")
    )
    key_window = Window.partitionBy(*keys)
    totals = partial_aggs.withColumns(
        {
            "first_id": F.min("first_id").over(key_window),
            "copies": F.sum("copies").over(key_window),
        }
    )
    return salted_df.join(totals, [*keys, "_salt"]).drop("_salt")


def with_prefix_sum(
    rows: DataFrame,
    output_column: str,
    amount: Column,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add `output_column`, the exclusive prefix sum of `amount` over rows with the same non-null keys.

    `bucket` must be non-decreasing along `order_by`. Buckets are summed independently, and only their
    totals are combined. The input is scanned twice, so it should be materialized or cheap to recompute.
    """
    rows = rows.withColumn("_stretch", bucket)
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        rows.groupBy(*keys, "_stretch")
        .agg(F.sum(amount).alias("_base"))
        .withColumn("_base", coalesce(F.sum("_base").over(preceding_buckets), lit(0)))
    )
    running_window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("_base") + F.sum(amount).over(running_window) - amount
    return (
        rows.join(bucket_offsets, [*keys, "_stretch"])
        .withColumn(output_column, prefix_sum)
        .drop("_stretch", "_base")
    )


def hash_range_bucket(spark: SparkSession, hash_value: Column) -> Column:
    """Map a 64-bit hash to equal-width, order-preserving range buckets, a few per shuffle partition."""
    return shiftright(hash_value, 63 - partition_count(spark).bit_length())


def balanced_sample(
    labelled_df: DataFrame, id_column: str, label_column: str, rows: int, seed: int
) -> DataFrame:
    """Return a deterministic stratified sample of at most `rows` ids, balanced as far as label counts allow.

    The result has the id, the label, `label_rows` (the label's input row count) and the sampling key
    `draw`. Taking the rows with the lowest `draw` gives a smaller sample that is also balanced.
    """
    labelled_df = labelled_df.select(id_column, label_column).dropna()
    label_counts = store(
        labelled_df.groupBy(label_column).agg(count("*").alias("label_rows"))
    )
    uniform = shiftrightunsigned(xxhash64(id_column, lit(seed)), 11) / float(1 << 53)
    keyed_df = labelled_df.join(
        broadcast_if_small(label_counts), label_column
    ).withColumn("draw", uniform * col("label_rows"))
    return store(
        keyed_df.where(col("draw") < 2 * rows)
        .orderBy("draw", id_column)
        .limit(rows)
        .distinct()
    )

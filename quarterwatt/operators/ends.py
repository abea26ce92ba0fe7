"""Select the latest and earliest rows of each series without shuffling the full series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, dense_rank, desc, spark_partition_id, struct

from quarterwatt.columns import PRICE, ROW_ID, TIMESTAMP, ZONE
from quarterwatt.operators.versions import (
    get_timestamped_versions,
    deduplicate_by_precedence,
)

RANK = "rank"


def top_n_per_zone(df: DataFrame, n: int, order_by: Column) -> DataFrame:
    """Return each zone's rows for the first `n` distinct values of `order_by`, with a 1-based dense `rank`.

    Spark applies the limit in each task before the shuffle, so a large zone is never moved in full to one task.
    """
    ranked_df = df.withColumn(
        RANK, dense_rank().over(Window.partitionBy(ZONE).orderBy(order_by))
    )
    return ranked_df.where(col(RANK) <= n)


def get_latest_prices(table: DataFrame, n: int) -> DataFrame:
    """Return the prices at each zone's `n` latest timestamps in a stored price table; the latest has `rank` 1."""
    return _prefilter_top_prices(table, n, desc(TIMESTAMP))


def get_earliest_prices(table: DataFrame, n: int) -> DataFrame:
    """Return the prices at each zone's `n` earliest timestamps in a stored price table; the earliest has `rank` 1."""
    return _prefilter_top_prices(table, n, asc(TIMESTAMP))


def get_latest_versions(table: DataFrame, keys: Sequence[str] = (ZONE,)) -> DataFrame:
    """Return the latest version of each key's latest timestamp, even if its price is null. Supports streaming input."""
    latest = F.max(struct(TIMESTAMP, ROW_ID, PRICE)).alias("newest")
    return (
        get_timestamped_versions(table, keys=keys)
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, "newest.*")
    )


def _prefilter_top_prices(table: DataFrame, n: int, order_by: Column) -> DataFrame:
    """Return the deduplicated prices at each zone's top `n` timestamps, prefiltering each input partition.

    A timestamp in its zone's top `n` is also in the top `n` of every partition that contains it, so all
    other rows can be dropped early.
    """
    partition_window = Window.partitionBy(ZONE, "_split").orderBy(order_by)
    candidates_df = (
        get_timestamped_versions(table)
        .withColumn("_split", spark_partition_id())
        .withColumn(RANK, dense_rank().over(partition_window))
        .where(col(RANK) <= n)
    )
    return top_n_per_zone(
        deduplicate_by_precedence(
            get_timestamped_versions(candidates_df), [ZONE, TIMESTAMP], ROW_ID
        ).drop(ROW_ID),
        n,
        order_by,
    )

"""Prepare stored price tables for window operations on a timeline.

Deduplicating timestamps with an aggregation costs an extra shuffle. That pays off when a timestamp is a
hot key, because partial aggregation collapses its duplicates before the shuffle. When the timeline's
counts show no hot key, the latest version is selected using the sort that the windows already require.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, lead

from quarterwatt.columns import PRICE, ROW_ID, TIMESTAMP
from quarterwatt.operators.timeline import VERSION, Timeline
from quarterwatt.operators.versions import get_latest_prices, get_timestamped_versions


def get_partitioned_prices(
    prices_df: DataFrame, timeline: Timeline, overlap: int = 0
) -> DataFrame:
    """Return the same rows as `get_latest_prices`, partitioned for the timeline's windows.

    The timeline must have been measured on `prices_df`. If a `look_back` directly follows, pass its
    depth as `overlap` to avoid a second shuffle.
    """
    partitioned_df = timeline.split(prepare_asof_prices(prices_df, timeline), overlap)
    if VERSION not in partitioned_df.columns:
        return partitioned_df
    flagged_df = partitioned_df.withColumn(
        "_latest", is_last_for_timestamp(timeline.window.orderBy(TIMESTAMP, VERSION))
    )
    return flagged_df.where("_latest").drop("_latest", VERSION)


def prepare_asof_prices(
    prices_df: DataFrame, timeline: Timeline, output_col: str = PRICE
) -> DataFrame:
    """Prepare a price table for either side of an as-of join, which selects the latest versions.

    The timeline must have been measured on `prices_df`.
    """
    if timeline.has_hot_value:
        return get_latest_prices(prices_df, output_col)
    return get_timestamped_versions(prices_df).withColumnsRenamed(
        {ROW_ID: VERSION, PRICE: output_col}
    )


def is_last_for_timestamp(window: WindowSpec) -> Column:
    """Return whether each row is the last one with its timestamp in the ordered window."""
    return ~lead(TIMESTAMP).over(window).eqNullSafe(col(TIMESTAMP))

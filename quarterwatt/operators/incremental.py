"""Find the part of the history affected by a change, so that only that part is read and recomputed.

The unit of work is a block: one zone's rows for one hour. Lags are row-based, so a change can propagate
across time gaps of any length. The affected range is computed from a table of row counts per block,
which has at most 8,784 rows per zone and year regardless of how often the zone publishes.
"""

import math
import operator
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    timestamp_micros,
    when,
)

from quarterwatt.columns import TIMESTAMP, ZONE
from quarterwatt.functions.clock import (
    DAY,
    HOUR,
    bucket_number,
    floor_time,
    to_micros,
    utc_minute,
)
from quarterwatt.storage.workspace import materialize

BLOCK_START = "block_start"

# Scopes of up to this many blocks (a few megabytes) are broadcast. Larger ones are materialized and joined.
MAX_BROADCAST_BLOCKS = 100_000
_MAX_DAY_RANGES = 8
_FIRST_DAY, _LAST_DAY = "first_day", "last_day"


def blocks_of(
    rows: DataFrame, stamp: Column | str = TIMESTAMP, span: timedelta = HOUR
) -> DataFrame:
    """Return the distinct blocks that contain the rows' timestamps."""
    return rows.select(ZONE, floor_time(stamp, span).alias(BLOCK_START)).distinct()


def count_minutes_per_block(rows: DataFrame, name: str) -> DataFrame:
    """Count the minutes that have at least one row in each block.

    This is a lower bound on the number of distinct timestamps, so a lookback or lookahead based on it
    is never too short. Unlike a distinct count, it is partially aggregated before the shuffle.
    """
    minute_bit = call_function("shiftleft", lit(1).cast("long"), utc_minute(TIMESTAMP))
    return (
        rows.where(isnotnull(TIMESTAMP))
        .groupBy(ZONE, floor_time(TIMESTAMP, HOUR).alias(BLOCK_START))
        .agg(bit_count(bit_or(minute_bit)).alias(name))
    )


def flag_following_blocks(
    blocks: DataFrame, marker_col: str, size: str, rows: int, name: str
) -> DataFrame:
    """Flag the blocks where `marker_col` is true and the later blocks that contain the next `rows` rows."""
    return _flag_blocks_in_range(
        blocks,
        Window.partitionBy(ZONE).orderBy(BLOCK_START),
        marker_col,
        size,
        rows,
        name,
    )


def flag_preceding_blocks(
    blocks: DataFrame, marker_col: str, size: str, rows: int, name: str
) -> DataFrame:
    """Flag the blocks where `marker_col` is true and the earlier blocks that contain the previous `rows` rows."""
    return _flag_blocks_in_range(
        blocks,
        Window.partitionBy(ZONE).orderBy(desc(BLOCK_START)),
        marker_col,
        size,
        rows,
        name,
    )


def _flag_blocks_in_range(
    blocks: DataFrame,
    window: WindowSpec,
    marker_col: str,
    size: str,
    rows: int,
    name: str,
) -> DataFrame:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    block_size = coalesce(size, lit(0))
    total_at_last_marker = F.max(when(col(marker_col), col("_passed"))).over(
        running_window
    )
    rows_since_marker = col("_passed") - block_size - total_at_last_marker
    cumulative_df = blocks.withColumn("_passed", F.sum(block_size).over(running_window))
    return cumulative_df.withColumn(
        name, coalesce(rows_since_marker < rows, lit(False))
    ).drop("_passed")


@dataclass(frozen=True)
class Scope:
    """A set of blocks and a few day ranges that cover them, used to prune scans."""

    blocks: DataFrame
    day_ranges: tuple[tuple[float, float], ...]
    span: timedelta = HOUR

    @classmethod
    def of(cls, blocks: DataFrame, span: timedelta = HOUR) -> "Scope":
        """Build a scope by materializing the blocks and computing the calendar day ranges that cover them."""
        day = bucket_number(BLOCK_START, DAY)
        return cls(
            *_materialize_with_day_ranges(
                blocks.withColumns({_FIRST_DAY: day, _LAST_DAY: day})
            ),
            span,
        )

    def where(self, condition: Column) -> "Scope":
        """Return a scope restricted to the blocks that satisfy `condition`."""
        return replace(self, blocks=self.blocks.where(condition))

    def covers(self, value: Column, day_start: Callable[[int], Column] = lit) -> Column:
        """Build a predicate that checks whether `value` is in one of the day ranges. Supports Parquet pushdown."""

        def is_on_or_after(day: float) -> Column:
            return value >= day_start(int(day)) if math.isfinite(day) else lit(day < 0)

        range_predicates = (
            is_on_or_after(first) & ~is_on_or_after(last + 1)
            for first, last in self.day_ranges
        )
        return reduce(operator.or_, range_predicates, lit(False))

    def narrow(self, rows: DataFrame, stamp: str = TIMESTAMP) -> DataFrame:
        """Filter to the rows whose timestamp falls within the scope."""
        pruned_df = rows.where(
            self.covers(
                col(stamp), lambda day: timestamp_micros(lit(day * to_micros(DAY)))
            )
        )
        return self._members(pruned_df, stamp).select(rows.columns)

    def _members(self, rows: DataFrame, stamp: str) -> DataFrame:
        keyed_df = rows.withColumn(BLOCK_START, floor_time(stamp, self.span))
        return keyed_df.join(
            self.blocks.select(ZONE, BLOCK_START), [ZONE, BLOCK_START], "left_semi"
        )


class _DayRangeScope(Scope):
    """A scope with one day range per zone, which may be unbounded on either side."""

    def _members(self, rows: DataFrame, stamp: str) -> DataFrame:
        ranges_df = self.blocks.select(col(ZONE).alias("_zone"), _FIRST_DAY, _LAST_DAY)
        is_in_range = bucket_number(stamp, DAY).between(col(_FIRST_DAY), col(_LAST_DAY))
        return rows.join(
            ranges_df, (col(ZONE) == col("_zone")) & is_in_range, "left_semi"
        )


def read_surrounding_block_sizes(
    changed_blocks: DataFrame,
    read_sizes: Callable[[Scope], DataFrame],
    required_rows: Mapping[str, int],
) -> DataFrame:
    """Read the block sizes of each changed zone, from one day before the change to one day after it.

    `required_rows` maps each size column to the number of rows needed on either side of the change. If a
    side has too few, that side of the zone is read in full. This is cheap after a change to the latest
    rows, since little or no data follows them.
    """
    first_block = F.min(BLOCK_START)
    last_block = F.max(BLOCK_START)
    day_bounds = [
        (bucket_number(first_block, DAY) - 1).alias(_FIRST_DAY),
        (bucket_number(last_block, DAY) + 1).alias(_LAST_DAY),
    ]
    initial_scope = _DayRangeScope(
        *_materialize_with_day_ranges(
            changed_blocks.groupBy(ZONE).agg(
                first_block.alias("_first"), last_block.alias("_last"), *day_bounds
            )
        )
    )

    def resolve_bound(name: str, is_outside_change: Column, unbounded: float) -> Column:
        has_enough_rows = reduce(
            operator.and_,
            (
                F.sum(when(is_outside_change, col(size))) >= rows
                for size, rows in required_rows.items()
            ),
        )
        return when(has_enough_rows, F.max(name)).otherwise(unbounded).alias(name)

    expanded_df = initial_scope.blocks.unionByName(
        read_sizes(initial_scope).join(initial_scope.blocks, ZONE),
        allowMissingColumns=True,
    )
    expanded_df = expanded_df.groupBy(ZONE).agg(
        resolve_bound(_FIRST_DAY, col(BLOCK_START) < col("_first"), -math.inf),
        resolve_bound(_LAST_DAY, col(BLOCK_START) > col("_last"), math.inf),
    )
    return read_sizes(_DayRangeScope(*_materialize_with_day_ranges(expanded_df)))


def _materialize_with_day_ranges(
    df: DataFrame,
) -> tuple[DataFrame, tuple[tuple[float, float], ...]]:
    """Materialize a DataFrame with first and last day columns, and return it with a few ranges covering all its days."""
    days = df.limit(MAX_BROADCAST_BLOCKS + 1).toArrow()
    if days.num_rows <= MAX_BROADCAST_BLOCKS:
        df = broadcast(df.sparkSession.createDataFrame(days))
    else:
        df = materialize(df)
        days = df.groupBy(_FIRST_DAY).agg(F.max(_LAST_DAY).alias(_LAST_DAY)).toArrow()
    return df, _coalesce_ranges(
        zip(days[_FIRST_DAY].to_pylist(), days[_LAST_DAY].to_pylist())
    )


def _coalesce_ranges(
    ranges: Iterable[tuple[float, float]],
) -> tuple[tuple[float, float], ...]:
    """Merge inclusive ranges into at most `_MAX_DAY_RANGES` covering ranges, preserving the widest gaps."""
    unique_ranges = set(ranges)
    starts = sorted(start for start, _ in unique_ranges)
    ends = sorted(end for _, end in unique_ranges)
    gaps = [
        (prev_end, next_start)
        for prev_end, next_start in zip(ends, starts[1:])
        if next_start - prev_end > 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DAY_RANGES - 1]
    )
    return tuple(
        zip(
            starts[:1] + [next_start for _, next_start in widest_gaps],
            [prev_end for prev_end, _ in widest_gaps] + ends[-1:],
        )
    )

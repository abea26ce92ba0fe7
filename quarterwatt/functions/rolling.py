"""Lags and rolling statistics. Window frames are row-based rather than time-based, so they span time gaps."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import count, lag, when


def lag_columns(
    value_col: str,
    window: WindowSpec,
    offsets: Iterable[int],
    name_template: str = "lag_{}",
) -> dict[str, Column]:
    """Return one lag column per row offset, named by formatting `name_template` with the offset."""
    return {
        name_template.format(offset): lag(value_col, offset).over(window)
        for offset in offsets
    }


def trailing_window(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return a window frame of up to `num_rows` rows ending at the current row."""
    return window.rowsBetween(1 - num_rows, 0)


def preceding_window(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return a window frame of up to `num_rows` rows ending just before the current row."""
    return window.rowsBetween(-num_rows, -1)


def agg_over_full_preceding_window(
    agg_func: Callable[[str], Column], value_col: str, window: WindowSpec, num_rows: int
) -> Column:
    """Aggregate the preceding `num_rows` values, returning null unless all of them exist and are non-null."""
    frame = preceding_window(window, num_rows)
    return when(
        count(value_col).over(frame) == num_rows, agg_func(value_col).over(frame)
    )

"""As-of joins: match each row to the row of another series that was in effect at its timestamp."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, last, lead, lit, struct, when

from quarterwatt.columns import TIMESTAMP
from quarterwatt.functions.clock import to_micros, micros_between, shift_time
from quarterwatt.operators.align import union_by_name
from quarterwatt.operators.loads import is_last_for_timestamp
from quarterwatt.operators.timeline import VERSION, Timeline

_IS_LEFT = "_is_left"


@dataclass(frozen=True)
class Lookup:
    """The right side of an as-of join.

    `rows` must be unique per key and timestamp, or come from `prepare_asof_prices`. `columns` maps each
    output name to its source column in `rows`. A row takes effect `delay` after its timestamp, so a delay
    of one microsecond means "strictly before". It remains in effect until the next row takes effect, or
    for at most `tolerance`.
    """

    rows: DataFrame
    columns: Mapping[str, str]
    delay: timedelta = timedelta(0)
    tolerance: timedelta | None = None

    def events(self, keys: tuple[str, ...], struct_col: str) -> DataFrame:
        """Return the rows at their effective timestamps, each packed into the struct column `struct_col`.

        Forward-filling a row as one struct prevents its null fields from being filled with older values.
        """
        fields = dict.fromkeys([TIMESTAMP, *self.columns.values()])
        passthrough_cols = [
            column for column in self.rows.columns if column in (*keys, VERSION)
        ]
        return self.rows.select(
            *passthrough_cols,
            shift_time(TIMESTAMP, self.delay).alias(TIMESTAMP),
            struct(*fields).alias(struct_col),
        )

    def outputs(self, match: Column) -> dict[str, Column]:
        """Extract the output columns from the latest event's struct; they are null if it exceeds the tolerance."""
        if self.tolerance is not None:
            match = when(
                micros_between(match[TIMESTAMP], TIMESTAMP)
                <= to_micros(self.delay + self.tolerance),
                match,
            )
        return {output: match[source] for output, source in self.columns.items()}


def asof_join(left_df: DataFrame, timeline: Timeline, *lookups: Lookup) -> DataFrame:
    """Add the columns of every lookup to the left rows, with nulls where there is no match.

    All inputs are unioned and sorted together, so any number of lookups costs one shuffle and there is
    no join fan-out. For inputs from `prepare_asof_prices`, only the latest version of each timestamp
    is used. The result is partitioned for `timeline.window`.
    """
    lookups_by_col = {f"_match_{index}": lookup for index, lookup in enumerate(lookups)}
    left_df = timeline.split(left_df)
    event_dfs = [
        timeline.split(lookup.events(timeline.keys, name), overlap=1)
        for name, lookup in lookups_by_col.items()
    ]
    unioned_df, window = _union_with_window(
        left_df, union_by_name(*event_dfs), timeline
    )

    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    forward_filled = {
        name: last(name, ignorenulls=True).over(running_window)
        for name in lookups_by_col
    }
    matched_df = unioned_df.withColumns(
        forward_filled | {"_keep": col(_IS_LEFT) & _is_latest_version(left_df, window)}
    ).where("_keep")
    output_cols = [
        value.alias(output)
        for name, lookup in lookups_by_col.items()
        for output, value in lookup.outputs(col(name)).items()
    ]
    return matched_df.select(*left_df.columns, *output_cols).drop(VERSION)


def flag_asof_matches(
    series_df: DataFrame, timestamps_df: DataFrame, timeline: Timeline, flag_col: str
) -> DataFrame:
    """Flag the rows of a series that are in effect at any of the given timestamps, with a few false positives.

    Subsequent window functions reuse this shuffle. When there are few timestamps, filtering on the
    flag reduces the input to the as-of join.
    """
    series_df = timeline.split(series_df)
    unioned_df, window = _union_with_window(
        timeline.split(timestamps_df), series_df, timeline
    )
    next_is_left_or_end = lead(_IS_LEFT, 1, True).over(window)
    should_keep = ~col(_IS_LEFT) & (
        next_is_left_or_end | _is_latest_version(series_df, window)
    )
    flagged_df = unioned_df.withColumns(
        {flag_col: next_is_left_or_end, "_keep": should_keep}
    ).where("_keep")
    return flagged_df.select(*series_df.columns, flag_col).drop(VERSION)


def _union_with_window(
    left_df: DataFrame, right_df: DataFrame, timeline: Timeline
) -> tuple[DataFrame, WindowSpec]:
    """Return the union of both sides and a window ordered by timestamp, then right before left, then oldest version first."""
    unioned_df = union_by_name(
        left_df.withColumn(_IS_LEFT, lit(True)),
        right_df.withColumn(_IS_LEFT, lit(False)),
    )
    return unioned_df, timeline.window.orderBy(
        *(name for name in (TIMESTAMP, _IS_LEFT, VERSION) if name in unioned_df.columns)
    )


def _is_latest_version(df: DataFrame, window: WindowSpec) -> Column:
    return is_last_for_timestamp(window) if VERSION in df.columns else lit(True)

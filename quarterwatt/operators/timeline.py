"""Skew-aware ordered operations on time series: look-back windows, forward fill and row numbering.

A window partitioned by zone sends each zone to one task, which fails when one zone holds a third
of the data, or when there is only one series. A `Timeline` first counts the rows of every series.
Series too large for one task are range-partitioned into slices of roughly equal row count, at
quantiles of their own sort key, so bursts are split as well as long histories. Windows then run per
slice, and state is carried across slice boundaries so that results stay exact:

* look-back windows get overlap rows: copies of the last rows before the slice, however old they are;
* forward fill and row numbering use one summary row per slice.

Slice boundaries only decide which task handles a row; they never change a result. If no series is too
large, every method reduces to a plain window. All methods share one partitioning, so chaining them
shuffles the rows once. To allow this, sliced DataFrames keep two helper columns until `merge` or a
final `select` drops them.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    get,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from quarterwatt.columns import TIMESTAMP, ZONE
from quarterwatt.operators.versions import deduplicate_by_precedence
from quarterwatt.storage.workspace import materialize

POSITION = "position"
SERIES_ROW_COUNT = "series_rows"

# A DataFrame with this column is not yet deduplicated by timestamp; the highest version takes precedence.
VERSION = "_version"

MAX_SERIES_ROWS_KEY = "spark.quarterwatt.maxSeriesRows"
ALWAYS_SLICE_THRESHOLD = 2_000_000
MIN_SLICING_THRESHOLD = 100_000

# Without keys there are no other series to keep the remaining cores busy, so the threshold is lower.
MIN_UNKEYED_SLICING_THRESHOLD = 10_000

# Slice size grows to keep the slice count within this limit. That bounds the slice boundaries and
# summaries, the only data broadcast here, to tens of megabytes at any input size.
MAX_SLICES = 250_000
_SAMPLES_PER_SLICE = 50

# Slices are hash-partitioned across tasks, which is balanced only if each task gets many slices.
_SLICES_PER_TASK = 48
_MIN_SLICE_ROWS = 4
_MAX_PUSHDOWN_KEYS = 200

_SERIES_KEY = "_series"
_SLICE_BOUNDARIES = "_cuts"
_SLICE = "_slice"
_LAST_SLICE = "_last_slice"
_IS_OVERLAP = "_borrowed"


class _CarryOverSpec(NamedTuple):
    """Expressions for slice-local results, per-slice summaries, cross-slice carry-over and corrected results."""

    within: dict[str, Column]
    per_slice: list[Column]
    across_slices: list[Column]
    corrected: dict[str, Column]


@dataclass(frozen=True)
class Timeline:
    """Partitioning plan for the series identified by `keys` and sorted by `order`.

    `cuts` holds the slice boundaries of each oversized series. `has_hot_value` is true if a single
    sort key value, such as a heavily duplicated timestamp, has more rows than fit in a slice.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    cut_keys: tuple[Column, ...] = ()
    has_hot_value: bool = False

    @classmethod
    def measure(
        cls,
        *dfs: DataFrame,
        keys: Sequence[str] = (ZONE,),
        order: Sequence[str] = (TIMESTAMP,),
    ) -> "Timeline":
        """Count rows per series across the DataFrames and compute slice boundaries for oversized series.

        Only the key and order columns are read. Pass stored tables rather than DataFrames derived
        from them: a table's timeline also works for anything with fewer rows.
        """
        unsliced_timeline = cls(tuple(keys), tuple(order))
        combined_df = reduce(
            DataFrame.unionByName, (df.select(*keys, *order) for df in dfs)
        )
        total_rows, largest_series_rows = (
            combined_df.groupBy(*keys)
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        max_series_rows = _get_max_series_rows(
            combined_df.sparkSession,
            total_rows or 0,
            MIN_SLICING_THRESHOLD if keys else MIN_UNKEYED_SLICING_THRESHOLD,
        )
        if not largest_series_rows or largest_series_rows <= max_series_rows:
            return unsliced_timeline
        return unsliced_timeline._cut(combined_df, total_rows, max_series_rows)

    @property
    def is_cut(self) -> bool:
        """Whether any series is split into multiple slices."""
        return self.cuts is not None

    @property
    def window(self) -> WindowSpec:
        """The ordered window spec for DataFrames returned by `split`."""
        return Window.partitionBy(*self._partition).orderBy(*self.order)

    def split(self, df: DataFrame, overlap: int = 0) -> DataFrame:
        """Assign rows to slices and copy the preceding `overlap` rows into each, skipping steps already applied."""
        if not self.is_cut:
            return df
        if _SLICE not in df.columns:
            df = self._locate(df)
        if not overlap or _IS_OVERLAP in df.columns:
            return df
        return df.withColumn(_IS_OVERLAP, lit(False)).unionByName(
            self._lent_rows(df, overlap)
        )

    def deal(self, df: DataFrame, num_partitions: int) -> DataFrame:
        """Apply `split` and repartition by slice; subsequent per-slice operations reuse this partitioning."""
        return self.split(df).repartition(num_partitions, *self._partition)

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Drop the overlap rows added by `split`, once the windows that need them are computed."""
        return (
            df.where(~col(_IS_OVERLAP)).drop(_IS_OVERLAP)
            if _IS_OVERLAP in df.columns
            else df
        )

    def merge(self, df: DataFrame) -> DataFrame:
        """Undo `split` by dropping its overlap rows and helper columns."""
        return self.own_rows(df).drop(_SERIES_KEY, _SLICE, _LAST_SLICE)

    def look_back(
        self, df: DataFrame, max_lag: int, columns: Mapping[str, Column]
    ) -> DataFrame:
        """Add expressions over `window` that look back at most `max_lag` rows."""
        return self.own_rows(self.split(df, max_lag).withColumns(dict(columns)))

    def fill_forward(self, df: DataFrame, column_names: Sequence[str]) -> DataFrame:
        """Forward-fill nulls in the given columns with the last non-null value in the series."""
        return self._carry(df, [self._filling(column_names)])

    def number(
        self,
        df: DataFrame,
        weight: str | None = None,
        store: bool = False,
        fill: Sequence[str] = (),
    ) -> DataFrame:
        """Add each row's zero-based `position` in its series, and the series row count as `series_rows`.

        With a `weight` column, `position` is the sum of the preceding weights and `series_rows` is
        the total weight. With `store`, the rows are materialized for callers that read them repeatedly.
        The columns in `fill` are forward-filled using the same slice summaries.
        """
        return self._carry(
            df,
            [self._numbering(col(weight) if weight else lit(1)), self._filling(fill)],
            store,
        )

    def attach(self, df: DataFrame, per_series_df: DataFrame) -> DataFrame:
        """Inner-join a DataFrame with one row per series, replicated per slice to avoid a skewed join key."""
        if not self.is_cut:
            return df.join(per_series_df, list(self.keys))
        replicated_df = self._with_cuts(per_series_df).withColumn(
            _SLICE, explode(sequence(lit(0), _LAST_SLICE))
        )
        return self.split(df).join(
            replicated_df.drop(_SLICE_BOUNDARIES, _LAST_SLICE), self._partition
        )

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result if any series is sliced, since each step then reads its input twice."""
        return materialize(df) if self.is_cut else df

    @property
    def _series(self) -> list[str]:
        return list(self.keys) or [_SERIES_KEY]

    @property
    def _partition(self) -> list[str]:
        return [*self._series, _SLICE] if self.is_cut else list(self.keys)

    @property
    def _sort_key(self) -> Column:
        return struct(*self.order) if len(self.order) > 1 else col(self.order[0])

    @property
    def _earlier_slices(self) -> WindowSpec:
        return (
            Window.partitionBy(*self._series)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        """Add a synthetic join key to an unkeyed series, so the same equi-join finds its slice boundaries."""
        return df if self.keys else df.withColumn(_SERIES_KEY, isnotnull(self.order[0]))

    def _cut(self, df: DataFrame, total_rows: int, max_series_rows: int) -> "Timeline":
        """Compute slice boundaries for oversized series by sampling the sort key, like a range partitioner."""
        rows_per_slice = max(
            _MIN_SLICE_ROWS,
            max_series_rows // _SLICES_PER_TASK,
            total_rows // MAX_SLICES,
        )
        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        series_window = Window.partitionBy(*self._series).orderBy(*self.order)
        boundaries = (
            self._keyed(
                df.sample(stride / rows_per_slice, seed=0).dropna(subset=self.order)
            )
            .withColumn("_rank", row_number().over(series_window))
            .where(col("_rank") % stride == 0)
            .withColumn(
                "_repeats", lag(self._sort_key).over(series_window) == self._sort_key
            )
            .groupBy(*self._series)
            .agg(
                sort_array(collect_list(self._sort_key)).alias(_SLICE_BOUNDARIES),
                bool_or("_repeats").alias("_repeats"),
            )
            .where(
                array_size(_SLICE_BOUNDARIES) >= 0.75 * max_series_rows / rows_per_slice
            )
            .toArrow()
        )
        boundary_counts = [
            len(series_boundaries)
            for series_boundaries in boundaries[_SLICE_BOUNDARIES]
        ]
        if not boundary_counts:
            return self
        # If few series are sliced, pushing down their keys lets the carry-over branch skip all other rows in the
        # scan. If they hold most rows, omitting the filter is cheaper, as it can then reuse the main branch's shuffles.
        use_key_pushdown = (
            len(boundary_counts) <= _MAX_PUSHDOWN_KEYS
            and sum(boundary_counts) * rows_per_slice < total_rows / 2
        )
        return replace(
            self,
            cuts=df.sparkSession.createDataFrame(boundaries.drop_columns("_repeats")),
            most_cuts=max(boundary_counts),
            cut_keys=tuple(
                col(key).isin(boundaries[key].to_pylist())
                for key in self.keys
                if use_key_pushdown
            ),
            has_hot_value=any(boundaries["_repeats"].to_pylist()),
        )

    def _of_cut_series(self, df: DataFrame) -> DataFrame:
        return reduce(DataFrame.where, self.cut_keys, df).where(col(_LAST_SLICE) > 0)

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        joined_df = self._keyed(df).join(broadcast(self.cuts), self._series, "left")
        return joined_df.withColumn(
            _LAST_SLICE, coalesce(array_size(_SLICE_BOUNDARIES), lit(0))
        )

    def _locate(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice index: the number of boundaries at or before it, found by binary search."""
        sliced_df = self._with_cuts(df).withColumn(_SLICE, lit(0))
        for power in reversed(range(self.most_cuts.bit_length())):
            reaches_boundary = (
                get(_SLICE_BOUNDARIES, col(_SLICE) + (2**power - 1)) <= self._sort_key
            )
            sliced_df = sliced_df.withColumn(
                _SLICE, col(_SLICE) + when(reaches_boundary, 2**power).otherwise(0)
            )
        # Each step references the previous one twice. The explode keeps the optimizer from inlining them all.
        return sliced_df.withColumn(_SLICE, explode(array(_SLICE))).drop(
            _SLICE_BOUNDARIES
        )

    def _lent_rows(self, df: DataFrame, overlap: int) -> DataFrame:
        """Build overlap rows by copying each slice's last rows into later slices, until `overlap` newer rows exist."""
        descending_window = Window.partitionBy(*self._partition).orderBy(
            *(desc(name) for name in self.order)
        )
        tail_df = (
            self._of_cut_series(df)
            .withColumn("_age", dense_rank().over(descending_window))
            .where(col("_age") <= overlap)
        )
        if VERSION in df.columns:
            tail_df = deduplicate_by_precedence(
                tail_df, [*self._partition, *self.order], VERSION
            )
        last_target_slice = lead(_SLICE, overlap).over(
            Window.partitionBy(*self._series).orderBy(*self.order)
        )
        return (
            tail_df.withColumn("_until", coalesce(last_target_slice, _LAST_SLICE))
            .where(col("_until") > col(_SLICE))
            .withColumn(_SLICE, explode(sequence(col(_SLICE) + 1, "_until")))
            .select(*df.columns, lit(True).alias(_IS_OVERLAP))
        )

    def _filling(self, column_names: Sequence[str]) -> _CarryOverSpec:
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return _CarryOverSpec(
            {
                name: last(name, ignorenulls=True).over(running_window)
                for name in column_names
            },
            [
                max_by(name, when(isnotnull(name), self._sort_key)).alias(name)
                for name in column_names
            ],
            [
                last(name, ignorenulls=True)
                .over(self._earlier_slices)
                .alias(f"_carried_{name}")
                for name in column_names
            ],
            {name: coalesce(name, f"_carried_{name}") for name in column_names},
        )

    def _numbering(self, row_weight: Column) -> _CarryOverSpec:
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return _CarryOverSpec(
            {
                POSITION: F.sum(row_weight).over(running_window) - row_weight,
                SERIES_ROW_COUNT: F.sum(row_weight).over(full_window),
            },
            [F.sum(row_weight).alias("_rows")],
            [
                F.sum("_rows").over(self._earlier_slices).alias("_offset"),
                F.sum("_rows").over(Window.partitionBy(*self._series)).alias("_total"),
            ],
            {
                POSITION: col(POSITION) + zeroifnull("_offset"),
                SERIES_ROW_COUNT: coalesce("_total", SERIES_ROW_COUNT),
            },
        )

    def _carry(
        self, df: DataFrame, specs: Sequence[_CarryOverSpec], store: bool = False
    ) -> DataFrame:
        """Compute slice-local results, then correct sliced series using one summary row per slice."""
        within, per_slice, across_slices, corrected = zip(*specs)
        df = self.split(df)
        local_df = df.withColumns(reduce(operator.or_, within))
        if store:
            df = local_df = materialize(local_df)
        if not self.is_cut:
            return local_df
        summary_df = (
            self._of_cut_series(df).groupBy(*self._partition).agg(*chain(*per_slice))
        )
        summary_df = broadcast(
            summary_df.select(*self._partition, *chain(*across_slices))
        )
        joined_df = local_df.join(summary_df, self._partition, "left")
        return joined_df.withColumns(reduce(operator.or_, corrected)).select(
            local_df.columns
        )


def _get_max_series_rows(
    spark: SparkSession, total_rows: int, min_threshold: int
) -> int:
    """Return the maximum number of rows a series may have before it is sliced."""
    configured_limit = spark.conf.get(MAX_SERIES_ROWS_KEY, None)
    if configured_limit:
        return int(configured_limit)
    rows_per_core = total_rows // spark.sparkContext.defaultParallelism
    return min(max(rows_per_core, min_threshold), ALWAYS_SLICE_THRESHOLD)

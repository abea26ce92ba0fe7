"""Split each series into training, validation and test sets."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, floor, lit, when, xxhash64

from quarterwatt.columns import TIMESTAMP, ZONE
from quarterwatt.operators.timeline import POSITION, SERIES_ROW_COUNT, Timeline
from quarterwatt.storage.workspace import materialize

SPLIT = "split"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

_RANDOM_KEY = "_draw"


@dataclass(frozen=True)
class SplitBoundaries:
    """End points of the training and validation sets, as fractions of the series length."""

    train_end: float
    validation_end: float

    def bounds(self, split: str, row_count: Column) -> tuple[Column, Column]:
        """Return the start (inclusive) and end (exclusive) positions of a split in a series of `row_count` rows.

        The products are computed in double precision, so 90 rows split 62/14/14 at 0.7 and 0.85.
        """
        start, end = {
            TRAIN: (0.0, self.train_end),
            VALIDATION: (self.train_end, self.validation_end),
            TEST: (self.validation_end, 1.0),
        }[split]
        return floor(row_count * start), floor(row_count * end)

    def label(self, skip_rows: int = 0) -> Column:
        """Return the split name for each row numbered by a timeline, excluding the first `skip_rows` rows from the count."""
        position = col(POSITION) - skip_rows
        start, end = self.bounds(VALIDATION, col(SERIES_ROW_COUNT) - skip_rows)
        return (
            when(position < start, TRAIN)
            .when(position < end, VALIDATION)
            .otherwise(TEST)
        )


TRAIN_VALIDATION_TEST_SPLIT = SplitBoundaries(0.7, 0.85)
HOLDOUT_SPLIT = SplitBoundaries(0.8, 0.8)


def split_chronologically(
    df: DataFrame, timeline: Timeline, boundaries: SplitBoundaries, store: bool = False
) -> DataFrame:
    """Add a `split` column by position in each series, so that models are tested on later rows only."""
    return timeline.merge(timeline.number(df, store=store)).withColumn(
        SPLIT, boundaries.label()
    )


def materialize_split(df: DataFrame, boundaries: SplitBoundaries) -> DataFrame:
    """Materialize a DataFrame, split it chronologically and store the result for reuse across training passes."""
    materialized_df = materialize(df)
    return split_chronologically(
        materialized_df, Timeline.measure(materialized_df), boundaries, store=True
    )


def split_randomly(
    series_df: DataFrame, seed: int, test_one_in: int = 5, like: DataFrame | None = None
) -> DataFrame:
    """Add a `split` column that assigns exactly `test_rows` rows per series (one in `test_one_in`, rounded up) to the test set.

    Rows are ranked by a hash of seed, zone and timestamp, so the assignment is independent of row order,
    the cluster and other zones. Pass the stored source table as `like` to measure the timeline on it
    instead of on the derived series.
    """
    random_key = xxhash64(lit(seed), ZONE, TIMESTAMP)
    timeline = Timeline.measure(
        (series_df if like is None else like).withColumn(_RANDOM_KEY, random_key),
        order=(_RANDOM_KEY, TIMESTAMP),
    )
    return (
        timeline.merge(timeline.number(series_df.withColumn(_RANDOM_KEY, random_key)))
        .withColumn("test_rows", ceil(col(SERIES_ROW_COUNT) / test_one_in))
        .withColumn(
            SPLIT, when(col(POSITION) < col("test_rows"), TEST).otherwise(TRAIN)
        )
        .drop(_RANDOM_KEY, POSITION)
    )


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.where(col(SPLIT).isin(*splits))


def count_rows_by_split(df: DataFrame) -> Counter:
    """Count the rows in each split across all zones."""
    return Counter(dict(df.groupBy(SPLIT).count().collect()))

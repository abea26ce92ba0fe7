"""Feature drift detection between the training data and the most recent rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    rint,
    struct,
    try_divide,
)

from quarterwatt.cluster import task_count, task_rows
from quarterwatt.columns import ZONE
from quarterwatt.features.histories import Histories
from quarterwatt.functions.numbers import finite_or_null
from quarterwatt.operators.splits import SPLIT, TEST, TRAIN, filter_splits
from quarterwatt.operators.timeline import POSITION, Timeline
from quarterwatt.plans.evaluation.boosted import minute_examples
from quarterwatt.plans.quality.serving_skew import COMPARED_FEATURES
from quarterwatt.storage.workspace import materialize


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift per zone and price feature between the training split (70%) and the test split (latest 15%)."""
    examples_df = filter_splits(
        minute_examples(Histories.read(spark, data_dir)), TRAIN, TEST
    )
    return compute_feature_drift(examples_df, col(SPLIT) == TEST, COMPARED_FEATURES)


def compute_feature_drift(
    rows: DataFrame, is_recent: Column, features: Sequence[str]
) -> DataFrame:
    """Compare the distributions of recent and earlier finite values, rounded to cents, per zone and feature.

    `ks_distance` is the exact Kolmogorov-Smirnov distance: the largest difference between the two empirical
    CDFs, from 0 for identical distributions to 1 for non-overlapping ranges. It and `mean_shift` are null
    if either period has no values. Zone/feature pairs with no finite values at all are omitted.
    """
    keys = [ZONE, "feature"]
    period_filters = {"earlier": ~col("is_recent"), "recent": col("is_recent")}
    cents_columns = (rint(finite_or_null(name) * 100).alias(name) for name in features)
    values_df = rows.select(
        ZONE, is_recent.alias("is_recent"), *cents_columns
    ).withColumn("draw", F.hash(*features))
    max_task_rows = task_rows(rows.sparkSession)
    num_partitions = task_count(
        rows.sparkSession,
        rows.count() * len(features),
        least=1 + max_task_rows // 10,
        most=max_task_rows,
    )

    # Count values per zone slice, with a few slices per task, since one input split may hold very many values.
    zone_timeline = Timeline.measure(values_df, order=["draw"])
    feature_structs = array(
        *(
            struct(lit(name).alias("feature"), col(name).alias("cents"))
            for name in features
        )
    )
    unpivoted_df = (
        zone_timeline.deal(values_df, num_partitions)
        .select("*", inline(feature_structs))
        .drop("draw", *features)
        .dropna(subset="cents")
    )
    grouped_by_slice_value = unpivoted_df.groupBy(
        unpivoted_df.drop("is_recent").columns
    )
    partial_counts_df = materialize(
        zone_timeline.merge(
            grouped_by_slice_value.agg(
                *(
                    count_if(period_filters[period]).alias(period)
                    for period in period_filters
                )
            )
        )
    )

    totals_df = partial_counts_df.groupBy(*keys).agg(
        *(F.sum(period).alias(f"{period}_rows") for period in period_filters)
    )
    value_timeline = Timeline.measure(partial_counts_df, keys=keys, order=["cents"])
    repartitioned_df = value_timeline.deal(partial_counts_df, num_partitions)
    histogram_df = repartitioned_df.groupBy(
        repartitioned_df.drop(*period_filters).columns
    ).agg(*(F.sum(period).alias(period) for period in period_filters))
    frequency_diff = try_divide("recent", "recent_rows") - try_divide(
        "earlier", "earlier_rows"
    )
    cdf_diff_df = value_timeline.number(
        value_timeline.attach(histogram_df, totals_df).withColumn(
            "surplus", frequency_diff
        ),
        weight="surplus",
    )
    return cdf_diff_df.groupBy(*keys, "earlier_rows", "recent_rows").agg(
        (F.sum(col("surplus") * col("cents")) / 100).alias("mean_shift"),
        F.round(F.max(F.abs(POSITION)), 9).alias("ks_distance"),
    )

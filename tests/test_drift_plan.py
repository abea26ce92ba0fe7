"""Tests that the drift report scales the partition count of its aggregation with the input size."""

from pyspark.sql.functions import col

from quarterwatt.plans.quality import drift
from quarterwatt.storage.workspace import materialize
from tests.comparison import assert_same_rows


def test_values_are_repartitioned_before_aggregation(
    spark, configure, monkeypatch, capsys
):
    columns = (
        "if(id < 550, 1, 2) as zone_id",
        "id % 40 / 4 as price",
        "if(id % 9 = 0, null, id / 90) as level",
    )
    input_df = materialize(spark.range(600).selectExpr(*columns, "id % 3 = 0 as new"))
    expected_df = materialize(
        drift.compute_feature_drift(input_df, col("new"), ["price", "level"])
    )

    configure("spark.quarterwatt.taskRows", 100)
    configure("spark.quarterwatt.maxSeriesRows", 64)
    monkeypatch.setattr(
        drift, "materialize", lambda df: df.explain() or materialize(df)
    )
    assert_same_rows(
        drift.compute_feature_drift(input_df, col("new"), ["price", "level"]),
        expected_df,
    )
    downstream_plan, shuffle, upstream_plan = capsys.readouterr().out.partition(
        ", 12), REPARTITION_BY_NUM"
    )
    assert (
        shuffle
        and "Aggregate" not in upstream_plan
        and "Exchange hashpartitioning" in downstream_plan
    )

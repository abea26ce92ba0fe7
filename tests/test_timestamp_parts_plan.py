"""Tests that a large forecast history is repartitioned by row ID before retried loads are deduplicated."""

from pyspark.sql.functions import col, timestamp_seconds

from quarterwatt import jobs
from quarterwatt.functions.clock import STORED_CALENDAR_FIELDS, calendar_columns
from tests.outputs import values


def test_repartitions_before_deduplicating_retried_loads(
    spark, configure, capsys, tmp_path
):
    configure("spark.quarterwatt.taskRows", 500)
    row_id = col("id") % 3_000
    columns = {
        "row_id": row_id,
        "zone_id": row_id % 2,
        "datetime_utc": timestamp_seconds(row_id),
    }
    forecast_df = spark.range(4_000).withColumns(
        columns | {"price_eur_mwh": row_id / 2}
    )
    forecast_df.withColumns(
        calendar_columns("datetime_utc", *STORED_CALENDAR_FIELDS)
    ).write.parquet(f"{tmp_path}/imbalance_forecast.parquet")
    parts_df = jobs.timestamp_parts(spark, str(tmp_path))
    parts_df.explain()
    _, shuffle_marker, pre_shuffle_plan = capsys.readouterr().out.partition(
        ", 8), REPARTITION_BY_NUM"
    )
    assert shuffle_marker and "Aggregate" not in pre_shuffle_plan
    assert values(parts_df, "row_id") == list(range(3_000))

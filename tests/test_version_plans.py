"""Large tables are repartitioned by key before deduplication."""

import pytest
from pyspark.sql.functions import col, floor, timestamp_seconds, when

from quarterwatt.operators.versions import get_latest_prices
from quarterwatt.sources.polls import (
    get_first_published_prices,
    get_last_published_prices,
)
from tests.outputs import values


@pytest.mark.parametrize(("copies", "shuffles"), [(2, 1), (1_500, 2)])
def test_latest_prices_repartitions_before_deduplicating(
    spark, configure, capsys, copies, shuffles
):
    configure("spark.quarterwatt.taskRows", 500)
    row_id = col("id")
    event_ts = timestamp_seconds(when(row_id < copies, 0).otherwise(row_id))
    columns = {
        "row_id": row_id,
        "zone_id": floor(row_id / 2_000),
        "datetime_utc": event_ts,
        "price_eur_mwh": row_id * 1.0,
    }
    prices = get_latest_prices(spark.range(4_000).withColumns(columns))
    prices.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == plan.count(", 8), REPARTITION_BY_NUM") == shuffles
    assert "Aggregate" not in plan.rpartition("Exchange ")[2]
    assert values(prices, "price_eur_mwh") == list(range(copies - 1, 4_000))


@pytest.mark.parametrize(
    ("published", "winner"),
    [(get_first_published_prices, 0), (get_last_published_prices, 2)],
)
def test_published_prices_repartitions_before_deduplicating(
    spark, configure, capsys, published, winner
):
    configure("spark.quarterwatt.taskRows", 500)
    key_exprs = (
        "id div 2000 as zone_id",
        "if(id < 3000, 'forecast', 'actual') as dataset",
    )
    version_exprs = (
        "id div 2 as poll_id",
        "int(id % 2) as position",
        "double(id) as price_eur_mwh",
    )
    prices = published(
        spark.range(4_000).selectExpr(
            *key_exprs, "timestamp_seconds(id div 4) as datetime_utc", *version_exprs
        )
    )
    prices.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == plan.count(", 8), REPARTITION_BY_NUM") == 1
    assert "Aggregate" not in plan.rpartition("Exchange ")[2]
    assert values(prices, "price_eur_mwh") == list(range(winner, 4_000, 4))

"""Jobs that upsert new and revised prices into the history tables.

A history table is initialized from a cleaned copy of its input table. Rerun a job with the same
`output_dir` to merge into that history; prices that are already stored are reported as `kept`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from quarterwatt.cluster import run_together
from quarterwatt.columns import DATASET, PRICE, PRICE_DATASETS, TIMESTAMP, ZONE
from quarterwatt.features.histories import (
    get_latest_valid_dam,
    get_price_updates,
    select_dataset_series,
)
from quarterwatt.operators.versions import upsert_rows
from quarterwatt.sources.deliveries import parse_price_deliveries, read_deliveries
from quarterwatt.sources.polls import get_last_published_prices, parse_polls, read_polls
from quarterwatt.sources.tables import (
    ACTUALS,
    DAM_HISTORY,
    DAM_LATEST,
    FORECASTS,
    read_table,
    read_tables,
)
from quarterwatt.storage.histories import (
    CHANGE_TYPE,
    open_delivery_history,
    open_delivery_quarantine,
    open_feed_quarantine,
    merge_prices,
    get_or_create_history_from_table,
    get_or_create_price_history,
    price_history_table,
    quarantine_invalid_prices,
    upsert_or_quarantine,
)
from quarterwatt.storage.keyed_table import KeyedTable
from quarterwatt.storage.workspace import JobFolder, materialize


def dam_latest_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest day-ahead deliveries and label each row as inserted, updated or kept.

    Incoming rows without a timestamp or a finite price are quarantined, so they never overwrite a stored price.
    """
    folder = JobFolder.open(spark, "dam_latest_merge", output_dir)
    dam_history_df, dam_latest_df = read_tables(
        spark, data_dir, DAM_HISTORY, DAM_LATEST
    )
    history, _ = run_together(
        spark,
        lambda: get_or_create_history_from_table(folder, "dam", dam_history_df),
        lambda: quarantine_invalid_prices(folder, dam_latest_df),
    )
    return merge_prices(history, get_latest_valid_dam(dam_latest_df)).select(
        ZONE, TIMESTAMP, PRICE, CHANGE_TYPE
    )


def feed_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's last published prices into the forecast and actual histories.

    Each row is labelled as inserted, updated or kept. Unparseable polls, and records without a
    timestamp or a price, are quarantined.
    """
    folder = JobFolder.open(spark, "feed_history_upsert", output_dir)
    tables_by_dataset = dict(
        zip(("forecast", "actual"), read_tables(spark, data_dir, FORECASTS, ACTUALS))
    )
    records_df, *histories = run_together(
        spark,
        lambda: materialize(
            parse_polls(read_polls(spark, data_dir, *tables_by_dataset))
        ),
        *(
            partial(get_or_create_history_from_table, folder, dataset, table)
            for dataset, table in tables_by_dataset.items()
        ),
    )
    incoming_df = get_last_published_prices(records_df.where(isnull("reason")))

    def merge_dataset(dataset: str, history: KeyedTable) -> DataFrame:
        merged_df = merge_prices(history, select_dataset_series(incoming_df, dataset))
        return merged_df.select(
            ZONE, lit(dataset).alias(DATASET), TIMESTAMP, PRICE, CHANGE_TYPE
        )

    _, forecasts_df, actuals_df = run_together(
        spark,
        lambda: open_feed_quarantine(folder).upsert(
            records_df.where(isnotnull("reason"))
        ),
        *(
            partial(merge_dataset, dataset, history)
            for dataset, history in zip(tables_by_dataset, histories)
        ),
    )
    return forecasts_df.unionByName(actuals_df)


def update_price_histories(
    folder: JobFolder, data_dir: str, csv_dir: str | None = None
) -> dict[str, KeyedTable]:
    """Update the job's `forecast`, `actual` and `dam` histories from delivered files, the feed and `dam_latest`.

    Prices from the feed and `dam_latest` are persisted in a separate revisions table and take precedence over
    file prices, even if a later run reads the files again. Invalid input is quarantined with a reason.
    """
    spark = folder.spark
    delivery_history = open_delivery_history(folder)
    schema = (
        "zone_id bigint, dataset string, datetime_utc timestamp, price_eur_mwh double"
    )
    revisions_table = KeyedTable(
        spark, folder / "revisions", schema, [ZONE, DATASET, TIMESTAMP]
    )
    lines_df = parse_price_deliveries(read_deliveries(spark, data_dir, csv_dir))
    dam_latest_df = read_table(spark, data_dir, DAM_LATEST)
    records_df = materialize(
        parse_polls(read_polls(spark, data_dir, "forecast", "actual"))
    )
    run_together(
        spark,
        lambda: upsert_or_quarantine(
            lines_df, delivery_history, open_delivery_quarantine(folder)
        ),
        lambda: revisions_table.upsert(get_price_updates(records_df, dam_latest_df)),
        lambda: open_feed_quarantine(folder, "feed_quarantine").upsert(
            records_df.where(isnotnull("reason"))
        ),
        lambda: quarantine_invalid_prices(folder, dam_latest_df, "dam_quarantine"),
    )

    def merge_dataset(dataset: str) -> KeyedTable:
        prices_df = upsert_rows(
            select_dataset_series(delivery_history.read(), dataset),
            select_dataset_series(revisions_table.read(), dataset),
        )
        history = price_history_table(spark, folder / dataset)
        if not history.exists():
            return get_or_create_price_history(folder, dataset, prices_df)
        merge_prices(history, materialize(prices_df))
        return history

    return dict(
        zip(
            PRICE_DATASETS,
            run_together(
                spark, *(partial(merge_dataset, dataset) for dataset in PRICE_DATASETS)
            ),
        )
    )

"""Jobs that build, refresh and export the minute-level training table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quarterwatt.cluster import run_together
from quarterwatt.columns import DATASET, PRICE_DATASETS, TIMESTAMP, ZONE
from quarterwatt.features.histories import (
    Histories,
    get_price_updates,
    select_dataset_series,
)
from quarterwatt.features.minute import (
    MINUTE_COLUMNS,
    MINUTE_FEATURES,
    build_minute_training_rows,
)
from quarterwatt.features.refresh import MinuteStore
from quarterwatt.operators.splits import (
    SPLIT,
    TRAIN_VALIDATION_TEST_SPLIT,
    split_chronologically,
)
from quarterwatt.sources.deliveries import (
    MISSING_COLUMN,
    parse_price_deliveries,
    read_deliveries,
)
from quarterwatt.sources.polls import parse_polls, read_polls
from quarterwatt.sources.tables import DAM_LATEST, PRICE_HISTORIES, read_tables
from quarterwatt.storage import files
from quarterwatt.storage.histories import (
    open_delivery_history,
    open_delivery_quarantine,
    get_or_create_history_from_table,
    upsert_or_quarantine,
)
from quarterwatt.storage.workspace import JobFolder, materialize
from quarterwatt.validation import InputError


def minute_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main training table from forecasts that have all features and a label (the next quarter-hour's price)."""
    return build_minute_training_rows(Histories.read(spark, data_dir)).select(
        MINUTE_COLUMNS
    )


def csv_to_minute_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest delivered price files, then build and save the minute-level training table in one run.

    The report includes row counts for each input and the output, and the number of files missing a
    required column. The quarantine table lists those files and their missing columns.
    """
    folder = JobFolder.open(spark, "csv_to_minute_features", output_dir)
    history = open_delivery_history(folder)
    quarantine = open_delivery_quarantine(folder)
    upsert_or_quarantine(
        parse_price_deliveries(read_deliveries(spark, data_dir, csv_dir)),
        history,
        quarantine,
    )
    prices = history.read()

    def build_and_save_features() -> DataFrame:
        histories = Histories.from_series(
            *(select_dataset_series(prices, dataset) for dataset in PRICE_DATASETS)
        )
        return folder.save(
            build_minute_training_rows(histories).select(MINUTE_COLUMNS), "features"
        )

    invalid_files = quarantine.read().where(col("reason") == MISSING_COLUMN)
    rows_per_dataset = prices.groupBy(DATASET).count()
    features, invalid_file_count, input_row_counts = run_together(
        spark, build_and_save_features, invalid_files.count, rows_per_dataset.collect
    )
    folder.report(
        input_rows=dict.fromkeys(PRICE_DATASETS, 0) | dict(input_row_counts),
        feature_rows=features.count(),
        files_lacking_a_column=invalid_file_count,
    )
    return features


def minute_feature_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored minute-level training table from the feed and the latest day-ahead prices.

    The first run copies the histories into the job folder and builds the table from them. Every run
    upserts the incoming prices into those copies, so updates accumulate across runs, and recomputes
    only the hours affected by changed prices.
    """
    folder = JobFolder.open(spark, "minute_feature_refresh", output_dir)
    *source_tables, dam_latest = read_tables(
        spark, data_dir, *PRICE_HISTORIES, DAM_LATEST
    )
    records = parse_polls(read_polls(spark, data_dir, "forecast", "actual"))
    updates, *histories = run_together(
        spark,
        lambda: materialize(get_price_updates(materialize(records), dam_latest)),
        *(
            partial(get_or_create_history_from_table, folder, *dataset_and_table)
            for dataset_and_table in zip(PRICE_DATASETS, source_tables)
        ),
    )
    store = MinuteStore.open(folder, dict(zip(PRICE_DATASETS, histories)))
    store.merge(updates)
    return store.features.read()


def single_market_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, split and save the minute-level training table for a single market.

    The price tables need only timestamp and price columns. Rows are split 70/15/15 chronologically.
    Multi-zone input is rejected because the output has no zone column.
    """
    folder = JobFolder.open(spark, "single_market_training_table", output_dir)
    histories = Histories.read(spark, data_dir)
    if histories.forecast.agg(F.min(ZONE) < F.max(ZONE)).first()[0]:
        raise InputError(
            "The forecasts are of several zones; use minute_feature_table or assemble_features"
        )
    split_df = split_chronologically(
        build_minute_training_rows(histories),
        histories.timeline,
        TRAIN_VALIDATION_TEST_SPLIT,
        store=True,
    )
    return folder.save(split_df.select(*MINUTE_COLUMNS, SPLIT).drop(ZONE), "features")


def assemble_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a model-agnostic minute-level training set: feature arrays with a label and chronological split.

    The `examples` output is partitioned by split. The feature order and the declared categorical
    codes are recorded in both `features.json` and the array column's MLlib metadata.
    """
    folder = JobFolder.open(spark, "assemble_features", output_dir)
    histories = Histories.read(spark, data_dir)
    examples = split_chronologically(
        build_minute_training_rows(histories),
        histories.timeline,
        TRAIN_VALIDATION_TEST_SPLIT,
    ).select(
        ZONE,
        TIMESTAMP,
        col(MINUTE_FEATURES.label).alias("label"),
        MINUTE_FEATURES.array().alias("features", metadata=MINUTE_FEATURES.metadata()),
        SPLIT,
    )
    files.write_bytes(
        spark, folder.result("features.json"), MINUTE_FEATURES.to_json().encode()
    )
    return folder.save(examples, "examples", partition_by=SPLIT)

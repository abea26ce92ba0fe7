"""Streaming sources: landing directories, the live feed, and stored tables replayed for backfills."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quarterwatt.cluster import task_count
from quarterwatt.sources.deliveries import ANY_FILE_AGE, DELIVERY_SCHEMA
from quarterwatt.sources.polls import POLL_SCHEMA
from quarterwatt.sources.rest import FEED_FORMAT, register_feed_source
from quarterwatt.sources.tables import (
    ACTUALS,
    DELIVERIES,
    FORECASTS,
    POLLS,
    read_table,
    get_table_path,
)
from quarterwatt.storage import files
from quarterwatt.storage.workspace import JobFolder
from quarterwatt.validation import require_columns

REPLAY_BATCHES_KEY = "spark.quarterwatt.replayBatches"
FILES_PER_BATCH_KEY = "spark.quarterwatt.filesPerBatch"
TRIGGER_INTERVAL_KEY = "spark.quarterwatt.triggerInterval"

_PRICE_SCHEMA = (
    "row_id bigint, zone_id bigint, datetime_utc timestamp, price_eur_mwh double"
)

# The first column of each schema is the load sequence number.
SCHEMAS = {
    FORECASTS: _PRICE_SCHEMA,
    ACTUALS: _PRICE_SCHEMA,
    DELIVERIES: DELIVERY_SCHEMA,
    POLLS: POLL_SCHEMA,
}

_SMALLEST_FILE, _LARGEST_FILE = 2**18, 2**27


def read_landing_stream(
    folder: JobFolder, data_dir: str, table_name: str, landing_dir: str | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in `<landing_dir>/<table_name>`.

    Without a landing directory, the stored table is replayed in approximate load order.
    """
    spark = folder.spark
    files_per_batch = int(spark.conf.get(FILES_PER_BATCH_KEY, "1000"))
    if landing_dir:
        path = f"{landing_dir}/{table_name}"
    else:
        path, files_per_replay_batch = _prepare_replay_files(
            folder, data_dir, table_name, StructType.fromDDL(SCHEMAS[table_name]).names
        )
        files_per_batch = min(files_per_batch, files_per_replay_batch)
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=ANY_FILE_AGE
    )
    return reader.schema(SCHEMAS[table_name]).parquet(path)


def read_feed_stream(
    folder: JobFolder, data_dir: str, dataset: str, options: Mapping[str, object] | None
) -> DataFrame:
    """Stream polls of one dataset using the given `price_feed` options, or replay `feed_polls` if there are none."""
    if not options:
        columns = [*StructType.fromDDL(POLL_SCHEMA).names, "polled_at"]
        replay_path, files_per_batch = _prepare_replay_files(
            folder, data_dir, POLLS, columns
        )
        options = {
            "transport": "replay",
            "recording": replay_path,
            "files_per_batch": files_per_batch,
        }
    register_feed_source(folder.spark)
    return (
        folder.spark.readStream.format(FEED_FORMAT)
        .options(**options)
        .option("dataset", dataset)
        .load()
    )


def process_available(
    stream_df: DataFrame,
    folder: JobFolder,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    from_feed: bool = False,
) -> None:
    """Call `process_batch` on each micro-batch available since the job's last checkpoint, then stop.

    If a trigger interval is configured, keep running until the query is stopped. With `availableNow`, Spark
    would read all available feed data as a single batch, so feed streams run until idle instead.
    """
    interval = folder.spark.conf.get(TRIGGER_INTERVAL_KEY, None)
    trigger = (
        {"processingTime": interval or "0 seconds"}
        if interval or from_feed
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", folder / "checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        if from_feed and not interval:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()


def _prepare_replay_files(
    folder: JobFolder, data_dir: str, table_name: str, columns: Sequence[str]
) -> tuple[str, int]:
    """Write a stored table as files range-partitioned by load sequence number, once per job directory.

    Returns the path of the files and the number of files per micro-batch.
    """
    spark = folder.spark
    batch_count = int(spark.conf.get(REPLAY_BATCHES_KEY, "3"))

    def write_replay_files(path: str) -> None:
        df = read_table(spark, data_dir, table_name)
        require_columns(df, columns, table_name)
        batch_bytes = (
            files.get_size_in_bytes(spark, get_table_path(data_dir, table_name))
            // batch_count
        )
        file_count = batch_count * task_count(
            spark, batch_bytes, _SMALLEST_FILE, _LARGEST_FILE
        )
        df.select(*columns).repartitionByRange(file_count, columns[0]).write.parquet(
            path
        )

    path = folder.once(f"replay_of_{table_name}", write_replay_files)
    file_count = sum(
        name.endswith(".parquet") for name in files.list_names(spark, path)
    )
    return path, max(1, math.ceil(file_count / batch_count))

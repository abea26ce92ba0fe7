"""Upserted price history tables, and quarantine tables for rejected input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from quarterwatt.cluster import cached, run_together
from quarterwatt.columns import DATASET, PRICE, ROW_ID, TIMESTAMP, ZONE
from quarterwatt.functions.clock import STORED_CALENDAR_FIELDS, calendar_columns
from quarterwatt.functions.numbers import finite_or_null
from quarterwatt.operators.incremental import Scope, blocks_of
from quarterwatt.operators.versions import get_latest_prices, upsert_rows
from quarterwatt.storage.keyed_table import KeyedTable
from quarterwatt.storage.workspace import JobFolder

CHANGE_TYPE = "change"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def open_delivery_history(folder: JobFolder) -> KeyedTable:
    """Open the table of prices from CSV deliveries. For duplicate keys, the last line of the latest file is kept."""
    schema = "zone_id bigint, dataset string, datetime_utc timestamp, price_eur_mwh double, file_id bigint, line_no int"
    return KeyedTable(
        folder.spark,
        folder / "history",
        schema,
        [ZONE, DATASET, TIMESTAMP],
        struct("file_id", "line_no"),
    )


def open_delivery_quarantine(folder: JobFolder) -> KeyedTable:
    """Open the quarantine table for rejected files (null `line_no`) and dropped lines."""
    return _open_quarantine(folder, "quarantine", "file_id", "line_no")


def open_feed_quarantine(folder: JobFolder, name: str = "quarantine") -> KeyedTable:
    """Open the quarantine table for malformed polls (null `position`) and malformed records."""
    return _open_quarantine(folder, name, "poll_id", "position")


def quarantine_invalid_prices(
    folder: JobFolder, table: DataFrame, name: str = "quarantine"
) -> None:
    """Quarantine the rows of a price table that have a null timestamp or a null or non-finite price."""
    schema = "row_id bigint, zone_id bigint, datetime_utc timestamp, price_eur_mwh double, reason string"
    reason = when(isnull(TIMESTAMP), "no stamp").when(
        isnull(finite_or_null(PRICE)), "no price"
    )
    quarantine = KeyedTable(
        folder.spark, folder / name, schema, [ROW_ID], precedence=ROW_ID, time=None
    )
    quarantine.upsert(table.withColumn("reason", reason).where(isnotnull("reason")))


def _open_quarantine(
    folder: JobFolder, name: str, source_id_col: str, position_col: str
) -> KeyedTable:
    schema = f"{source_id_col} bigint, {position_col} int, zone_id bigint, dataset string, reason string, detail string"
    return KeyedTable(
        folder.spark,
        folder / name,
        schema,
        [source_id_col, position_col],
        precedence=source_id_col,
        time=None,
    )


def upsert_or_quarantine(
    parsed_df: DataFrame, history: KeyedTable, quarantine: KeyedTable
) -> None:
    """Upsert rows with a timestamp and quarantine rows with a `reason`, caching the input to avoid parsing twice."""
    with cached(parsed_df):
        run_together(
            parsed_df.sparkSession,
            lambda: history.upsert(parsed_df.where(isnotnull(TIMESTAMP))),
            lambda: quarantine.upsert(parsed_df.where(isnotnull("reason"))),
        )


def price_history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the history table of one price series, keyed by zone and timestamp with last-write-wins semantics."""
    schema = (
        "zone_id bigint, datetime_utc timestamp, date_utc date, hour_utc int, minute_utc int, second_utc int, "
        "price_eur_mwh double, change string"
    )
    return KeyedTable(spark, path, schema, [ZONE, TIMESTAMP])


def get_or_create_price_history(
    folder: JobFolder, name: str, initial_df: DataFrame
) -> KeyedTable:
    """Open the job's `price_history_table`, seeding it with the cleaned series `initial_df` if it does not exist."""
    history = price_history_table(folder.spark, folder / name)
    if not history.exists():
        upsert_prices(history, initial_df.withColumn(CHANGE_TYPE, lit(KEPT)))
    return history


def get_or_create_history_from_table(
    folder: JobFolder, name: str, table: DataFrame
) -> KeyedTable:
    """Open the job's `price_history_table`, seeding it from a stored price table that later runs do not read."""
    history = price_history_table(folder.spark, folder / name)
    return (
        history
        if history.exists()
        else get_or_create_price_history(folder, name, get_latest_prices(table))
    )


def upsert_prices(history: KeyedTable, changes_df: DataFrame) -> DataFrame:
    """Upsert prices with their `change` column, adding the derived date and time columns."""
    return history.upsert(
        changes_df.withColumns(calendar_columns(TIMESTAMP, *STORED_CALENDAR_FIELDS))
    )


def detect_price_changes(history: KeyedTable, incoming_df: DataFrame) -> DataFrame:
    """Return the rows of a stored series that would insert or update a price, reading only their hours of history."""
    existing_df = history.read(Scope.of(blocks_of(incoming_df))).select(
        ZONE, TIMESTAMP, struct(PRICE).alias("_stored")
    )
    change_type = when(isnull("_stored"), INSERTED).when(
        ~col("_stored")[PRICE].eqNullSafe(col(PRICE)), UPDATED
    )
    joined_df = incoming_df.join(existing_df, [ZONE, TIMESTAMP], "left").withColumn(
        CHANGE_TYPE, change_type
    )
    return joined_df.where(isnotnull(CHANGE_TYPE)).drop("_stored")


def merge_prices(history: KeyedTable, incoming_df: DataFrame) -> DataFrame:
    """Upsert a stored series' new and changed prices, and return the full history with this merge's change types."""
    existing_df = history.read().withColumn(CHANGE_TYPE, lit(KEPT))
    return upsert_rows(
        existing_df, upsert_prices(history, detect_price_changes(history, incoming_df))
    )

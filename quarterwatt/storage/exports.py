"""Export predictions to downstream consumers as UTF-8 CSV files with a header row."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from quarterwatt.storage import files
from quarterwatt.storage.workspace import make_scratch_folder

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
}


def format_run_name(run_time: datetime | None = None) -> str:
    """Format a run's directory name, e.g. `20240331_234507`. Defaults to now; naive datetimes are treated as UTC."""
    timestamp = run_time or datetime.now(UTC)
    return (timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp).strftime(
        "%Y%m%d_%H%M%S"
    )


def write_csv(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write a directory of CSV files with second-precision timestamps, then read it back and return the result."""
    df.write.options(**_CSV_OPTIONS).csv(
        path, mode="overwrite" if replace else "errorifexists"
    )
    return df.sparkSession.read.options(**_CSV_OPTIONS).csv(
        path, schema=df.schema, mode="FAILFAST"
    )


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a small DataFrame, such as one row per zone, to a single sorted CSV file, overwriting any existing one."""
    spark = df.sparkSession
    staging_dir = make_scratch_folder(spark, "csv")
    df.repartition(1).sortWithinPartitions(df.columns).write.options(
        **_CSV_OPTIONS
    ).csv(staging_dir, mode="append")
    (part_file,) = (
        name for name in files.list_names(spark, staging_dir) if name.endswith(".csv")
    )
    files.copy_file(spark, f"{staging_dir}/{part_file}", path)

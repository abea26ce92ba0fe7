"""Jobs that load and validate delivered CSV files.

Every job reads the deliveries table, or the files under `csv_dir` if it is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

from quarterwatt.columns import (
    DATASET,
    PRICE,
    PRICE_DATASETS,
    TIMESTAMP,
    WEATHER_MEASURES,
    ZONE,
)
from quarterwatt.sources.deliveries import (
    EMPTY_FILE,
    INVALID_STAMP,
    MISSING_COLUMN,
    parse_deliveries,
    parse_price_deliveries,
    read_deliveries,
    with_header,
)
from quarterwatt.storage.histories import (
    open_delivery_history,
    open_delivery_quarantine,
    upsert_or_quarantine,
)
from quarterwatt.storage.workspace import JobFolder
from quarterwatt.validation import InputError

_MAX_REPORTED_PROBLEMS = 20


def csv_series_scan(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Read delivered price files into one typed row per line with a valid timestamp, keeping duplicates.

    Other lines are dropped. With `strict`, the read fails on the first invalid timestamp.
    """
    lines_df = parse_price_deliveries(read_deliveries(spark, data_dir, csv_dir))
    is_valid = isnotnull(TIMESTAMP)
    if strict:
        message = format_string(
            "Invalid stamp in line %d of file %d", "line_no", "file_id"
        )
        is_valid = when(col("reason") == INVALID_STAMP, raise_error(message)).otherwise(
            is_valid
        )
    return lines_df.where(is_valid).select(
        "file_id", "line_no", ZONE, DATASET, TIMESTAMP, PRICE
    )


def csv_history_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Upsert delivered price files into one typed history table and return its contents.

    For each zone, dataset and timestamp, the last line of the latest file takes precedence, even if
    its price is null. Unparseable files and lines are quarantined with a reason.
    """
    folder = JobFolder.open(spark, "csv_history_load", output_dir)
    history = open_delivery_history(folder)
    lines_df = parse_price_deliveries(read_deliveries(spark, data_dir, csv_dir))
    upsert_or_quarantine(lines_df, history, open_delivery_quarantine(folder))
    return history.read().drop("line_no")


def weather_csv_scan(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    time_column: str = "date",
) -> DataFrame:
    """Read delivered weather files into one row per line with a valid timestamp, keeping duplicates."""
    weather_files_df = read_deliveries(spark, data_dir, csv_dir).where(
        col(DATASET) == "weather"
    )
    lines_df = parse_deliveries(weather_files_df, time_column, WEATHER_MEASURES)
    return lines_df.where(isnotnull(TIMESTAMP)).select(
        "file_id", "line_no", ZONE, TIMESTAMP, *WEATHER_MEASURES
    )


def csv_parse_audit(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Count the unparseable timestamps and prices in each price file that has both columns.

    `strict_ok` is true if a strict reader, which rejects any invalid timestamp, would accept the file.
    """
    is_data_line = isnotnull("line_no")
    has_price_text = coalesce(col(f"{PRICE}_text") != "", lit(False))
    return (
        parse_price_deliveries(read_deliveries(spark, data_dir, csv_dir))
        .groupBy("file_id", ZONE, DATASET)
        .agg(
            count("line_no").alias("data_lines"),
            count_if(is_data_line & isnull(TIMESTAMP)).alias("bad_stamps"),
            count_if(is_data_line & ~has_price_text).alias("missing_prices"),
            count_if(has_price_text & isnull(PRICE)).alias("bad_prices"),
            F.min(TIMESTAMP).alias("first_stamp"),
            F.max(TIMESTAMP).alias("last_stamp"),
            count_if(col("reason").isin(EMPTY_FILE, MISSING_COLUMN)).alias(
                "_rejections"
            ),
        )
        .where(col("_rejections") == 0)
        .drop("_rejections")
        .withColumn("strict_ok", col("bad_stamps") == 0)
    )


def input_contract_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count the files that are empty or missing a required column, per zone and required price dataset.

    A zone/dataset pair passes if it has at least one file and no invalid files. With `strict`, failing
    pairs are written to the `problems` table, and the job then fails if there are any.
    """
    failure_conditions = {
        "empty_files": array_size("data_lines") == 0,
        "no_time_files": ~array_contains("header", TIMESTAMP),
        "no_price_files": ~array_contains("header", PRICE),
    }
    # Explode each file across all required datasets but count it only under its own, so missing pairs get a row too.
    matches_dataset = col("_delivered") == col(DATASET)
    report_df = (
        with_header(read_deliveries(spark, data_dir, csv_dir))
        .select(
            ZONE,
            col(DATASET).alias("_delivered"),
            *(condition.alias(name) for name, condition in failure_conditions.items()),
        )
        .withColumn(DATASET, explode(lit(list(PRICE_DATASETS))))
        .groupBy(ZONE, DATASET)
        .agg(
            count_if(matches_dataset).alias("files"),
            *(
                count_if(matches_dataset & col(name)).alias(name)
                for name in failure_conditions
            ),
        )
        .withColumn("passed", (col("files") > 0) & (greatest(*failure_conditions) == 0))
    )
    if strict:
        _fail_on_problems(
            report_df.where(~col("passed")),
            JobFolder.open(spark, "input_contract_check", output_dir),
        )
    return report_df


def _fail_on_problems(problems_df: DataFrame, folder: JobFolder) -> None:
    problems_df = folder.save(problems_df.drop("passed"), "problems")
    problem_count = problems_df.count()
    folder.report(problems=problem_count)
    if problem_count:
        preview = "\n".join(
            str(row.asDict())
            for row in problems_df.orderBy(ZONE, DATASET).take(_MAX_REPORTED_PROBLEMS)
        )
        raise InputError(
            f"{problem_count} required inputs are missing or faulty; {folder.result('problems')} lists them all:\n{preview}"
        )

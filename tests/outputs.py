"""Helpers for reading job outputs and collecting small DataFrames."""

import json
from pathlib import Path

from pyspark.sql import DataFrame


def get_latest_run_dir(output_dir: Path, job_name: str) -> Path:
    """Return the directory of a job's most recent run."""
    return max((output_dir / job_name / "runs").iterdir())


def read_latest_report(output_dir: Path, job_name: str) -> dict:
    """Read the JSON report from a job's most recent run."""
    return json.loads(
        (get_latest_run_dir(output_dir, job_name) / "report.json").read_text()
    )


def read_csv_lines(csv_dir: Path) -> tuple[set[str], list[str]]:
    """Return the distinct headers and sorted data lines of the CSV files in a directory."""
    lines_per_file = [
        path.read_text(encoding="utf-8").splitlines() for path in csv_dir.glob("*.csv")
    ]
    return {lines[0] for lines in lines_per_file}, sorted(
        line for lines in lines_per_file for line in lines[1:]
    )


def collect_tuples(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order and returning timestamps in UTC."""
    table = (df.select(*column_names) if column_names else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def values(df: DataFrame, column_name: str, order_by: str = "datetime_utc") -> list:
    """Collect the values of one column, sorted by the `order_by` column."""
    return [value for (value,) in collect_tuples(df.orderBy(order_by), column_name)]

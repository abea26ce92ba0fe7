"""Fail-fast input validation, with error messages that list everything that is missing."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when an input is missing, empty or lacks a required column."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], input_name: str
) -> None:
    """Raise `InputError` if `df` lacks any required column. Only the schema is inspected."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise InputError(
            f"Columns missing from {input_name}: {', '.join(missing_columns)}"
        )


def require_rows(row_count: int, description: str) -> None:
    """Raise `InputError` if a precomputed row count is zero."""
    if not row_count:
        raise InputError(
            f"There are no {description}; check that the inputs overlap in zone and time"
        )

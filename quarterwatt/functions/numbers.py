"""Arithmetic on prices that may be missing, negative or zero."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return a predicate that is true when all given columns are non-null."""
    return reduce(operator.and_, (isnotnull(name) for name in column_names))


def null_column_names(column_names: Iterable[str]) -> Column:
    """Return an array with the names of the given columns that are null in each row."""
    return array_compact(array(*(when(isnull(name), name) for name in column_names)))


def price_change_columns(current_col: str, predicted_col: str) -> dict[str, Column]:
    """Return the change from the current to the predicted price, in EUR/MWh and in percent.

    The percentage is relative to the signed current price, and is 0 when that price is 0. Both
    columns are null if either price is null.
    """
    change = col(predicted_col) - col(current_col)
    percentage = coalesce(try_divide(change, current_col) * 100, lit(0.0))
    return {
        "price_change": change,
        "price_change_pct": when(change.isNotNull(), percentage),
    }

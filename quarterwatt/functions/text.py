"""Human-readable formatting of prices and timestamps. Times are always in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_number,
    format_string,
    lit,
    regexp_replace,
    replace,
)

from quarterwatt.functions.clock import (
    QUARTER_HOUR,
    shift_time,
    utc_date,
    utc_hour,
    utc_minute,
    utc_second,
)


def format_fixed_point(value: Column | str, decimals: int) -> Column:
    """Format a number with fixed decimal places, without thousands separators or negative zero.

    `format_number` rounds the exact binary value with ties to even. `round`, `bround` and
    `format_string` round its shortest decimal form instead, and turn 2.675 into 2.68.
    """
    return regexp_replace(format_number(value, decimals), r",|\A-(?=[0.]+\z)", "")


def format_price(price: Column | str) -> Column:
    """Format a price, e.g. `-1234.50 EUR/MWh`."""
    return concat(format_fixed_point(price, 2), lit(" EUR/MWh"))


def change_text(change: Column | str, percentage: Column | str) -> Column:
    """Format a price change with its percentage, e.g. `10.00 EUR/MWh (-20.0%)`."""
    return concat(
        format_price(change), lit(" ("), format_fixed_point(percentage, 1), lit("%)")
    )


def format_period(start: Column | str) -> Column:
    """Format the quarter-hour period beginning at `start`, e.g. `23:45 - 00:00`."""
    end = shift_time(start, QUARTER_HOUR)
    return format_string(
        "%02d:%02d - %02d:%02d",
        utc_hour(start),
        utc_minute(start),
        utc_hour(end),
        utc_minute(end),
    )


def format_run_timestamp(timestamp: Column | str) -> Column:
    """Format a run timestamp, e.g. `20240331_234507`."""
    date_part = replace(utc_date(timestamp).cast("string"), lit("-"), lit(""))
    return concat(
        date_part,
        format_string(
            "_%02d%02d%02d",
            utc_hour(timestamp),
            utc_minute(timestamp),
            utc_second(timestamp),
        ),
    )

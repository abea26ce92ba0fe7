"""Strict parsing of timestamps, numbers and CSV text. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

from quarterwatt.functions.numbers import finite_or_null

_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d))Z?\z"
)
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Possessive quantifiers prevent regex recursion on long quoted fields.
_CSV_FIELD_PATTERN = r'\G( *+"(?:[^"]++|"")*+"[^,]*+|[^,]*+),'
_QUOTED_PATTERN = r'(?s)\A"(.*)"\z'


def parse_timestamp(text: Column | str) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` timestamp followed by `Z`, `+HH:MM`, `-HH:MM` or no offset (UTC).

    A `T` may replace the space. A `Z` is appended to every value and kept only if there is no
    other offset, so naive timestamps are never interpreted in the session time zone.
    """
    return regexp_extract(concat(text, lit("Z")), _TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp"
    )


def parse_number(text: Column | str) -> Column:
    """Parse a finite ASCII decimal number with an optional sign and exponent."""
    return finite_or_null(regexp_extract(text, _DECIMAL_PATTERN, 0).try_cast("double"))


def split_csv_lines(text: Column | str) -> Column:
    """Split file contents into non-empty lines, stripping the byte-order mark. LF and CRLF always end a line."""
    return array_remove(split(regexp_replace(text, "\\A\ufeff", ""), r"\r?\n"), "")


def split_csv_fields(line: Column) -> Column:
    """Split a line into raw fields. Commas inside double quotes are not treated as delimiters."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote_csv_field(field: Column) -> Column:
    """Strip a field's enclosing quotes, unescape doubled quotes and trim surrounding spaces."""
    unquoted = regexp_replace(trim(field), _QUOTED_PATTERN, "$1")
    return trim(replace(unquoted, lit('""'), lit('"')))

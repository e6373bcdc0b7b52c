"""Helpers for normalizing strings and parsing them into typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, length, lit, lpad

from martwright.functions.money import AMOUNT_TYPE
from martwright.functions.names import quoted

# Required string formats for source feeds. Spark's casts alone would also accept '2025',
# '1e3' or a time zone suffix, masking upstream data errors.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = (
    DATE_PATTERN + r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?"
)
AMOUNT_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"

TEXT_FORMATS = {
    "date": (TIME_PATTERN, "DATE"),
    "timestamp": (TIME_PATTERN, "TIMESTAMP_NTZ"),
    "decimal": (AMOUNT_PATTERN, AMOUNT_TYPE),
}


def parse_text(column: str, target_type: str) -> Column:
    """Parse a string column as a 'date', 'timestamp' or 'decimal'; malformed values become null.

    Surrounding spaces are trimmed, dates drop the time component, and decimals are rounded to
    two places with ties away from zero.
    """
    return expr(parse_text_sql(column, target_type))


def parse_text_sql(column: str, target_type: str) -> str:
    """Build the SQL expression for `parse_text`."""
    pattern, sql_type = TEXT_FORMATS[target_type]
    trimmed = f"trim({quoted(column)})"
    return rf"IF({trimmed} RLIKE r'\A{pattern}\z', try_cast({trimmed} AS {sql_type}), NULL)"


def parse_flag(column: str) -> Column:
    """Parse 'true' or 'false' case-insensitively. Other values, such as 'Y' or '0', become null."""
    trimmed = f"trim({quoted(column)})"
    return expr(
        rf"IF({trimmed} RLIKE r'(?i)\A(true|false)\z', CAST({trimmed} AS BOOLEAN), NULL)"
    )


def lower_case(column: str) -> Column:
    """Lowercase using Unicode's default case mapping. Plain `lower` depends on the JVM locale."""
    return expr(lower_case_sql(column))


def lower_case_sql(column: str) -> str:
    """Build the SQL expression for `lower_case`."""
    return f"collate(lower(collate({quoted(column)}, 'UNICODE')), 'UTF8_BINARY')"


def zero_pad(number: Column, width: int) -> Column:
    """Zero-pad a number to at least `width` digits. Unlike plain `lpad`, this never truncates."""
    digits = number.cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), "0")

"""TIMESTAMP_NTZ helpers that are independent of the session and system time zones."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def instant(moment: datetime | None) -> Column:
    """Build a TIMESTAMP_NTZ literal. `F.lit` would interpret the value in the system time zone."""
    return expr(timestamp_literal_sql(moment))


def timestamp_literal_sql(moment: datetime | None) -> str:
    """Build the SQL expression for `instant`."""
    if moment is None:
        return "CAST(NULL AS TIMESTAMP_NTZ)"
    if moment.tzinfo is not None:
        raise ValueError(f"Expected a time without zone, got {moment.isoformat()}")
    return f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"


def micros_between(start_sql: str, end_sql: str) -> Column:
    """Return the microseconds elapsed between two SQL timestamp expressions.

    `timestampdiff` uses the session time zone and is off by an hour across DST transitions.
    """
    return expr(
        f"CAST(CAST(({end_sql}) - ({start_sql}) AS DECIMAL(18,6)) * 1000000 AS BIGINT)"
    )


def epoch_micros(timestamp_sql: str) -> Column:
    """Convert a SQL timestamp expression to microseconds since the Unix epoch."""
    return micros_between("TIMESTAMP_NTZ '1970-01-01 00:00:00'", timestamp_sql)

"""Monetary types and aggregates. Amounts use exact decimals, never floating point."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

AMOUNT_TYPE = "DECIMAL(12,2)"
TOTAL_TYPE = "DECIMAL(22,2)"


def total(amount_sql: str, condition: str | None = None) -> Column:
    """Sum `amount_sql` over the rows matching `condition`, returning 0 if there are none."""
    filter_clause = f" FILTER (WHERE {condition})" if condition else ""
    return expr(f"CAST(coalesce(sum({amount_sql}){filter_clause}, 0) AS {TOTAL_TYPE})")

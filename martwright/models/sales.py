"""The shared definition of a sale, used by reports, features and streams."""

from pyspark.sql import DataFrame

from martwright.operators.dedup import current_records

IS_SALE = "order_status IS DISTINCT FROM 'cancelled'"


def current_sales(raw_orders: DataFrame) -> DataFrame:
    """Deduplicate orders to their latest version, then exclude cancelled orders."""
    return current_records(raw_orders).filter(IS_SALE)

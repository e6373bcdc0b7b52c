"""Staging models: rename and cast source columns for the warehouse, preserving row counts.

Casts are strict, so a malformed value fails the job. Feeds that may contain such values go through
`martwright.models.landing` first.
"""

from pyspark.sql import DataFrame

from martwright.functions.money import AMOUNT_TYPE
from martwright.functions.text import lower_case_sql

AUDIT_TIMESTAMP_EXPRS = (
    "CAST(created_at AS TIMESTAMP_NTZ) AS created_at",
    "CAST(updated_at AS TIMESTAMP_NTZ) AS updated_at",
)
STAGED_ORDER_EXPRS = (
    "order_id",
    "customer_id",
    "CAST(order_date AS DATE) AS order_date",
    "order_status",
    "channel AS order_channel",
    "shipping_city",
    "shipping_state",
    "shipping_country",
    f"CAST(total_amount AS {AMOUNT_TYPE}) AS order_amount",
    *AUDIT_TIMESTAMP_EXPRS,
)
STAGED_CUSTOMER_EXPRS = (
    "customer_id",
    "first_name",
    "last_name",
    "concat(first_name, ' ', last_name) AS full_name",
    f"{lower_case_sql('email')} AS email",
    "phone",
    "segment AS customer_segment",
    "tier AS customer_tier",
    "city",
    "state",
    "country",
    *AUDIT_TIMESTAMP_EXPRS,
)

# View name -> (source table, select expressions).
STAGING_VIEWS = {
    "stg_orders": ("raw_orders", STAGED_ORDER_EXPRS),
    "stg_customers": ("raw_customers", STAGED_CUSTOMER_EXPRS),
}


def stage_orders(orders: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Rename and cast raw order columns, dropping any others not in `passthrough_columns`."""
    return orders.selectExpr(*STAGED_ORDER_EXPRS, *passthrough_columns)


def stage_customers(customers: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Rename and cast raw customer columns, add `full_name` and lowercase `email`."""
    return customers.selectExpr(*STAGED_CUSTOMER_EXPRS, *passthrough_columns)

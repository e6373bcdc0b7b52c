"""Point-in-time customer features, computed only from data before the cutoff date."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull

from martwright.functions import total
from martwright.operators.dedup import current_records
from martwright.operators.extracts import latest_extract


def get_customers_as_of(customer_extracts_df: DataFrame, cutoff: date) -> DataFrame:
    """Return each customer's segment and tier from the latest extract before the cutoff."""
    extract_df = latest_extract(
        customer_extracts_df, before=datetime.combine(cutoff, time())
    )
    return current_records(extract_df).select("customer_id", "segment", "tier")


def build_order_features(sales_df: DataFrame, cutoff: date) -> DataFrame:
    """Compute count, spend, recency and channel features per customer from pre-cutoff sales.

    Sales are pre-aggregated by customer and channel, which also yields the most frequent channel.
    """
    is_recent = f"order_date >= date_sub(DATE '{cutoff}', 90)"
    main_channel = (
        "min(IF(channel IS NULL, NULL, struct(-sales AS rank, channel))).channel"
    )
    return (
        sales_df.filter(f"customer_id IS NOT NULL AND order_date < DATE '{cutoff}'")
        .groupBy("customer_id", "channel")
        .agg(
            expr("count(*) AS sales"),
            total("total_amount").alias("spend"),
            expr(f"count_if({is_recent}) AS recent_sales"),
            total("total_amount", is_recent).alias("recent_spend"),
            expr("min(order_date) AS first_day"),
            expr("max(order_date) AS last_day"),
        )
        .groupBy("customer_id")
        .agg(
            expr("sum(sales) AS order_count"),
            total("spend").alias("spend_amount"),
            expr("sum(recent_sales) AS order_count_90d"),
            total("recent_spend").alias("spend_90d_amount"),
            expr(f"datediff(DATE '{cutoff}', max(last_day)) AS recency_days"),
            expr(f"datediff(DATE '{cutoff}', min(first_day)) AS tenure_days"),
            expr(f"{main_channel} AS main_channel"),
        )
    )


def build_customer_features(
    sales_df: DataFrame, customer_extracts_df: DataFrame, cutoff: date
) -> DataFrame:
    """Build features for all customers as of the cutoff; missing counts and spend default to 0."""
    return (
        get_customers_as_of(customer_extracts_df, cutoff)
        .join(build_order_features(sales_df, cutoff), "customer_id", "left")
        .fillna(
            0, ["order_count", "spend_amount", "order_count_90d", "spend_90d_amount"]
        )
    )


def build_labelled_examples(
    sales_df: DataFrame,
    customer_extracts_df: DataFrame,
    cutoff: date,
    horizon_days: int,
) -> DataFrame:
    """Build training or evaluation examples for customers with a sale before the cutoff.

    The labels, `has_churned` (no sale) and `actual_amount` (spend), cover the `horizon_days`
    days starting at the cutoff.
    """
    labels_df = (
        sales_df.filter(
            f"datediff(order_date, DATE '{cutoff}') BETWEEN 0 AND {horizon_days - 1}"
        )
        .groupBy("customer_id")
        .agg(total("total_amount").alias("actual_amount"))
    )
    return (
        build_order_features(sales_df, cutoff)
        .join(get_customers_as_of(customer_extracts_df, cutoff), "customer_id", "left")
        .join(labels_df, "customer_id", "left")
        .withColumn("has_churned", isnull("actual_amount"))
        .fillna(0, ["actual_amount"])
    )

"""Customer reports: spend, retention and tier migration."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    expr,
    lit,
    nullif,
    row_number,
    when,
)

from martwright.functions import total
from martwright.functions.sketches import distinct_sketch_sql
from martwright.operators.history_analysis import with_previous_version
from martwright.operators.median import exact_median
from martwright.sources.schemas import TIERS
from martwright.sources.scratch import checkpoint_df


def _month_index_sql(date_expr: str) -> str:
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def _spend_per_customer(sales: DataFrame) -> DataFrame:
    """Aggregate sales to one row per customer to avoid skew in downstream joins."""
    return sales.groupBy("customer_id").agg(
        expr("count(*) AS order_count"), total("total_amount").alias("revenue_amount")
    )


def top_customers(sales: DataFrame, customers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` customers by spend in each state, breaking ties by customer ID.

    Spark applies the rank limit in each task before the shuffle, so large states do not cause skew.
    """
    state_window = Window.partitionBy("country", "state")
    rank_window = state_window.orderBy(desc("revenue_amount"), "customer_id")
    return (
        customers.join(_spend_per_customer(sales), "customer_id")
        .withColumn("spend_rank", row_number().over(rank_window))
        .filter(f"spend_rank <= {top_n}")
        .selectExpr(
            "country",
            "state",
            "spend_rank",
            "customer_id",
            "tier AS customer_tier",
            "order_count",
            "revenue_amount",
        )
    )


def tier_lifetime_spend(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute total, maximum and exact median spend per segment and tier, including non-buyers."""
    group_columns = ["customer_segment", "customer_tier"]
    customer_spend = checkpoint_df(
        customers.join(_spend_per_customer(sales), "customer_id", "left").selectExpr(
            "segment AS customer_segment",
            "tier AS customer_tier",
            "order_count",
            "coalesce(revenue_amount, 0) AS spend",
        )
    )
    return (
        customer_spend.unionByName(
            exact_median(customer_spend, group_columns, "spend"),
            allowMissingColumns=True,
        )
        .groupBy(*group_columns)
        .agg(
            expr("count(spend) AS customer_count"),
            expr("count(order_count) AS buyer_count"),
            total("spend").alias("total_spend_amount"),
            expr("max(spend) AS max_spend_amount"),
            expr("max(median) AS median_spend"),
        )
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each first-purchase cohort."""
    monthly_activity = (
        sales.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("customer_id", expr("trunc(order_date, 'month') AS month_start"))
        .agg(total("total_amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_window = Window.partitionBy("cohort_month")
    months_since = (
        f"{_month_index_sql('month_start')} - {_month_index_sql('cohort_month')}"
    )
    return (
        monthly_activity.groupBy(
            "cohort_month", expr(f"{months_since} AS months_since")
        )
        .agg(
            expr("count(*) AS active_customers"),
            total("revenue").alias("revenue_amount"),
        )
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention_rate",
            "revenue_amount",
        )
    )


def active_customers(orders: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct customers who ordered in the trailing window, for each day with orders.

    Orders are scanned once into daily HyperLogLog sketches. Only the sketches are replicated
    across the rolling windows.
    """
    return (
        orders.filter("order_date IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("order_date")
        .agg(expr(distinct_sketch_sql("customer_id")).alias("buyers"))
        .withColumn("age", expr(f"explode(sequence(0, {window_days - 1}))"))
        .groupBy(expr("date_add(order_date, age) AS order_date"))
        .agg(
            expr("hll_sketch_estimate(hll_union_agg(buyers)) AS active_estimate"),
            expr("min(age) = 0 AS has_orders"),
        )
        .filter("has_orders")
        .drop("has_orders")
    )


def tier_migration(history: DataFrame) -> DataFrame:
    """Count customer tier transitions per quarter, classified as 'up', 'down' or 'other'."""
    from_rank, to_rank = (
        nullif(array_position(lit(list(TIERS)), col(column)), lit(0))
        for column in ("from_tier", "to_tier")
    )
    direction = (
        when(to_rank > from_rank, "up")
        .when(to_rank < from_rank, "down")
        .otherwise("other")
    )
    return (
        with_previous_version(history, "customer_id", ["tier"])
        .filter("previous IS NOT NULL AND previous.tier IS DISTINCT FROM tier")
        .selectExpr(
            "customer_id",
            "trunc(CAST(valid_from AS DATE), 'quarter') AS quarter_start",
            "previous.tier AS from_tier",
            "tier AS to_tier",
        )
        .groupBy("quarter_start", "from_tier", "to_tier")
        .agg(
            direction.alias("direction"),
            expr("count(*) AS move_count"),
            expr("count(DISTINCT customer_id) AS customer_count"),
        )
    )


def customer_base_by_month(
    history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count customers per segment and tier at the start of each month overlapping the date range.

    Versions that cover the same months are aggregated before being exploded to one row per month.
    """
    start_month, end_month = (
        day.year * 12 + day.month - 1 for day in (start_date, end_date)
    )
    from_month_exclusive, to_month_inclusive = (
        _month_index_sql(f"CAST({column} - INTERVAL 1 MICROSECOND AS DATE)")
        for column in ("valid_from", "valid_to")
    )
    return (
        history.groupBy(
            expr("segment AS customer_segment"),
            expr("tier AS customer_tier"),
            expr(f"greatest({from_month_exclusive} + 1, {start_month}) AS first_month"),
            expr(f"least({to_month_inclusive}, {end_month}) AS last_month"),
        )
        .count()
        .filter("first_month <= last_month")
        .withColumn("number", expr("explode(sequence(first_month, last_month))"))
        .groupBy(
            expr("make_date(int(number DIV 12), number % 12 + 1, 1) AS month_start"),
            "customer_segment",
            "customer_tier",
        )
        .agg(expr("sum(count) AS customer_count"))
    )

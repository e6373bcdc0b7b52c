"""Sales trend reports. Inputs must have one row per order, line item, customer or product.

Orders are pre-aggregated by day or month, so date spines and windows only process aggregates.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    expr,
    isnotnull,
    lag,
    sort_array,
    trunc,
    when,
)

from martwright.functions import instant, total
from martwright.functions.money import TOTAL_TYPE
from martwright.models.sales import IS_SALE
from martwright.operators.skew import HotKeys, lookup_join
from martwright.sources.schemas import CHANNELS
from martwright.sources.scratch import checkpoint_df


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Compute orders, buyers and revenue per calendar day, with 7-day and month-to-date totals."""
    daily_totals = checkpoint_df(
        orders.filter("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(
            expr("count(*) AS order_count"),
            expr(f"count_if(NOT ({IS_SALE})) AS cancelled_count"),
            expr(f"count(DISTINCT IF({IS_SALE}, customer_id, NULL)) AS customer_count"),
            total("total_amount", IS_SALE).alias("revenue"),
        )
    )
    date_range = daily_totals.selectExpr(
        "sequence(min(order_date), max(order_date)) AS days"
    )
    date_spine = date_range.selectExpr(
        "explode(days) AS order_date", "true AS in_calendar"
    )
    exploded_totals = daily_totals.withColumn(
        "age", expr("explode(sequence(0, 6))")
    ).withColumn("order_date", expr("date_add(order_date, age)"))
    count_columns = ("order_count", "cancelled_count", "customer_count")
    month_window = Window.partitionBy(trunc("order_date", "month")).orderBy(
        "order_date"
    )
    return (
        exploded_totals.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("order_date")
        .agg(
            *[expr(f"sum(IF(age = 0, {name}, 0)) AS {name}") for name in count_columns],
            total("revenue", "age = 0").alias("revenue_amount"),
            total("revenue").alias("revenue_7d_amount"),
            expr("bool_or(in_calendar) AS in_calendar"),
        )
        .filter("in_calendar")
        .drop("in_calendar")
        .withColumn(
            "month_to_date_amount",
            F.sum("revenue_amount").over(month_window).cast(TOTAL_TYPE),
        )
    )


def channel_performance(orders: DataFrame) -> DataFrame:
    """Compute monthly orders, cancellation rate, revenue, revenue share and growth per channel."""
    channel_window = Window.partitionBy("order_channel").orderBy("month_start")
    has_prior_month = add_months(lag("month_start").over(channel_window), 1) == col(
        "month_start"
    )
    return (
        orders.filter("order_date IS NOT NULL")
        .groupBy(
            expr("trunc(order_date, 'month') AS month_start"),
            expr("channel AS order_channel"),
        )
        .agg(
            expr("count(*) AS order_count"),
            expr(f"count_if(NOT ({IS_SALE})) / count(*) AS cancel_rate"),
            total("total_amount", IS_SALE).alias("revenue_amount"),
        )
        .withColumn(
            "before", when(has_prior_month, lag("revenue_amount").over(channel_window))
        )
        .withColumn(
            "whole", F.sum("revenue_amount").over(Window.partitionBy("month_start"))
        )
        .selectExpr(
            "* EXCEPT (before, whole)",
            "try_divide(double(revenue_amount), double(whole)) AS revenue_share",
            "try_divide(double(revenue_amount - before), double(before)) AS revenue_growth",
        )
    )


def executive_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up sales from quarter, country and segment (`detail_level` 3) to a grand total (0).

    Sales are pre-aggregated per customer to avoid join skew from customers with many orders.
    """
    customer_sales = (
        orders.filter(IS_SALE)
        .groupBy(
            "customer_id",
            expr("trunc(order_date, 'quarter') AS quarter_start"),
            "shipping_country",
        )
        .agg(expr("count(*) AS sales"), total("total_amount").alias("revenue"))
    )
    segments = customers.selectExpr("customer_id", "segment AS customer_segment")
    # A placeholder row ensures the rollup emits a grand total even when there are no sales.
    placeholder = orders.sparkSession.sql("SELECT 0L AS sales")
    return (
        customer_sales.join(segments, "customer_id", "left")
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup("quarter_start", "shipping_country", "customer_segment")
        .agg(
            expr("3 - bit_count(grouping_id()) AS detail_level"),
            expr("sum(sales) AS order_count"),
            expr("count(DISTINCT customer_id) AS customer_count"),
            total("revenue").alias("revenue_amount"),
        )
        .filter("order_count > 0 OR detail_level = 0")
        .selectExpr("detail_level", "* EXCEPT (detail_level)")
    )


def status_backlog(
    orders: DataFrame,
    status_codes: DataFrame,
    as_of: datetime,
    stuck_after: timedelta = timedelta(days=7),
) -> DataFrame:
    """Aggregate orders by labelled status; open orders not updated in `stuck_after` are stuck."""
    status_totals = orders.groupBy(col("order_status").alias("found_status")).agg(
        expr("count(*) AS orders"),
        total("total_amount").alias("amount"),
        count_if(col("updated_at") < instant(as_of - stuck_after)).alias("untouched"),
        expr("min(created_at) AS oldest_created_at"),
    )
    return status_totals.join(
        status_codes, expr("found_status = order_status"), "full"
    ).selectExpr(
        "coalesce(order_status, found_status) AS order_status",
        "status_description",
        "is_terminal_state",
        "sort_order",
        "coalesce(orders, 0) AS order_count",
        "coalesce(amount, 0) AS order_amount",
        "IF(is_terminal_state, 0, coalesce(untouched, 0)) AS stuck_count",
        "oldest_created_at",
    )


def product_margin(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    hot_orders: HotKeys | None = None,
) -> DataFrame:
    """Compute units, revenue and margin per month, category and subcategory.

    Line items with a null total, quantity or cost count as uncosted and add no margin. Items are
    pre-aggregated by product and month before the product join to avoid skew from best sellers.
    """
    order_months = orders.filter(f"{IS_SALE} AND order_date IS NOT NULL").selectExpr(
        "order_id", "trunc(order_date, 'month') AS month_start"
    )
    is_priced = "line_total IS NOT NULL AND quantity IS NOT NULL"
    sold_items = lookup_join(
        items,
        "order_id",
        order_months,
        how="inner",
        hot=hot_orders,
        spread_by="order_item_id",
    )
    return (
        sold_items.groupBy("month_start", "product_id")
        .agg(
            expr("count(*) AS lines"),
            expr("sum(quantity) AS units"),
            expr("sum(line_total) AS revenue"),
            expr(f"count_if({is_priced}) AS priced_lines"),
            expr(f"sum(quantity) FILTER (WHERE {is_priced}) AS priced_units"),
            expr(f"sum(line_total) FILTER (WHERE {is_priced}) AS priced_revenue"),
        )
        .join(products, "product_id", "left")
        .groupBy("month_start", "category", "subcategory")
        .agg(
            expr("sum(lines) AS line_count"),
            expr("coalesce(sum(units), 0) AS unit_count"),
            total("revenue").alias("revenue_amount"),
            total("priced_revenue - priced_units * cost_price").alias("margin_amount"),
            expr(
                "sum(lines - IF(cost_price IS NULL, 0, priced_lines)) AS uncosted_lines"
            ),
        )
    )


def volume_anomalies(orders: DataFrame, weeks: int = 8, factor: int = 2) -> DataFrame:
    """Find days when a channel's orders exceed `baseline * factor` or are below `baseline / factor`.

    The baseline is the median order count for the same weekday over the preceding `weeks` weeks.
    Days without orders count as zero.
    """
    daily_counts = checkpoint_df(
        orders.filter(col("channel").isin(*CHANNELS) & isnotnull("order_date"))
        .groupBy("channel", "order_date")
        .count()
    )
    start_date = daily_counts.selectExpr(
        f"date_add(min(order_date), {7 * weeks})"
    ).scalar()
    end_date = daily_counts.selectExpr("max(order_date)").scalar()
    median_sql = f"(past[{(weeks - 1) // 2}] + past[{weeks // 2}]) / 2"
    return (
        daily_counts.withColumn("age", expr(f"explode(sequence(0, {weeks}))"))
        .groupBy(
            expr("date_add(order_date, 7 * age) AS order_date"),
            expr("channel AS order_channel"),
        )
        .agg(
            expr("sum(IF(age = 0, count, 0)) AS order_count"),
            sort_array(
                array(
                    *[expr(f"sum(IF(age = {n + 1}, count, 0))") for n in range(weeks)]
                )
            ).alias("past"),
        )
        .filter(col("order_date").between(start_date, end_date))
        .withColumn("baseline_count", expr(median_sql))
        .selectExpr(
            "* EXCEPT (past)",
            f"""CASE WHEN order_count > baseline_count * {factor} THEN 'spike'
                     WHEN order_count * {factor} < baseline_count THEN 'drop' END AS anomaly""",
        )
        .filter("baseline_count > 0 AND anomaly IS NOT NULL")
    )

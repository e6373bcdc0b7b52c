"""Report jobs. Each takes a Spark session and the source data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.models.sales import current_sales
from martwright.operators.dedup import current_records
from martwright.operators.skew import find_hot_keys
from martwright.plans.history_queries import customer_history
from martwright.reports import customers, revenue
from martwright.sources.declared import open_sources
from martwright.sources.tables import Namespace


def _read_current_records(
    spark: SparkSession, data_dir: str, source_name: str
) -> DataFrame:
    return current_records(open_sources(spark, data_dir).read(source_name))


def _read_current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_sales(open_sources(spark, data_dir).read("raw_orders"))


def rpt_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily order counts, buyer counts and revenue, with rolling totals."""
    table = Namespace.scratch(spark, "reports")["rpt_daily_revenue"]
    table.replace(
        revenue.daily_revenue(_read_current_records(spark, data_dir, "raw_orders"))
    )
    return table.read()


def rpt_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, revenue share, cancellation rate and growth per channel."""
    return revenue.channel_performance(
        _read_current_records(spark, data_dir, "raw_orders")
    )


def rpt_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by quarter, country and customer segment, with subtotals and a grand total."""
    return revenue.executive_summary(
        _read_current_records(spark, data_dir, "raw_orders"),
        _read_current_records(spark, data_dir, "raw_customers"),
    )


def rpt_order_status_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Count all orders, and open orders not updated for over a week, by fulfilment status."""
    status_codes = open_sources(spark, data_dir).read("order_status_codes")
    return revenue.status_backlog(
        _read_current_records(spark, data_dir, "raw_orders"), status_codes, as_of
    )


def rpt_product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly units, revenue and margin by product category."""
    items = open_sources(spark, data_dir).read("raw_order_items")
    return revenue.product_margin(
        current_records(items),
        _read_current_records(spark, data_dir, "raw_orders"),
        _read_current_records(spark, data_dir, "raw_products"),
        hot_orders=find_hot_keys(items, "order_id"),
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in each channel's daily orders against a same-weekday baseline."""
    return revenue.volume_anomalies(
        _read_current_records(spark, data_dir, "raw_orders")
    )


def rpt_top_customers(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the `top_n` customers by spend in each state."""
    return customers.top_customers(
        _read_current_sales(spark, data_dir),
        _read_current_records(spark, data_dir, "raw_customers"),
        top_n,
    )


def rpt_tier_lifetime_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime spend per segment and tier, to check whether tiers align with spend."""
    return customers.tier_lifetime_spend(
        _read_current_sales(spark, data_dir),
        _read_current_records(spark, data_dir, "raw_customers"),
    )


def rpt_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for each first-purchase cohort."""
    return customers.cohort_retention(_read_current_sales(spark, data_dir))


def approx_active_customers(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Estimate distinct customers who ordered in the trailing window, for each day with orders."""
    return customers.active_customers(
        open_sources(spark, data_dir).read("raw_orders"), window_days
    )


def rpt_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer tier transitions per quarter."""
    history, _ = customer_history(open_sources(spark, data_dir))
    return customers.tier_migration(history)


def rpt_customer_base_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per segment and tier at the start of each month that the runs span."""
    history, run_times = customer_history(open_sources(spark, data_dir))
    timestamps = run_times or [datetime.min]
    return customers.customer_base_by_month(
        history, timestamps[0].date(), timestamps[-1].date()
    )

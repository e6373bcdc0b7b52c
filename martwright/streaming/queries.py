"""Predefined streaming queries. Each takes a session and the source data directory.

Each query processes all available data into a new warehouse, stops, and returns its target table.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.models.marts import FACT_ORDER_COLUMNS
from martwright.sources.declared import open_sources
from martwright.sources.schemas import CUSTOMERS
from martwright.sources.tables import Namespace
from martwright.streaming.jobs import JOBS, start_job


def _run_job_to_completion(
    spark: SparkSession, data_dir: str, job_name: str
) -> DataFrame:
    warehouse = Namespace.scratch(spark, "streams")
    start_job(job_name, open_sources(spark, data_dir), warehouse).awaitTermination()
    return warehouse[JOBS[job_name]].read()


def stream_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table from the landing stream, looking up customers in each batch."""
    return _run_job_to_completion(spark, data_dir, "fact").select(*FACT_ORDER_COLUMNS)


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 customer history from the change stream, handling late-arriving data."""
    return _run_job_to_completion(spark, data_dir, "history").select(
        *CUSTOMERS, "valid_from", "valid_to"
    )


def stream_contract_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order contract violations per ingest date."""
    return _run_job_to_completion(spark, data_dir, "violations")


def stream_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order feed per source file, including files loaded more than once."""
    return _run_job_to_completion(spark, data_dir, "dedup").drop("file_bucket")


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day and channel, adjusting for order updates and cancellations."""
    return _run_job_to_completion(spark, data_dir, "revenue")


def stream_freshness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between loads that exceed a landing feed's freshness thresholds."""
    return _run_job_to_completion(spark, data_dir, "gaps")


def stream_order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each order reached each fulfilment status, and its delivery duration."""
    return _run_job_to_completion(spark, data_dir, "milestones").drop("first_month")

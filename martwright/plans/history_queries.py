"""SCD Type 2 history jobs. Each takes a Spark session and the source data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.names import Names
from martwright.operators import extracts, history_analysis
from martwright.operators.dedup import current_records
from martwright.operators.history import RUN_COLUMNS, record_snapshot, rows_as_of
from martwright.operators.skew import find_hot_keys
from martwright.plans import steps
from martwright.session import run_concurrently
from martwright.sources.declared import Sources, open_sources
from martwright.sources.schemas import CUSTOMERS, ORDERS, key_of
from martwright.sources.tables import Namespace

CUSTOMER_ATTRIBUTES = tuple(
    name
    for name in CUSTOMERS
    if name not in ("customer_id", "created_at", "updated_at")
)


def _snapshot_each_run(
    spark: SparkSession, data_dir: str, source: str, target: str, watch: Names = ()
) -> DataFrame:
    archive = open_sources(spark, data_dir).read(source)
    warehouse = Namespace.scratch(spark, "warehouse")
    run_times = extracts.run_times(archive) or [datetime.min]
    extracts_by_run = {
        run_at: extracts.extract_at(archive, run_at) for run_at in run_times
    }

    def record_snapshots() -> None:
        for run_at, extract in extracts_by_run.items():
            record_snapshot(
                warehouse[target], extract, key_of(source), run_at, watch=watch
            )

    def report_key_issues() -> None:
        for run_at, extract in extracts_by_run.items():
            steps.report_key_issues(warehouse, {source: extract}, run_at)

    run_concurrently(spark, record_snapshots, report_key_issues)
    return warehouse[target].read()


def snap_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 customer history, taking one snapshot per archived extract."""
    history = _snapshot_each_run(spark, data_dir, "customer_extracts", "snap_customers")
    return history.drop(*RUN_COLUMNS)


def snap_customers_all_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `snap_customers`, but also version changes where `updated_at` did not advance.

    These versions are valid from the run that detected them. This captures the updates that
    `scd2_missed_edits` reports.
    """
    history = _snapshot_each_run(
        spark,
        data_dir,
        "customer_extracts",
        "snap_customers",
        watch=CUSTOMER_ATTRIBUTES,
    )
    return history.drop(*RUN_COLUMNS)


def snap_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 order history, so past statuses and amounts stay queryable."""
    history = _snapshot_each_run(spark, data_dir, "order_extracts", "snap_orders")
    return history.select(*ORDERS, "valid_from", "valid_to")


def customer_history(sources: Sources) -> tuple[DataFrame, list[datetime]]:
    """Compute the `snap_customers` history in a single pass and return it with its run times."""
    archive = sources.read("customer_extracts")
    run_times = extracts.run_times(archive)
    return extracts.replay_history(archive, "customer_id", run_times), run_times


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer history and rebuild the current customer dimension from it."""
    history, _ = customer_history(open_sources(spark, data_dir))
    warehouse = Namespace.scratch(spark, "warehouse")
    warehouse["snap_customers"].replace(history, partition_by="is_newest")
    steps.replace_dimension(warehouse)
    return warehouse["dim_customers"].read()


def scd2_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 3, 15)
) -> DataFrame:
    """Return the customer versions that were valid at `as_of`."""
    history, _ = customer_history(open_sources(spark, data_dir))
    return rows_as_of(history, as_of).select(*CUSTOMERS, "valid_from", "valid_to")


def scd2_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, reinserted, changed, deleted and unchanged customers per snapshot run."""
    history, run_times = customer_history(open_sources(spark, data_dir))
    return history_analysis.run_summary(history, "customer_id", run_times)


def scd2_missed_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer updates that the history missed because `updated_at` did not advance."""
    sources = open_sources(spark, data_dir)
    history, _ = customer_history(sources)
    archive = sources.read("customer_extracts")
    return history_analysis.find_missed_updates(
        history, archive, "customer_id", CUSTOMER_ATTRIBUTES
    )


def scd2_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer hard delete in the source, with the reinsertion time, if any."""
    history, _ = customer_history(open_sources(spark, data_dir))
    return history_analysis.find_deletions(history, "customer_id")


def fact_orders_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's segment and tier as of the order's creation time."""
    sources = open_sources(spark, data_dir)
    orders = sources.read("raw_orders")
    (history, _), hot_keys = run_concurrently(
        spark,
        lambda: customer_history(sources),
        lambda: find_hot_keys(orders, "customer_id"),
    )
    current_orders = current_records(orders).selectExpr(
        "order_id", "customer_id", "created_at", "total_amount AS order_amount"
    )
    return history_analysis.join_as_of(
        current_orders,
        history,
        "customer_id",
        "created_at",
        ["scd_id", "segment", "tier"],
        hot=hot_keys,
    ).selectExpr(
        *current_orders.columns,
        "version_then.scd_id",
        "version_then.segment AS segment_at_order",
        "version_then.tier AS tier_at_order",
        "version_now.tier AS current_tier",
    )

"""Warehouse jobs. Each takes a Spark session and the source data directory.

Jobs run against a new warehouse in the cluster's shared directory and return the data they wrote.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.contracts.runner import check_and_store
from martwright.contracts.sales import MART_CONTRACT
from martwright.functions import instant
from martwright.models.marts import FACT_ORDER_COLUMNS
from martwright.operators import extracts
from martwright.operators.combine import row_counts, union_labelled
from martwright.operators.dedup import current_records
from martwright.operators.incremental import (
    merge_actions,
    merge_into,
    filter_after_watermark,
)
from martwright.plans import build, maintenance, steps
from martwright.plans.deliveries import (
    Archive,
    Delivery,
    load_customers,
    load_delivery,
    restore_warehouse,
    split_by_run,
)
from martwright.plans.gate import read_run_log, run_warehouse
from martwright.session import run_concurrently, create_small_df
from martwright.sources.declared import open_sources
from martwright.sources.scratch import checkpoint_df
from martwright.sources.tables import Namespace

RUN_AT = datetime(2026, 1, 1, 12)


def gated_warehouse_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each archived delivery, subject to data contract checks, and return the run log."""
    warehouse = Namespace.scratch(spark, "warehouse")
    run_warehouse(spark, data_dir, warehouse.root)
    return read_run_log(warehouse)


def star_schema_build(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Build and validate a warehouse from the raw sources, and return `fact_orders`."""
    warehouse = Namespace.scratch(spark, "warehouse", in_catalog=True)
    build_result = build.build_warehouse(
        open_sources(spark, data_dir), warehouse, run_at
    )
    build_result.report.enforce(strict=False)
    return steps.read_fact(warehouse)


def bronze_star_schema_build(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Build and validate a warehouse from all-string landing feeds, and return `fact_orders`."""
    warehouse = Namespace.scratch(spark, "warehouse")
    build_result = build.build_from_landing(
        open_sources(spark, data_dir), warehouse, run_at
    )
    build_result.report.enforce(strict=False)
    return steps.read_fact(warehouse)


def changed_model_rebuild(
    spark: SparkSession, data_dir: str, changed: tuple[str, ...] = ("snap_customers",)
) -> DataFrame:
    """Build a warehouse, rebuild changed and downstream models, and return a summary per model."""
    sources = open_sources(spark, data_dir)
    warehouse = Namespace.scratch(spark, "warehouse")
    delivery = Delivery.of_sources(sources, RUN_AT)
    run_concurrently(
        spark,
        lambda: warehouse["order_status_codes"].replace(
            sources.read("order_status_codes")
        ),
        lambda: build.store_marts(warehouse, delivery),
    )
    build_result = build.rebuild_changed(
        sources, warehouse, changed, RUN_AT + timedelta(hours=1)
    )
    model_summaries = [
        (
            model,
            model in build_result.models,
            sum(result.table_name == model for result in build_result.report.results),
            sum(result.table_name == model for result in build_result.report.failed),
        )
        for model in build.MODELS
    ]
    schema = (
        "model_name string, was_run boolean, checks_run bigint, checks_failed bigint"
    )
    return (
        row_counts(build.read_models(warehouse, delivery))
        .toDF("model_name", "row_count")
        .join(create_small_df(spark, model_summaries, schema), "model_name")
        .select("model_name", "was_run", "row_count", "checks_run", "checks_failed")
    )


def mart_check_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Write and validate the dimension and fact tables, then save and return the check report.

    Failures are logged, or raised as `ContractViolation` if `strict`.
    """
    warehouse = Namespace.scratch(spark, "warehouse")
    build.store_marts(
        warehouse, Delivery.of_sources(open_sources(spark, data_dir), RUN_AT)
    )
    marts = {name: warehouse[name].read() for name in MART_CONTRACT}
    return check_and_store(
        marts, MART_CONTRACT, warehouse["check_reports"], RUN_AT, strict
    )


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the product dimension."""
    warehouse = Namespace.scratch(spark, "warehouse")
    build.build_product_dimension(
        open_sources(spark, data_dir), warehouse, RUN_AT
    ).report.enforce()
    return warehouse["dim_products"].read()


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the line item fact table, with foreign keys to orders and products."""
    warehouse = Namespace.scratch(spark, "warehouse")
    build_result = build.build_line_fact(
        open_sources(spark, data_dir), warehouse, RUN_AT
    )
    build_result.report.enforce(strict=False)
    return warehouse["fact_order_items"].read()


def fact_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived deliveries in sequence, upserting orders newer than the watermark."""
    archive = Archive.of_sources(open_sources(spark, data_dir))
    warehouse = Namespace.scratch(spark, "warehouse")
    for delivery in archive.deliveries() or [archive.last()]:
        load_delivery(warehouse, delivery)
    return steps.read_fact(warehouse)


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure before the last run's fact merge, restart, then repeat the last run.

    Returns every stored history version and fact row with the run that wrote it.
    """
    archive = Archive.of_sources(open_sources(spark, data_dir))
    with split_by_run(archive) as archive:
        deliveries = archive.deliveries() or [archive.last()]
        interrupted = Namespace.scratch(spark, "warehouse")
        for delivery in deliveries[:-1]:
            load_delivery(interrupted, delivery)
        load_customers(interrupted, deliveries[-1])

        restarted = Namespace(spark, interrupted.root)
        for delivery in [*deliveries, deliveries[-1]]:
            load_delivery(restarted, delivery)
    common_columns = ("customer_id", "updated_at")
    history = restarted["snap_customers"].read()
    fact = restarted["fact_orders"].read()
    return union_labelled(
        {
            "snap_customers": history.selectExpr(
                "scd_id AS record_id",
                *common_columns,
                "coalesce(closed_by, opened_by) AS written_at"
            ),
            "fact_orders": fact.selectExpr(
                "order_id AS record_id", *common_columns, "written_at"
            ),
        }
    )


def _prepare_loaded_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Namespace, Delivery]:
    """Return a warehouse restored to its state after all archived runs, and the last delivery."""
    archive = Archive.of_sources(open_sources(spark, data_dir))
    warehouse = Namespace.scratch(spark, "warehouse")
    restore_warehouse(warehouse, archive)
    return warehouse, archive.last()


def fact_orders_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the fact table, adding late-arriving orders and removing deleted ones."""
    warehouse, delivery = _prepare_loaded_warehouse(spark, data_dir)
    load_delivery(warehouse, delivery, full_refresh=True)
    return steps.read_fact(warehouse)


def changed_model_deploy(
    spark: SparkSession, data_dir: str, changed: tuple[str, ...] = ("stg_orders",)
) -> DataFrame:
    """Rerun changed models on a loaded warehouse and return each fact row with its merge action."""
    warehouse, delivery = _prepare_loaded_warehouse(spark, data_dir)
    previous_fact = steps.read_fact(warehouse)
    deployed_at = max(RUN_AT, delivery.run_at + timedelta(hours=1))
    build_result = build.rebuild_changed(
        open_sources(spark, data_dir), warehouse, changed, deployed_at
    )
    build_result.report.enforce(strict=False)
    fact = warehouse["fact_orders"].read()
    is_merged = col("written_at") == instant(deployed_at)
    unchanged = fact.filter(~is_merged).withColumn("merge_action", lit("kept"))
    result = unchanged.unionByName(
        merge_actions(previous_fact, fact.filter(is_merged), "order_id")
    )
    return result.select(*FACT_ORDER_COLUMNS, "merge_action")


def incremental_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that differ between the incrementally loaded fact table and a full refresh."""
    return maintenance.find_fact_drift(*_prepare_loaded_warehouse(spark, data_dir))


def fact_orders_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 1, 1),
    end_date: date = date(2025, 3, 31),
) -> DataFrame:
    """Backfill the fact table for an order date range; `was_backfilled` flags the merged rows."""
    warehouse, delivery = _prepare_loaded_warehouse(spark, data_dir)
    backfilled_at = delivery.run_at + timedelta(hours=1)
    maintenance.backfill_orders(
        warehouse, delivery, start_date, end_date, backfilled_at
    )
    was_backfilled = (col("written_at") == instant(backfilled_at)).alias(
        "was_backfilled"
    )
    return warehouse["fact_orders"].read().select(*FACT_ORDER_COLUMNS, was_backfilled)


def customer_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill keys for late-arriving customers and return all orders that had an unmatched key."""
    warehouse, _ = _prepare_loaded_warehouse(spark, data_dir)
    return maintenance.repair_customer_keys(warehouse)


def orders_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every order extract, keeping late-arriving rows and soft-deleting missing orders."""
    archive = open_sources(spark, data_dir).read("order_extracts")
    table = Namespace.scratch(spark, "warehouse")["orders"]
    for run_at in extracts.run_times(archive) or [datetime.min]:
        maintenance.mirror_orders(table, extracts.extract_at(archive, run_at), run_at)
    return table.read()


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest order extract, upsert raw orders, and return rows with their merge action."""
    sources = open_sources(spark, data_dir)
    warehouse = Namespace.scratch(spark, "warehouse")
    target = extracts.latest_extract(sources.read("order_extracts"))
    changes = sources.read("raw_orders")
    table = warehouse["orders"]
    run_concurrently(
        spark,
        lambda: table.replace(
            current_records(target).withColumn("merge_action", lit("kept"))
        ),
        lambda: steps.report_key_issues(
            warehouse, {"target": target, "changes": changes}, RUN_AT
        ),
    )
    merge_into(
        table,
        merge_actions(table.read(), current_records(changes), "order_id"),
        "order_id",
    )
    return table.read()


def incremental_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark and the loaded and skipped order counts for each incremental run."""
    archive = open_sources(spark, data_dir).read("order_extracts")
    watermarks = extracts.compute_run_watermarks(
        archive, "order_id", extracts.run_times(archive)
    )
    return extracts.audit_incremental(
        archive, "order_id", watermarks
    ).withColumnsRenamed(
        {
            "source_rows": "source_orders",
            "inserted_rows": "inserted_orders",
            "updated_rows": "updated_orders",
            "stored_rows": "fact_rows",
        }
    )


def incremental_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the next load, returning raw orders newer than the fact table's watermark.

    `merge_action` indicates whether each row would be an insert or an update.
    """
    sources = open_sources(spark, data_dir)
    archive = sources.read("order_extracts").select(
        "order_id", "updated_at", "extracted_at"
    )
    watermarks = extracts.compute_run_watermarks(
        archive, "order_id", extracts.run_times(archive)
    )
    loaded = checkpoint_df(extracts.replay_incremental(archive, "order_id", watermarks))
    delta = current_records(filter_after_watermark(sources.read("raw_orders"), loaded))
    return merge_actions(loaded, delta, "order_id")


def extract_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed of inserts, updates and deletes from successive full order extracts."""
    archive = open_sources(spark, data_dir).read("order_extracts")
    return extracts.change_feed(archive, "order_id", extracts.run_times(archive))

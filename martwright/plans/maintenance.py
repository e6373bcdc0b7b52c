"""Reconciliation, backfills and repairs for watermark-based incremental loads."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.functions import instant, struct_of
from martwright.models.marts import FACT_ORDER_COLUMNS
from martwright.models.staging import stage_orders
from martwright.operators.dedup import current_records
from martwright.operators.incremental import high_water_mark, merge_into, reconcile
from martwright.operators.skew import find_hot_keys, lookup_join
from martwright.plans import steps
from martwright.plans.deliveries import Delivery, build_delivery_fact
from martwright.sources.tables import Mark, Namespace, Table


def find_fact_drift(warehouse: Namespace, delivery: Delivery) -> DataFrame:
    """Return orders that differ between the fact table and a full refresh. Nothing is written."""
    refreshed = build_delivery_fact(warehouse, delivery).selectExpr(*FACT_ORDER_COLUMNS)
    return reconcile(steps.read_fact(warehouse), refreshed, "order_id").selectExpr(
        "order_id",
        "difference",
        "changed_columns",
        "actual.updated_at AS incremental_updated_at",
        "expected.updated_at AS refreshed_updated_at",
    )


def backfill_orders(
    warehouse: Namespace,
    delivery: Delivery,
    start_date: date,
    end_date: date,
    written_at: datetime,
) -> None:
    """Upsert the delivery's orders in a date range into the fact table, even with old `updated_at`.

    Orders after the watermark are left to the next run. Merging them here would advance the
    watermark past changes outside the range, which that run would then skip.
    """
    fact = warehouse.existing("fact_orders")
    is_after_watermark = col("updated_at") > high_water_mark(fact.read()).scalar()
    in_range = col("order_date").between(start_date, end_date)
    backfill_rows = steps.fact_rows(
        warehouse,
        current_records(delivery.orders).filter(
            in_range & ~is_after_watermark.eqNullSafe(True)
        ),
        current_records(delivery.customers),
        written_at,
        find_hot_keys(delivery.orders.filter(in_range), "customer_id"),
    )
    merge_into(fact, backfill_rows, "order_id")


def repair_customer_keys(warehouse: Namespace) -> DataFrame:
    """Backfill null `customer_key` values for late-arriving customers; nothing else changes.

    Returns every order whose key had no match in the dimension, with its `outcome`: 'repaired',
    'unknown' (the customer is still missing) or 'deleted' (the customer has been removed).
    """
    fact = warehouse["fact_orders"]
    existing = fact.read()
    dim_keys = (
        warehouse["dim_customers"]
        .read()
        .selectExpr("customer_id", "customer_key AS found_key")
    )
    hot_keys = find_hot_keys(existing, "customer_id")

    def join_customer_keys(orders: DataFrame) -> DataFrame:
        return lookup_join(
            orders, "customer_id", dim_keys, hot=hot_keys, spread_by="order_id"
        )

    joined = join_customer_keys(existing)
    partitions = fact.partitions_of(
        joined.filter("customer_key IS NULL AND found_key IS NOT NULL")
    )
    if partitions:
        affected = fact.read(partitions)
        rekeyed = join_customer_keys(
            affected.filter("customer_key IS NULL").drop("customer_key")
        )
        repaired = affected.filter("customer_key IS NOT NULL").unionByName(
            rekeyed.withColumnRenamed("found_key", "customer_key")
        )
        fact.replace_partitions(repaired, partitions)
    return joined.filter("customer_key IS NULL OR found_key IS NULL").selectExpr(
        "order_id",
        "customer_id",
        "customer_key AS old_customer_key",
        "coalesce(customer_key, found_key) AS new_customer_key",
        """CASE WHEN customer_key IS NOT NULL THEN 'deleted'
                WHEN found_key IS NOT NULL THEN 'repaired'
                ELSE 'unknown' END AS outcome""",
    )


def mirror_orders(table: Table, orders: DataFrame, run_at: datetime) -> None:
    """Upsert a full order extract, keeping late-arriving rows and soft-deleting missing orders.

    Each order is compared with its own stored `updated_at` instead of a table-wide watermark.
    `loaded_at` is the run that last wrote the row; `is_deleted` flags orders not in the extract.
    The comparison covers every stored row, so the merge is a single join and a single write.
    """
    mark = Mark.of_run(run_at)
    if table.has(mark):
        return
    incoming = stage_orders(current_records(orders)).withColumn(
        "loaded_at", instant(run_at)
    )
    existing = table.read() if table.exists() else incoming.limit(0)
    row_struct = struct_of(incoming.columns)
    is_newer = (
        "stored IS NULL OR struct(delivered.updated_at) > struct(stored.updated_at)"
    )
    merged = (
        existing.select("order_id", row_struct.alias("stored"))
        .join(
            incoming.select("order_id", row_struct.alias("delivered")),
            "order_id",
            "full",
        )
        .selectExpr(
            f"IF({is_newer}, delivered, stored) AS kept",
            "delivered IS NULL AS is_deleted",
        )
        .select("kept.*", "is_deleted")
    )
    table.replace(merged, mark=mark)

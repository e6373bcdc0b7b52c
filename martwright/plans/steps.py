"""Steps shared by all warehouse jobs. Each write step targets one table and is idempotent."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.functions import instant
from martwright.models.marts import (
    FACT_ORDER_COLUMNS,
    build_dim_customers,
    build_fact_orders,
)
from martwright.models.staging import stage_customers, stage_orders
from martwright.operators.combine import union_labelled
from martwright.operators.dedup import key_issues
from martwright.operators.history import record_snapshot
from martwright.operators.skew import HotKeys
from martwright.sources.tables import Mark, Namespace

# Partition the fact table by month so that compaction rewrites only the months that changed.
FACT_PARTITION = "order_month"


def snapshot_customers(
    warehouse: Namespace,
    customers: DataFrame,
    run_at: datetime,
    *,
    defer_future: bool = True
) -> None:
    """Update the `snap_customers` history from a run's full customer extract."""
    history = warehouse["snap_customers"]
    record_snapshot(
        history, customers, "customer_id", run_at, defer_future=defer_future
    )


def replace_dimension(warehouse: Namespace, mark: Mark | None = None) -> None:
    """Rebuild `dim_customers` from the stored history."""
    history = warehouse.existing("snap_customers")
    dimension = warehouse["dim_customers"]
    if not dimension.has(mark):
        dimension.replace(build_dim_customers(history.read()), mark=mark)


def fact_rows(
    warehouse: Namespace,
    orders: DataFrame,
    customers: DataFrame,
    written_at: datetime,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Transform raw orders into `fact_orders` rows, with surrogate keys from `dim_customers`."""
    dimension = warehouse["dim_customers"].read()
    fact = build_fact_orders(
        stage_orders(orders), stage_customers(customers), dimension, hot=hot
    )
    return with_order_month(fact.withColumn("written_at", instant(written_at)))


def with_order_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(FACT_PARTITION, expr("trunc(order_date, 'month')"))


def read_fact(warehouse: Namespace) -> DataFrame:
    """Read `fact_orders` without its audit and partition columns."""
    return warehouse["fact_orders"].read().selectExpr(*FACT_ORDER_COLUMNS)


def report_key_issues(
    warehouse: Namespace, tables: Mapping[str, DataFrame], run_at: datetime
) -> None:
    """Append a run's null and duplicate keys (each table's first column) to `key_issues`."""
    report = warehouse["key_issues"]
    mark = Mark.of_run(run_at, writer=",".join(tables))
    if not report.has(mark):
        issues = {name: key_issues(df, df.columns[0]) for name, df in tables.items()}
        report.append(
            union_labelled(issues).withColumn("run_at", instant(run_at)), mark=mark
        )

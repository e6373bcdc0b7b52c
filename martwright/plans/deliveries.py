"""Incrementally load deliveries of the order and customer sources into the warehouse."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, nullcontext
from copy import copy
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from martwright.contracts.conformance import DeclaredSchemas, compare_schemas
from martwright.functions import instant, surrogate_key
from martwright.models.marts import build_fact_orders
from martwright.models.staging import stage_customers, stage_orders
from martwright.operators import extracts
from martwright.operators.dedup import current_records, latest_per_key
from martwright.operators.incremental import merge_into, get_rows_to_load
from martwright.operators.skew import HotKeys, find_hot_keys
from martwright.plans import steps
from martwright.session import run_concurrently
from martwright.sources.declared import Sources, conform_to_schema
from martwright.sources.schemas import SCHEMAS
from martwright.sources.scratch import held, staged_by
from martwright.sources.tables import Mark, Namespace


@dataclass(frozen=True)
class Delivery:
    """A full snapshot of the order and customer sources for the run at `run_at`.

    `keys_checked` means the IDs are known to be non-null and unique, so deduplication is skipped.
    """

    run_at: datetime
    orders: DataFrame
    customers: DataFrame
    keys_checked: bool = False

    @classmethod
    def of_sources(cls, sources: Sources, run_at: datetime) -> "Delivery":
        return cls(
            run_at, *map(sources.as_delivered, ("raw_orders", "raw_customers"))
        ).conformed()

    def conformed(self, schemas: DeclaredSchemas = SCHEMAS) -> "Delivery":
        """Return a schema-conformed copy. Missing or retyped columns raise `SchemaViolation`."""
        compare_schemas(self.tables, schemas, accept_text=True).enforce()
        orders, customers = (
            conform_to_schema(df, table) for table, df in self.tables.items()
        )
        return replace(self, orders=orders, customers=customers)

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {"raw_orders": self.orders, "raw_customers": self.customers}

    @property
    def staged(self) -> dict[str, DataFrame]:
        return {
            "stg_orders": stage_orders(self.orders),
            "stg_customers": stage_customers(self.customers),
        }

    @property
    def mark(self) -> Mark:
        return Mark.of_run(self.run_at)


class Archive:
    """Historical deliveries, stored in `order_extracts` and `customer_extracts`."""

    def __init__(self, orders: DataFrame, customers: DataFrame):
        self.orders, self.customers = orders, customers
        self.runs = extracts.run_times(orders, customers)

    @classmethod
    def of_sources(cls, sources: Sources) -> "Archive":
        tables = {
            n: sources.as_delivered(n) for n in ("order_extracts", "customer_extracts")
        }
        compare_schemas(tables, accept_text=True).enforce()
        return cls(*(conform_to_schema(df, name) for name, df in tables.items()))

    def delivery(self, run_at: datetime) -> Delivery:
        return Delivery(
            run_at,
            extracts.extract_at(self.orders, run_at),
            extracts.extract_at(self.customers, run_at),
        )

    def deliveries(self) -> list[Delivery]:
        """Return all deliveries, oldest first."""
        return [self.delivery(run_at) for run_at in self.runs]

    def last(self) -> Delivery:
        """Return the latest delivery, or an empty one at `datetime.min` if the archive is empty."""
        return self.delivery(max(self.runs, default=datetime.min))


@contextmanager
def split_by_run(archive: Archive, skip: int = 0) -> Iterator[Archive]:
    """Yield the archive partitioned by run, excluding its first `skip` runs.

    Spark does not push `timestamp_ntz` filters down to Parquet, so reading one delivery would scan
    the whole archive. The temporary copy lasts until the context exits; a single run is not copied.
    """
    partitioned = copy(archive)
    partitioned.runs = archive.runs[skip:]
    with ExitStack() as stack:
        if len(partitioned.runs) > 1:
            run_times = [instant(run_at) for run_at in partitioned.runs]
            partitioned.orders, partitioned.customers = (
                stack.enter_context(staged_by(df, "extracted_at", run_times))
                for df in (archive.orders, archive.customers)
            )
        yield partitioned


@contextmanager
def read_once(delivery: Delivery) -> Iterator[None]:
    """Eagerly cache a delivery for the duration of the context.

    Intended for archived deliveries, where each read scans the whole archive unless it has been
    partitioned with `split_by_run`.
    """
    with held(delivery.orders), held(delivery.customers):
        combined_df = delivery.orders.select().union(delivery.customers.select())
        combined_df.write.save(format="noop", mode="overwrite")
        yield


def build_delivery_fact(
    warehouse: Namespace,
    delivery: Delivery,
    orders: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Build one fact row per order in the delivery, or in its subset `orders` if given."""
    orders = delivery.orders if orders is None else orders
    customers = delivery.customers
    hot = find_hot_keys(orders, "customer_id") if hot is None else hot
    if not delivery.keys_checked:
        orders = current_records(orders)
        customers = current_records(customers)
    return steps.fact_rows(warehouse, orders, customers, delivery.run_at, hot)


def load_customers(warehouse: Namespace, delivery: Delivery) -> None:
    """Update the customer history and rebuild the dimension from it, ahead of the fact load."""
    steps.snapshot_customers(warehouse, delivery.customers, delivery.run_at)
    steps.replace_dimension(warehouse, delivery.mark)


def load_delivery(
    warehouse: Namespace, delivery: Delivery, *, full_refresh: bool = False
) -> None:
    """Load the history and dimension, then upsert orders after the fact table's high-water mark.

    `full_refresh` overwrites the fact table with all delivered orders but preserves the history.
    Each table records its last committed run, so an interrupted run resumes at the unfinished
    step and rerunning a completed run is a no-op.
    """
    fact_table = warehouse["fact_orders"]
    if fact_table.has(delivery.mark) and not full_refresh:
        return
    with ExitStack() as stack:
        tasks = [
            lambda: stack.enter_context(
                _pending_orders(warehouse, delivery, full_refresh)
            ),
            lambda: load_customers(warehouse, delivery),
        ]
        if not delivery.keys_checked:
            tasks.append(
                lambda: steps.report_key_issues(
                    warehouse, delivery.tables, delivery.run_at
                )
            )
        pending, *_ = run_concurrently(warehouse.spark, *tasks)
        df = build_delivery_fact(warehouse, delivery, *pending)
        if full_refresh:
            mark = None if fact_table.has(delivery.mark) else delivery.mark
            fact_table.replace(df, partition_by=steps.FACT_PARTITION, mark=mark)
        else:
            merge_into(
                fact_table,
                df,
                "order_id",
                partition_by=steps.FACT_PARTITION,
                mark=delivery.mark,
            )


def merge_new_orders(warehouse: Namespace, delivery: Delivery) -> None:
    """Upsert the orders after the high-water mark without updating the history or dimension."""
    with _pending_orders(warehouse, delivery) as pending:
        df = build_delivery_fact(warehouse, delivery, *pending)
        merge_into(warehouse.existing("fact_orders"), df, "order_id")


@contextmanager
def _pending_orders(
    warehouse: Namespace, delivery: Delivery, full_refresh: bool = False
) -> Iterator[tuple[DataFrame, HotKeys]]:
    """Yield the orders to load and their hot customer keys, caching new orders for reuse."""
    orders = get_rows_to_load(
        warehouse["fact_orders"], delivery.orders, full_refresh=full_refresh
    )
    should_cache = orders is not delivery.orders and not delivery.orders.is_cached
    with held(orders) if should_cache else nullcontext():
        yield orders, find_hot_keys(orders, "customer_id")


def restore_warehouse(warehouse: Namespace, archive: Archive) -> None:
    """Rebuild the history, dimension and fact table as if every archived delivery had been loaded.

    Each table is written once, not once per run. Later runs continue from the restored state.
    """
    mark, runs = archive.last().mark, archive.runs
    history_table = warehouse["snap_customers"]
    fact_table = warehouse["fact_orders"]
    history_df = extracts.replay_history(archive.customers, "customer_id", runs)
    _, watermarks = run_concurrently(
        warehouse.spark,
        lambda: history_table.replace(history_df, partition_by="is_newest", mark=mark),
        lambda: extracts.compute_run_watermarks(archive.orders, "order_id", runs),
    )
    fact_df = _reconstruct_fact(archive, watermarks, history_table.read())
    run_concurrently(
        warehouse.spark,
        lambda: steps.replace_dimension(warehouse, mark),
        lambda: fact_table.replace(
            fact_df, partition_by=steps.FACT_PARTITION, mark=mark
        ),
    )


def _reconstruct_fact(
    archive: Archive, watermarks: extracts.RunWatermarks, history_df: DataFrame
) -> DataFrame:
    """Rebuild fact rows with customer attributes and keys as of the run that loaded each order."""
    keys = ("customer_id", "extracted_at")
    orders = extracts.replay_incremental(archive.orders, "order_id", watermarks)
    dimension_df = history_df.select(
        "customer_id",
        surrogate_key("customer_id").alias("customer_key"),
        explode(extracts.runs_between(archive.runs, "opened_by", "closed_by")).alias(
            keys[1]
        ),
    )
    fact_df = build_fact_orders(
        stage_orders(orders, "extracted_at"),
        stage_customers(latest_per_key(archive.customers, keys), "extracted_at"),
        dimension_df,
        on=keys,
        hot=find_hot_keys(archive.orders.filter(extracts.is_loaded(watermarks)), keys),
    )
    return steps.with_order_month(
        fact_df.withColumnRenamed("extracted_at", "written_at")
    )

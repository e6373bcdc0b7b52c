"""Full and partial builds of the star schema from the raw sources or the landing feeds.

A build reports failed checks without aborting; `martwright.plans.gate` is the strict counterpart
for scheduled loads. Both abort before writing if a source column is missing or has changed type.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from martwright.contracts import Report, run_checks
from martwright.contracts.conformance import compare_schemas
from martwright.contracts.freshness import freshness
from martwright.contracts.sales import (
    MODEL_CONTRACT,
    PRODUCT_MART_CONTRACT,
    SOURCE_CONTRACT,
)
from martwright.models.landing import get_latest_delivered_records, split_feed
from martwright.models.marts import build_dim_products, build_fact_order_items
from martwright.operators.combine import union_labelled
from martwright.operators.skew import find_hot_keys
from martwright.plans import steps
from martwright.plans.catalog import publish_staging
from martwright.plans.deliveries import Delivery, merge_new_orders
from martwright.session import run_concurrently
from martwright.sources.declared import Sources
from martwright.sources.schemas import LANDING_TABLES, key_of
from martwright.sources.seeds import read_status_codes
from martwright.sources.tables import Mark, Namespace, publish_view

# Model -> its upstream models, listed in topological order.
DEPENDS_ON = {
    "order_status_codes": (),
    "stg_orders": (),
    "stg_customers": (),
    "snap_customers": (),
    "dim_customers": ("snap_customers",),
    "fact_orders": ("stg_orders", "stg_customers", "dim_customers"),
}
MODELS = tuple(DEPENDS_ON)
MARTS = ("snap_customers", "dim_customers", "fact_orders")
STORED_MODELS = ("order_status_codes", *MARTS)


@dataclass(frozen=True)
class Build:
    """The result of a build: the models that ran and the check report."""

    models: tuple[str, ...]
    report: Report


def get_affected_models(changed_models: Iterable[str]) -> tuple[str, ...]:
    """Return the changed models and all their downstream models, in topological order."""
    affected = set(changed_models)
    if unknown := sorted(affected - DEPENDS_ON.keys()):
        raise ValueError(f"Unknown models {unknown}; choose from {list(MODELS)}")
    for model, dependencies in DEPENDS_ON.items():
        if affected.intersection(dependencies):
            affected.add(model)
    return tuple(model for model in MODELS if model in affected)


def build_warehouse(sources: Sources, warehouse: Namespace, run_at: datetime) -> Build:
    """Build every model from the raw sources, run all checks and store their report."""
    raw_tables = {name: sources.as_delivered(name) for name in SOURCE_CONTRACT}
    delivery = Delivery(
        run_at, raw_tables["raw_orders"], raw_tables["raw_customers"]
    ).conformed()
    warehouse.create()
    source_checks, model_checks = run_concurrently(
        warehouse.spark,
        lambda: run_checks(raw_tables, SOURCE_CONTRACT),
        lambda: _run_models(sources, warehouse, delivery, MODELS),
    )
    return _finalize_build(
        warehouse, run_at, Build(MODELS, source_checks + model_checks)
    )


def rebuild_changed(
    sources: Sources,
    warehouse: Namespace,
    changed_models: Iterable[str],
    run_at: datetime,
) -> Build:
    """Rebuild and check the changed and downstream models, or all models if any mart is missing.

    An incrementally loaded fact table is upserted, which preserves orders purged from the source.
    """
    models = get_affected_models(changed_models)
    if not all(warehouse[name].exists() for name in MARTS):
        return build_warehouse(sources, warehouse, run_at)
    incremental = warehouse["fact_orders"].has(Mark.of_run(datetime.min))
    report = _run_models(
        sources, warehouse, Delivery.of_sources(sources, run_at), models, incremental
    )
    return _finalize_build(warehouse, run_at, Build(models, report))


def read_models(warehouse: Namespace, delivery: Delivery) -> dict[str, DataFrame]:
    """Return the staging views and existing materialized models as DataFrames, keyed by name."""
    stored = {
        name: warehouse[name].read()
        for name in STORED_MODELS
        if warehouse[name].exists()
    }
    return delivery.staged | stored


def store_marts(
    warehouse: Namespace,
    delivery: Delivery,
    models: Iterable[str] = MARTS,
    incremental: bool = False,
) -> None:
    """Write the marts selected by `models`, in order: customer history, dimension, fact table.

    By default the fact table is overwritten, and duplicate orders and far-future timestamps are
    kept. With `incremental`, the history and fact table follow the incremental load rules instead.
    """

    def store_customers() -> None:
        if "snap_customers" in models:
            steps.snapshot_customers(
                warehouse, delivery.customers, delivery.run_at, defer_future=incremental
            )
        if "dim_customers" in models:
            steps.replace_dimension(warehouse)

    if "fact_orders" not in models:
        return store_customers()
    if incremental:
        store_customers()
        return merge_new_orders(warehouse, delivery)
    _, hot = run_concurrently(
        warehouse.spark,
        store_customers,
        lambda: find_hot_keys(delivery.orders, "customer_id"),
    )
    fact_df = steps.fact_rows(
        warehouse, delivery.orders, delivery.customers, delivery.run_at, hot
    )
    warehouse["fact_orders"].replace(fact_df, partition_by=steps.FACT_PARTITION)


def _run_models(
    sources: Sources,
    warehouse: Namespace,
    delivery: Delivery,
    models: tuple[str, ...],
    incremental: bool = False,
) -> Report:
    publish_staging(sources, warehouse)
    if "order_status_codes" in models:
        warehouse["order_status_codes"].replace(read_status_codes(sources))
    store_marts(warehouse, delivery, models, incremental)
    return _publish_and_check(read_models(warehouse, delivery), models)


def _publish_and_check(
    tables: Mapping[str, DataFrame], models: tuple[str, ...]
) -> Report:
    for view in ("stg_orders", "stg_customers"):
        if view in models:
            publish_view(tables[view], view)
    return run_checks(tables, {name: MODEL_CONTRACT.get(name, ()) for name in models})


def _finalize_build(warehouse: Namespace, run_at: datetime, build: Build) -> Build:
    build.report.store(warehouse["check_reports"], run_at)
    warehouse.publish()
    return build


def build_from_landing(
    sources: Sources, warehouse: Namespace, run_at: datetime
) -> Build:
    """Build the marts from the string-typed landing feeds, which contain every record version.

    Contract and freshness results are reported first. Invalid rows go to `<feed>_quarantine`,
    and the models are built from the latest version of each remaining record.
    """
    spark = warehouse.spark
    _require_columns(sources, *LANDING_TABLES)
    warehouse.create()
    feeds = sources.read_all(*LANDING_TABLES)
    contract = {
        feed: SOURCE_CONTRACT[feed.replace("bronze_", "raw_")] for feed in feeds
    }
    freshness_dfs = {
        feed: freshness(df, "_ingest_timestamp", run_at) for feed, df in feeds.items()
    }
    source_checks, _ = run_concurrently(
        spark,
        lambda: run_checks(feeds, contract),
        lambda: warehouse["freshness_reports"].append(union_labelled(freshness_dfs)),
    )
    source_checks.store(warehouse["check_reports"], run_at)

    parsed = {feed: split_feed(df, feed, [key_of(feed)]) for feed, df in feeds.items()}
    orders, customers = (
        get_latest_delivered_records(parsed[feed].typed, key_of(feed)).drop(
            "_ingest_timestamp"
        )
        for feed in LANDING_TABLES
    )
    run_concurrently(
        spark,
        partial(warehouse["landed_orders"].replace, orders),
        partial(warehouse["landed_customers"].replace, customers),
        *[
            partial(warehouse[f"{f}_quarantine"].replace, parsed[f].quarantined)
            for f in feeds
        ],
    )
    delivery = Delivery(
        run_at, warehouse["landed_orders"].read(), warehouse["landed_customers"].read()
    )
    store_marts(warehouse, delivery)
    models = ("stg_orders", "stg_customers", *MARTS)
    model_checks = _publish_and_check(read_models(warehouse, delivery), models)
    _finalize_build(warehouse, run_at, Build(models, model_checks))
    return Build(models, source_checks + model_checks)


def build_product_dimension(
    sources: Sources, warehouse: Namespace, run_at: datetime
) -> Build:
    """Overwrite `dim_products` and check that its key is non-null and unique."""
    _require_columns(sources, "raw_products")
    warehouse["dim_products"].replace(build_dim_products(sources.read("raw_products")))
    return _check_product_marts(warehouse, run_at, ("dim_products",))


def build_line_fact(sources: Sources, warehouse: Namespace, run_at: datetime) -> Build:
    """Overwrite `dim_products` and `fact_order_items`, and check their keys.

    Line items with no matching order or product are reported as null foreign keys.
    """
    _require_columns(sources, "raw_products", "raw_order_items", "raw_orders")
    products_table = warehouse["dim_products"]
    products_table.replace(build_dim_products(sources.read("raw_products")))
    order_items_df = build_fact_order_items(
        sources.read("raw_order_items"),
        sources.read("raw_orders"),
        products_table.read(),
    )
    warehouse["fact_order_items"].replace(order_items_df)
    return _check_product_marts(warehouse, run_at, ("dim_products", "fact_order_items"))


def _check_product_marts(
    warehouse: Namespace, run_at: datetime, models: tuple[str, ...]
) -> Build:
    tables = {name: warehouse[name].read() for name in models}
    report = run_checks(tables, {name: PRODUCT_MART_CONTRACT[name] for name in models})
    return _finalize_build(warehouse, run_at, Build(models, report))


def _require_columns(sources: Sources, *table_names: str) -> None:
    tables = {name: sources.as_delivered(name) for name in table_names}
    compare_schemas(tables, accept_text=True).enforce()

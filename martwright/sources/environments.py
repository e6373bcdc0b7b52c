"""Populate the raw namespace of a development or test environment."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import md5

from martwright.operators.combine import row_counts
from martwright.operators.skew import lookup_join
from martwright.session import run_concurrently
from martwright.sources import generators
from martwright.sources.declared import Sources
from martwright.sources.schemas import RAW_TABLES
from martwright.sources.seeds import read_bundled_status_codes
from martwright.sources.tables import Namespace

log = logging.getLogger(__name__)


def store_raw(raw: Namespace, tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Create the namespace if needed, overwrite the given tables and return their row counts."""
    raw.create()
    run_concurrently(
        raw.spark, *[partial(raw[name].replace, df) for name, df in tables.items()]
    )
    raw.publish(*tables)
    counts = dict(row_counts({name: raw[name].read() for name in tables}).collect())
    log.info("Stored in %s: %s", raw.root, counts)
    return counts


def generate_environment(
    raw: Namespace,
    *,
    customers: int = 20,
    orders: int = 50,
    products: int = 10,
    customer_days: int = generators.DAYS,
) -> dict[str, int]:
    """Populate a namespace with synthetic raw tables and the status lookup for an initial run.

    Customer updates span `customer_days` days starting in June 2024. A run defers future-dated
    updates, so use fewer days to ingest many customers in a single run.
    """
    spark = raw.spark
    return store_raw(
        raw,
        {
            "raw_customers": generators.customers(spark, customers, customer_days),
            "raw_orders": generators.orders(spark, orders, customers),
            "raw_order_items": generators.order_items(spark, orders, products),
            "raw_products": generators.products(spark, products),
            "order_status_codes": read_bundled_status_codes(spark),
        },
    )


def copy_customer_subset(
    sources: Sources, target: Namespace, hash_prefix: str = "0"
) -> None:
    """Copy a sample of customers, with all their orders, order items and products, to `target`.

    A customer is sampled if the hex MD5 of its ID starts with `hash_prefix`. Sampling is
    deterministic, and each prefix digit reduces the sample by a factor of 16.
    """
    target.create()
    is_sampled = md5("customer_id").startswith(hash_prefix)
    target["raw_customers"].replace(sources.read("raw_customers").filter(is_sampled))
    for name, join_key, driving_table in (
        ("raw_orders", "customer_id", "raw_customers"),
        ("raw_order_items", "order_id", "raw_orders"),
        ("raw_products", "product_id", "raw_order_items"),
    ):
        sampled_keys = target[driving_table].read().select(join_key).distinct()
        source_df = (
            sources.read(name).filter(is_sampled)
            if join_key == "customer_id"
            else sources.read(name)
        )
        target[name].replace(
            lookup_join(source_df, join_key, sampled_keys, how="left_semi")
        )
    target.publish(*RAW_TABLES)

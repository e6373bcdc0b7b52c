"""Predefined staging jobs. Each takes a SparkSession and the source table directory."""

from pyspark.sql import DataFrame, SparkSession

from martwright.models.landing import split_feed
from martwright.models.marts import enrich_orders
from martwright.models.staging import stage_customers, stage_orders
from martwright.sources.declared import open_sources
from martwright.sources.tables import Namespace, publish_view


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged orders as the view `stg_orders`."""
    orders = open_sources(spark, data_dir).read("raw_orders")
    return publish_view(stage_orders(orders), "stg_orders")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged customers as the view `stg_customers`."""
    customers = open_sources(spark, data_dir).read("raw_customers")
    return publish_view(stage_customers(customers), "stg_customers")


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with customer attributes, as an unmaterialised intermediate model."""
    sources = open_sources(spark, data_dir)
    return enrich_orders(
        stage_orders(sources.read("raw_orders")),
        stage_customers(sources.read("raw_customers")),
    )


def _read_typed_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    feed_split = split_feed(open_sources(spark, data_dir).read(feed), feed)
    Namespace.scratch(spark, "staging")[f"{feed}_quarantine"].replace(
        feed_split.quarantined
    )
    return feed_split.typed


def stage_bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the all-string order feed. Rows that fail to parse go to a quarantine table."""
    return stage_orders(_read_typed_feed(spark, data_dir, "bronze_orders"))


def stage_bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the all-string customer feed. Rows that fail to parse go to a quarantine table."""
    return stage_customers(_read_typed_feed(spark, data_dir, "bronze_customers"))

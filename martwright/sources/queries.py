"""Predefined source jobs. Each takes a Spark session and the location of the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from martwright.operators.combine import row_counts, union_labelled
from martwright.sources import csv_files, generators
from martwright.sources.csv_types import infer_types
from martwright.sources.declared import open_sources
from martwright.sources.environments import copy_customer_subset, store_raw
from martwright.sources.schemas import RAW_TABLES, SCHEMAS, key_of
from martwright.sources.tables import Namespace


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of every declared source, as a quick check after a load."""
    return row_counts(open_sources(spark, data_dir).read_all(*SCHEMAS))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type for each column across its table's archived CSV files."""
    files = csv_files.with_table_name(open_sources(spark, data_dir).read("csv_drops"))
    return infer_types(csv_files.split_records(files)).drop("storage_type")


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected columns in the headers of archived CSV files."""
    declared_columns = {
        table: list(SCHEMAS[f"raw_{table}"]) for table in csv_files.DROP_TABLES
    }
    return csv_files.detect_schema_drift(
        open_sources(spark, data_dir).read("csv_drops"), declared_columns
    )


def _sizes(spark: SparkSession, data_dir: str, *names: str) -> list[int]:
    counts = dict(row_counts(open_sources(spark, data_dir).read_all(*names)).collect())
    return [counts[name] for name in names]


def _in_new_environment(name: str, df: DataFrame) -> DataFrame:
    raw = Namespace.scratch(df.sparkSession, "raw", in_catalog=True)
    store_raw(raw, {name: df})
    return raw[name].read()


def generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write synthetic customers to a new environment, matching the source row count."""
    counts = _sizes(spark, data_dir, "raw_customers")
    return _in_new_environment("raw_customers", generators.customers(spark, *counts))


def generate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write synthetic orders to a new environment, matching the source row count."""
    counts = _sizes(spark, data_dir, "raw_orders", "raw_customers")
    return _in_new_environment("raw_orders", generators.orders(spark, *counts))


def generate_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one synthetic item per order from `generate_orders` to a new environment."""
    counts = _sizes(spark, data_dir, "raw_orders", "raw_products")
    return _in_new_environment(
        "raw_order_items", generators.order_items(spark, *counts)
    )


def generate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write synthetic products to a new environment, matching the source row count."""
    counts = _sizes(spark, data_dir, "raw_products")
    return _in_new_environment("raw_products", generators.products(spark, *counts))


def consistent_test_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a 1/16 sample of customers with their related rows, and count rows per table and key."""
    subset = Namespace.scratch(spark, "subset")
    copy_customer_subset(open_sources(spark, data_dir), subset)
    ids_by_table = {
        name: subset[name].read().select(key_of(name)).toDF("record_id")
        for name in RAW_TABLES
    }
    return (
        union_labelled(ids_by_table)
        .groupBy("table_name", "record_id")
        .agg(count("*").alias("row_count"))
    )

"""Predefined ML jobs. Each takes a SparkSession and the directory containing the source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.learning.features import build_customer_features
from martwright.learning.predictions import predict_churn, predict_spend
from martwright.learning.segments import cluster_customers
from martwright.models.sales import current_sales
from martwright.sources.declared import open_sources
from martwright.sources.tables import Namespace

CUTOFF = date(2025, 10, 1)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    sources = open_sources(spark, data_dir)
    return current_sales(sources.read("raw_orders")), sources.read("customer_extracts")


def customer_order_features(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Write and return each customer's segment, tier, order history and channel at the cutoff."""
    table = Namespace.scratch(spark, "learning")["customer_order_features"]
    table.replace(build_customer_features(*_inputs(spark, data_dir), cutoff))
    return table.read()


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each customer's churn probability and outcome for the 90 days from the cutoff."""
    return predict_churn(
        Namespace.scratch(spark, "learning"), *_inputs(spark, data_dir), cutoff
    )


def lifetime_value_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each customer's past spend, and predicted and actual spend for the next 90 days."""
    return predict_spend(
        Namespace.scratch(spark, "learning"), *_inputs(spark, data_dir), cutoff
    )


def customer_value_clusters(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Group customers into four clusters, as a counterpart to the four tiers in the source data."""
    sales = current_sales(open_sources(spark, data_dir).read("raw_orders"))
    return cluster_customers(Namespace.scratch(spark, "learning"), sales, as_of)

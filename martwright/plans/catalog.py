"""Publish staging views to the SQL catalog and profile the published models."""

from pyspark.sql import DataFrame, SparkSession

from martwright.functions import quoted, text_literal
from martwright.models.staging import STAGING_VIEWS
from martwright.operators.combine import union_by_name
from martwright.plans.steps import FACT_PARTITION
from martwright.sources.declared import Sources
from martwright.sources.tables import Namespace

MARTS_AND_LOOKUP = ("dim_customers", "fact_orders", "order_status_codes")


def publish_staging(sources: Sources, warehouse: Namespace) -> None:
    """Create the non-materialized staging views in the warehouse's schema, if it has one."""
    if warehouse.schema:
        warehouse.create()
        for view, (source, columns) in STAGING_VIEWS.items():
            query = f"SELECT {', '.join(columns)} FROM ({sources.as_sql(source)})"
            warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW {warehouse.schema}.{view} AS {query}"
            )


def describe_schema(spark: SparkSession, schema: str) -> DataFrame:
    """Return the type, row count and null count of each business column in the published models."""
    profiles = []
    for relation in (*STAGING_VIEWS, *MARTS_AND_LOOKUP):
        df = spark.table(f"{schema}.{relation}").drop("written_at", FACT_PARTITION)
        stats_sql = ", ".join(
            f"""struct('{relation}' AS relation_name, {text_literal(name)} AS column_name,
                       '{dtype}' AS data_type, {relation not in STAGING_VIEWS} AS stores_rows,
                       count(*) AS row_count, count_if({quoted(name)} IS NULL) AS null_rows)"""
            for name, dtype in df.dtypes
        )
        profiles.append(
            df.selectExpr(f"array({stats_sql}) AS each").selectExpr("inline(each)")
        )
    return union_by_name(profiles)

"""Deduplication by key and key uniqueness checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from martwright.functions import as_list, quoted, struct_of, surrogate_key
from martwright.functions.names import Names


def _all_not_null_sql(keys: list[str]) -> str:
    return " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)


def latest_per_key(
    df: DataFrame, keys: Names, order_by: Names = "updated_at"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` and dropping null keys.

    Ties go to the greatest row by the remaining columns in schema order (nulls lowest), so the
    result does not depend on input partitioning. Partial aggregation runs before the shuffle,
    so even a key with millions of duplicates shuffles only one row per task.
    """
    keys, order_by = as_list(keys), as_list(order_by)
    sort_columns = order_by + [
        name for name in df.columns if name not in keys + order_by
    ]
    return (
        df.filter(_all_not_null_sql(keys))
        .groupBy(*map(quoted, keys))
        .agg(F.max(struct_of(sort_columns)).alias("_winner"))
        .selectExpr(
            *[quoted(c) if c in keys else f"_winner.{quoted(c)}" for c in df.columns]
        )
    )


def current_records(df: DataFrame) -> DataFrame:
    """Apply `latest_per_key` keyed on the first column, ordering by `updated_at` if present."""
    order_by = ["updated_at"] if "updated_at" in df.columns else []
    return latest_per_key(df, df.columns[0], order_by)


def key_issues(df: DataFrame, keys: Names) -> DataFrame:
    """Report null and duplicate keys as `key_value`, `issue` and `row_count`."""
    keys = as_list(keys)
    not_null_sql = _all_not_null_sql(keys)
    key_parts_sql = ", ".join(f"CAST({quoted(key)} AS STRING)" for key in keys)
    return (
        df.groupBy(*map(quoted, keys))
        .agg(expr("count(*) AS row_count"))
        .filter(f"row_count > 1 OR NOT ({not_null_sql})")
        .selectExpr(
            f"IF({not_null_sql}, concat_ws('|', {key_parts_sql}), NULL) AS key_value",
            f"IF({not_null_sql}, 'repeated_key', 'null_key') AS issue",
            "row_count",
        )
    )


def key_collisions(df: DataFrame, keys: Names) -> DataFrame:
    """Return each distinct natural key with its `surrogate_key`, `row_count` and `is_collision`."""
    keys = as_list(keys)
    return (
        df.groupBy(*map(quoted, keys))
        .agg(surrogate_key(*keys).alias("surrogate_key"), count("*").alias("row_count"))
        .withColumn(
            "is_collision", count("*").over(Window.partitionBy("surrogate_key")) > 1
        )
    )

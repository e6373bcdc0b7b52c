"""Profile tables in a single scan, using mergeable sketches to avoid shuffling raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    percentile_approx,
)

from martwright.functions import as_list, quoted, text_literal
from martwright.functions.names import Names
from martwright.functions.sketches import distinct_sketch_sql

QUANTILE_ACCURACY = 10_000
SKETCH_SHARDS = 32


def profile_columns(df: DataFrame) -> DataFrame:
    """Return `row_count`, `null_count` and `distinct_estimate` (about 1% error) per column."""
    profiles_sql = ", ".join(
        f"""struct({text_literal(name)} AS column_name,
                   count(*) AS row_count,
                   count_if({quoted(name)} IS NULL) AS null_count,
                   hll_sketch_estimate({distinct_sketch_sql(name)}) AS distinct_estimate)"""
        for name in df.columns
    )
    return df.selectExpr(f"array({profiles_sql}) AS profiles").selectExpr(
        "inline(profiles)"
    )


def approx_quantiles(
    df: DataFrame, column: str, group_cols: Names, percentiles: Sequence[int]
) -> DataFrame:
    """Return an observed value per group and `percentile_rank`, with at most 0.01% rank error."""
    group_cols = as_list(group_cols)
    estimates = percentile_approx(
        column, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        df.filter(isnotnull(column))
        .groupBy(*group_cols)
        .agg(
            lit(list(percentiles)).alias("percentile_rank"),
            count("*").alias("value_count"),
            estimates.alias("estimate"),
        )
        .select(
            *group_cols,
            "value_count",
            inline(arrays_zip("percentile_rank", "estimate")),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.006
) -> DataFrame:
    """Find values, such as placeholders, with a relative frequency of about `min_support` or more.

    `value_count` is the column's exact non-null count. The error in `rows_estimate` is below
    `min_support * value_count / 3`, so values well above the threshold are always returned and
    values well below it never are.
    """
    top_k = round(8 / min_support)
    string_cols = [expr(f"CAST({quoted(c)} AS STRING)").alias(c) for c in columns]
    # Each shard also emits a sentinel entry with a null item that holds the shard's row count.
    entries_sql = (
        "array_append(frequent, struct(CAST(NULL AS STRING) AS item, size AS count))"
    )
    return (
        df.unpivot([], string_cols, "column_name", "value")
        .filter("value IS NOT NULL")
        .withColumn("shard", expr(f"spark_partition_id() % {SKETCH_SHARDS}"))
        .groupBy("column_name", "shard")
        .agg(
            expr("count(*) AS size"),
            expr(f"approx_top_k(value, {top_k}, {4 * top_k}) AS frequent"),
        )
        .selectExpr("column_name", f"inline({entries_sql})")
        .groupBy("column_name", col("item").alias("dominant_value"))
        .agg(F.sum("count").alias("rows_estimate"))
        .selectExpr(
            "column_name",
            "dominant_value",
            """sum(IF(dominant_value IS NULL, rows_estimate, 0))
               OVER (PARTITION BY column_name) AS value_count""",
            "rows_estimate",
        )
        .filter(
            f"dominant_value IS NOT NULL AND rows_estimate >= {min_support} * value_count"
        )
    )

"""An exact median for groups that are too large for one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from martwright.functions import as_list, quoted, struct_of
from martwright.functions.names import Names


def exact_median(df: DataFrame, by: Names, amount_column: str) -> DataFrame:
    """Compute the exact `median` of a monetary column per group, ignoring nulls.

    Even-sized groups use the mean of the two middle values.

    Spark's built-in `median` collects all values of a group in one task. This uses a histogram to
    find the buckets containing the middle ranks and sorts only their distinct values. Bucket
    boundaries are perfect squares in cents, so buckets per group and distinct values per bucket
    both scale with the square root of the largest amount. `df` is scanned twice.
    """
    value_sql = quoted(amount_column)
    bucketed_df = df.filter(f"{value_sql} IS NOT NULL").select(
        struct_of(as_list(by)).alias("_group"),
        expr(f"{value_sql} AS _value"),
        expr(f"floor(signum({value_sql}) * sqrt(abs({value_sql}) * 100)) AS _bucket"),
    )
    group_window = Window.partitionBy("_group")
    median_buckets = (
        bucketed_df.groupBy("_group", "_bucket")
        .agg(count("*").alias("_rows"))
        .withColumn("_size", F.sum("_rows").over(group_window))
        .withColumn(
            "_below",
            F.sum("_rows").over(group_window.orderBy("_bucket")) - col("_rows"),
        )
        .selectExpr("*", "(_size + 1) DIV 2 AS _low", "_size DIV 2 + 1 AS _high")
        .filter("_below < _high AND _below + _rows >= _low")
        .drop("_rows")
    )
    bucket_window = Window.partitionBy("_group", "_bucket").orderBy("_value")
    middle_sum_sql = (
        "min(IF(_rank >= _low, _value, NULL)) + min(IF(_rank >= _high, _value, NULL))"
    )
    return (
        bucketed_df.groupBy("_group", "_bucket", "_value")
        .agg(count("*").alias("_rows"))
        .join(median_buckets, ["_group", "_bucket"])
        .withColumn("_rank", col("_below") + F.sum("_rows").over(bucket_window))
        .groupBy("_group")
        .agg(expr(f"CAST(({middle_sum_sql}) / 2 AS DOUBLE) AS median"))
        .select("_group.*", "median")
    )

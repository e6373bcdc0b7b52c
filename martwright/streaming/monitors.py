"""Data quality monitors for the landing feeds: daily contract violations and freshness gaps.

Both are streaming aggregations with about one state row per day, regardless of data volume.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, lag, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from martwright.contracts import RowCheck
from martwright.contracts.freshness import Limits
from martwright.contracts.sales import LANDED_ORDER_CHECKS
from martwright.functions import epoch_micros, micros_between, text_literal
from martwright.operators.combine import union_labelled
from martwright.sources.tables import Namespace
from martwright.streaming.batches import start_stream

STATE_PARTITIONS = 4


def _start_table_refresh(
    warehouse: Namespace,
    name: str,
    aggregated_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Overwrite a table with `transform(aggregated_df)` after each batch. This is idempotent."""
    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: warehouse[name].replace(transform(batch_df))
    )
    return start_stream(writer, warehouse, name, every)


def start_contract_monitor(
    feed: DataFrame,
    warehouse: Namespace,
    checks: Sequence[RowCheck] = LANDED_ORDER_CHECKS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `daily_violations` with the count of failing rows per check and ingest date."""
    daily_counts = feed.groupBy(expr("date(_ingest_timestamp) AS ingest_day")).agg(
        expr("count(*) AS row_count"),
        *[count_if(check.fails()).alias(f"fails{i}") for i, check in enumerate(checks)],
    )
    stack_args = ", ".join(
        f"{text_literal(check.column)}, {text_literal(check.name)}, row_count, fails{i}"
        for i, check in enumerate(checks)
    )

    def unpivot_checks(df: DataFrame) -> DataFrame:
        columns = "column_name, check_name, row_count, failing_rows"
        counts = df.selectExpr(
            "ingest_day", f"stack({len(checks)}, {stack_args}) AS ({columns})"
        )
        return counts.withColumn("status", expr("IF(failing_rows = 0, 'pass', 'fail')"))

    return _start_table_refresh(
        warehouse, "daily_violations", daily_counts, unpivot_checks, every
    )


def start_freshness_gaps(
    feeds: Mapping[str, DataFrame],
    warehouse: Namespace,
    thresholds: Limits = Limits(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `freshness_gaps` with every gap between loads that exceeds the warning threshold.

    Loads are grouped into tumbling windows the size of that threshold. No such gap fits within a
    window, so the state needs only each window's first and last load, and a late-arriving load
    still splits the gap it falls into.
    """
    loads = union_labelled(
        {name: df.select("_ingest_timestamp") for name, df in feeds.items()}
    )
    load_micros = epoch_micros("_ingest_timestamp")
    period = (load_micros - pmod(load_micros, lit(thresholds.warn_micros))).alias(
        "period"
    )
    load_bounds = loads.groupBy("table_name", period).agg(
        expr("min(_ingest_timestamp) AS first_load"),
        expr("max(_ingest_timestamp) AS last_load"),
    )

    def find_gaps(df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("table_name").orderBy("period")
        return (
            df.select(
                "table_name",
                lag("last_load").over(window_spec).alias("gap_start"),
                col("first_load").alias("gap_end"),
            )
            .withColumn("gap_micros", micros_between("gap_start", "gap_end"))
            .filter(f"gap_micros > {thresholds.warn_micros}")
            .withColumn("status", thresholds.grade("gap_micros"))
        )

    return _start_table_refresh(
        warehouse, "freshness_gaps", load_bounds, find_gaps, every
    )

"""Analytical queries over SCD Type 2 history.

Each run adds at most one version per key, so per-key groups are bounded by the run count.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, expr, lag, last, lead

from martwright.functions import as_list, quoted, struct_of, text_literal
from martwright.functions.names import Names
from martwright.operators.dedup import latest_per_key
from martwright.operators.extracts import with_running_totals
from martwright.operators.skew import HotKeys, lookup_join


def with_previous_version(
    history: DataFrame, keys: Names, columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the key's previous version, or null if none."""
    version_window = Window.partitionBy(*as_list(keys)).orderBy("valid_from")
    return history.withColumn("previous", lag(struct_of(columns)).over(version_window))


def join_as_of(
    events: DataFrame,
    history: DataFrame,
    keys: Names,
    time_col: str,
    columns: Sequence[str],
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Point-in-time join each event to the version valid at `time_col` and to the open version.

    Adds `version_then` and `version_now`, structs of `columns` that are null if no version matches.
    Versions are collected into one row per key, so this is an equi-join with no fan-out.
    """
    keys = as_list(keys)
    versions_by_key = history.groupBy(*keys).agg(
        collect_list(struct_of(["valid_from", "valid_to", *columns])).alias("_versions")
    )
    is_valid = f"v.valid_from <= {quoted(time_col)} AND (v.valid_to > {quoted(time_col)}) IS NOT FALSE"
    return lookup_join(events, keys, versions_by_key, hot=hot).selectExpr(
        *map(quoted, events.columns),
        f"get(filter(_versions, v -> {is_valid}), 0) AS version_then",
        "get(filter(_versions, v -> v.valid_to IS NULL), 0) AS version_now",
    )


def run_summary(history: DataFrame, keys: Names, runs: Sequence[datetime]) -> DataFrame:
    """Count new, returned, changed, deleted and unchanged keys per run, with running totals."""
    events_sql = """inline(array(
        struct(opened_by AS run_at,
               CASE WHEN previous IS NULL THEN 'new'
                    WHEN previous.closed_by = opened_by THEN 'changed'
                    ELSE 'returned' END AS event),
        struct(closed_by AS run_at, 'closed' AS event)))"""
    counts = (
        with_previous_version(history, keys, ["closed_by"])
        .selectExpr(events_sql)
        .filter("run_at IS NOT NULL")
        .groupBy("run_at")
        .agg(
            expr("count_if(event = 'new') AS new_count"),
            expr("count_if(event = 'returned') AS returned_count"),
            expr("count_if(event = 'changed') AS changed_count"),
            expr(
                "count_if(event = 'closed') - count_if(event = 'changed') AS deleted_count"
            ),
        )
    )
    opened_sql = "new_count + returned_count + changed_count"
    return with_running_totals(
        counts,
        runs,
        open_count="new_count + returned_count - deleted_count",
        history_rows=opened_sql,
    ).selectExpr(
        *counts.columns,
        f"open_count - ({opened_sql}) AS unchanged_count",
        "open_count",
        "history_rows",
    )


def find_missed_updates(
    history: DataFrame, archive: DataFrame, keys: Names, columns: Sequence[str]
) -> DataFrame:
    """Find source values that differ from the version open after each run.

    Returns one row per mismatched run, key and column. Versions and extract rows are unioned and
    ordered by run for each key, and each extract row is compared with the last version opened.
    """
    keys = as_list(keys)
    versions = history.select(
        *keys,
        col("opened_by").alias("run_at"),
        struct_of(["closed_by", *columns]).alias("_version"),
    )
    source_records = latest_per_key(archive, [*keys, "extracted_at"]).select(
        *keys, col("extracted_at").alias("run_at"), struct_of(columns).alias("_source")
    )
    run_window = Window.partitionBy(*keys).orderBy("run_at", expr("_version IS NULL"))
    comparison_structs = ", ".join(
        f"""struct({text_literal(name)} AS column_name,
                   CAST(_open.{quoted(name)} AS STRING) AS history_value,
                   CAST(_source.{quoted(name)} AS STRING) AS source_value)"""
        for name in columns
    )
    has_mismatch = " OR ".join(
        f"NOT (_open.{c} <=> _source.{c})" for c in map(quoted, columns)
    )
    return (
        versions.unionByName(source_records, allowMissingColumns=True)
        .withColumn("_open", last("_version", ignorenulls=True).over(run_window))
        .filter("_source IS NOT NULL AND _open IS NOT NULL")
        .filter(f"(_open.closed_by > run_at) IS NOT FALSE AND ({has_mismatch})")
        .select("run_at", *keys, expr(f"inline(array({comparison_structs}))"))
        .filter("NOT (history_value <=> source_value)")
    )


def find_deletions(history: DataFrame, keys: Names) -> DataFrame:
    """Return each source deletion with `deleted_at`, and `returned_at` if the key reappeared."""
    keys = as_list(keys)
    reopened_at = lead("opened_by").over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    return history.select(
        *keys,
        "scd_id",
        col("closed_by").alias("deleted_at"),
        reopened_at.alias("returned_at"),
    ).filter("deleted_at IS NOT NULL AND NOT (deleted_at <=> returned_at)")

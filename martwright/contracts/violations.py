"""Find the rows and values that fail checks so that data producers can fix them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from martwright.contracts.checks import (
    AcceptedValues,
    Check,
    Relationship,
    RowCheck,
    TableRule,
    Unique,
    WellFormed,
    any_failure_sql,
)
from martwright.contracts.runner import Tables
from martwright.functions import quoted, struct_of, text_literal
from martwright.operators.skew import find_hot_keys, lookup_join
from martwright.sources.scratch import stored


def flag_rows(
    df: DataFrame,
    checks_by_flag: Mapping[str, Sequence[Check]],
    parents: Tables | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a boolean column per `checks_by_flag` entry, true if the row fails any of its checks.

    Every row with a duplicate key fails `Unique`. Keys are compared within each `by` group.
    """
    flagged_df, failure_exprs = df, {}
    for check in dict.fromkeys(
        check for checks in checks_by_flag.values() for check in checks
    ):
        if isinstance(check, RowCheck):
            failure_exprs[check] = f"({check.failure_sql()})"
            continue
        join_keys = [*by, check.column]
        flag_column = f"_fails{len(failure_exprs)}"
        invalid_keys_df = _find_invalid_keys(df, check, parents or {}, by)
        flagged_df = lookup_join(
            flagged_df,
            join_keys,
            invalid_keys_df.selectExpr(
                *map(quoted, join_keys), f"true AS {flag_column}"
            ),
            hot=find_hot_keys(df, join_keys),
        )
        failure_exprs[check] = flag_column
    return flagged_df.selectExpr(
        *map(quoted, df.columns),
        *[
            f"({' OR '.join(['false', *map(failure_exprs.get, checks)])}) IS TRUE AS {quoted(name)}"
            for name, checks in checks_by_flag.items()
        ],
    )


def _find_invalid_keys(
    df: DataFrame, check: Check, parents: Tables, by: Sequence[str]
) -> DataFrame:
    """Return the values that fail a key check, with their `row_count`."""
    keys = [*by, check.column]
    counts_df = (
        df.filter(f"{quoted(check.column)} IS NOT NULL")
        .groupBy(*map(quoted, keys))
        .agg(expr("count(*) AS row_count"))
    )
    if isinstance(check, Unique):
        return counts_df.filter("row_count > 1")
    if isinstance(check, Relationship):
        parent_keys_df = (
            parents[check.parent].select(*by, quoted(check.parent_key)).toDF(*keys)
        )
        return counts_df.join(parent_keys_df.distinct(), keys, "left_anti")
    raise TypeError(f"The check {check.name} does not apply to single rows")


def failing_rows(
    df: DataFrame, check: Check, parents: Tables | None = None
) -> DataFrame:
    """Return the full rows that fail the given check."""
    if isinstance(check, TableRule):
        return check.find(df)
    if isinstance(check, RowCheck):
        return df.filter(check.fails())
    return (
        flag_rows(df, {"_failed": [check]}, parents).filter("_failed").drop("_failed")
    )


def list_failures(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each row once per failed check, with `check_name` and `column_name`, in one scan."""
    stack_args = ", ".join(
        f"{text_literal(c.name)}, {text_literal(c.column)}, {c.failure_sql()}"
        for c in checks
    )
    return (
        df.filter(any_failure_sql(checks))
        .selectExpr(
            "*",
            f"stack({len(checks)}, {stack_args}) AS (check_name, column_name, _fails)",
        )
        .filter("_fails")
        .drop("_fails")
    )


def find_unaccepted_values(
    df: DataFrame,
    checks: Sequence[AcceptedValues],
    timestamp_column: str = "updated_at",
) -> DataFrame:
    """Return values outside the accepted lists, with row counts and first and last seen times."""
    invalid_value = coalesce(
        *[
            when(col("column_name") == c.column, col(c.column).cast("string"))
            for c in checks
        ]
    )
    return (
        list_failures(df, checks)
        .groupBy("column_name", invalid_value.alias("bad_value"))
        .agg(
            count("*").alias("row_count"),
            F.min(timestamp_column).alias("first_seen_at"),
            F.max(timestamp_column).alias("last_seen_at"),
        )
    )


def find_orphan_keys(df: DataFrame, check: Relationship, parents: Tables) -> DataFrame:
    """Return foreign key values missing from the parent table, with their row counts."""
    return _find_invalid_keys(df, check, parents, by=()).select(
        lit(check.column).alias("column_name"),
        expr(f"CAST({quoted(check.column)} AS STRING) AS missing_value"),
        expr("row_count AS orphan_rows"),
    )


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicate values in each column; `distinct_rows` is 1 for exact duplicate rows.

    Values are counted first, so full rows are only compared for duplicated values.
    """
    value_columns = [expr(f"CAST({quoted(c)} AS STRING)").alias(c) for c in columns]
    keys = ["column_name", "repeated_value"]
    unpivoted_df = df.withColumn("_row", struct_of(df.columns)).unpivot(
        "_row", value_columns, *keys
    )
    counts_df = unpivoted_df.select(keys).dropna().groupBy(keys).count()
    duplicates_df = stored(counts_df.filter("count > 1").select(keys))
    return (
        unpivoted_df.join(duplicates_df, keys, "left_semi")
        .groupBy(*keys, "_row")
        .count()
        .groupBy(keys)
        .agg(expr("sum(count) AS row_count"), expr("count(*) AS distinct_rows"))
    )


def summarize_malformed_values(
    df: DataFrame, checks: Sequence[WellFormed]
) -> DataFrame:
    """Count unparseable values per string column and report the smallest as an example.

    A missing column fails its check, and all rows are counted as null.
    """
    summaries = []
    for check in checks:
        is_missing = not check.can_run_on(df)
        if is_missing:
            df = df.withColumn(check.column, expr("CAST(NULL AS STRING)"))
        column_sql = quoted(check.column)
        is_malformed = check.failure_sql()
        summaries.append(f"""struct({text_literal(check.column)} AS column_name,
                       {text_literal(check.kind)} AS declared_type,
                       count(*) AS row_count,
                       count_if({column_sql} IS NULL) AS null_rows,
                       count_if({is_malformed}) AS malformed_rows,
                       min(IF({is_malformed}, {column_sql}, NULL)) AS example_value,
                       {is_missing} AS is_missing)""")
    return (
        df.selectExpr(f"array({', '.join(summaries)}) AS summaries")
        .selectExpr("inline(summaries)")
        .withColumn(
            "status", expr("IF(is_missing OR malformed_rows > 0, 'fail', 'pass')")
        )
        .drop("is_missing")
    )

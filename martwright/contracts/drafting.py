"""Infer a draft contract by profiling a source that does not have one."""

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import NumericType, StringType

from martwright.contracts.checks import AcceptedValues, Check, NotNull, Positive, Unique
from martwright.contracts.profile import profile_columns
from martwright.contracts.runner import Tables, run_checks
from martwright.functions import quoted
from martwright.session import create_small_df

# A string column may be categorical if a few values dominate, or a key if nearly all are distinct.
MAX_ACCEPTED_VALUES = 20
MIN_KEY_DISTINCT_RATIO = 0.8


def draft_contract(
    tables: Tables, tolerance: float = 0.03, max_values: int = MAX_ACCEPTED_VALUES
) -> DataFrame:
    """Suggest checks for each table whose row failure rate is at most `tolerance`.

    `failing_rows` is exact. `accepted_values` is the smallest list of up to `max_values` values
    that meets the tolerance, if any, in contract file syntax. Selection is based only on frequency.
    """
    row_counts, candidates = {}, {}
    for name, df in tables.items():
        row_counts[name], candidates[name] = _candidates(df, tolerance, max_values)
    accepted_values = {
        (name, check.column, check.name): json.dumps(check.values, ensure_ascii=False)
        for name, checks in candidates.items()
        for check in checks
        if isinstance(check, AcceptedValues)
    }
    proposals = [
        (
            table,
            column,
            check,
            accepted_values.get((table, column, check)),
            row_counts[table],
            failing_rows,
        )
        for table, column, check, _, failing_rows, _ in run_checks(
            tables, candidates
        ).results
        if failing_rows <= tolerance * row_counts[table]
    ]
    schema = """table_name string, column_name string, check_name string,
                accepted_values string, row_count bigint, failing_rows bigint"""
    return create_small_df(next(iter(tables.values())).sparkSession, proposals, schema)


def _candidates(
    df: DataFrame, tolerance: float, max_values: int
) -> tuple[int, list[Check]]:
    """Return the row count and the candidate checks inferred from the column profiles."""
    profiles = profile_columns(df).collect()
    checks: list[Check] = []
    rows_to_cover: dict[str, float] = {}
    for column, row_count, null_count, distinct_count in profiles:
        if null_count == row_count:
            continue
        checks.append(NotNull(column))
        dtype = df.schema[column].dataType
        if isinstance(dtype, NumericType):
            checks.append(Positive(column))
        elif isinstance(
            dtype, StringType
        ) and distinct_count >= MIN_KEY_DISTINCT_RATIO * (row_count - null_count):
            checks.append(Unique(column))
        elif isinstance(dtype, StringType):
            rows_to_cover[column] = (1 - tolerance) * (row_count - null_count)
    if rows_to_cover:
        checks += _infer_accepted_values(df, rows_to_cover, max_values)
    return profiles[0].row_count, checks


def _infer_accepted_values(
    df: DataFrame, rows_to_cover: dict[str, float], max_values: int
) -> list[Check]:
    """Build a check from each column's top values if at most `max_values` reach `rows_to_cover`."""
    frequency_window = Window.partitionBy("name").orderBy(desc("count"), "value")
    top_values_df = (
        df.unpivot([], list(map(quoted, rows_to_cover)), "name", "value")
        .dropna()
        .groupBy("name", "value")
        .count()
        .select(row_number().over(frequency_window).alias("rank"), "*")
        .filter(col("rank") <= max_values)
    )
    accepted_values = {name: [] for name in rows_to_cover}
    remaining_rows = dict(rows_to_cover)
    for _, name, value, count in sorted(top_values_df.collect()):
        if remaining_rows[name] > 0:
            accepted_values[name].append(value)
            remaining_rows[name] -= count
    return [
        AcceptedValues(name, tuple(sorted(accepted_values[name])))
        for name in accepted_values
        if remaining_rows[name] <= 0
    ]

"""Evaluate all checks in a data contract in a single Spark job."""

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, when

from martwright.contracts.checks import (
    AcceptedValues,
    Check,
    Relationship,
    RowCheck,
    TableRule,
    Unique,
    any_failure_sql,
)
from martwright.functions import instant, quoted, text_literal
from martwright.operators.combine import union_by_name
from martwright.session import create_small_df
from martwright.sources.tables import Mark, MissingTableError, Table

log = logging.getLogger(__name__)

Contract = Mapping[str, Sequence[Check]]
Tables = Mapping[str, DataFrame]

REPORT_SCHEMA = """table_name string, column_name string, check_name string,
                   failures bigint, failing_rows bigint, status string"""


class ContractViolation(Exception):
    """Raised when data violates its contract. The message lists the failed checks."""


class CheckResult(NamedTuple):
    table_name: str
    column_name: str
    check_name: str
    failures: int
    failing_rows: int
    status: str

    def __str__(self) -> str:
        return f"{self.check_name}({self.table_name}.{self.column_name}): {self.failing_rows} rows"


@dataclass(frozen=True)
class Report:
    """Validation results for a contract, one per check."""

    results: tuple[CheckResult, ...] = ()

    def __add__(self, other: "Report") -> "Report":
        return Report(self.results + other.results)

    def __str__(self) -> str:
        lines = [
            f"{len(self.failed)} of {len(self.results)} checks failed",
            *self.failed,
        ]
        return "\n  ".join(map(str, lines))

    @property
    def failed(self) -> list[CheckResult]:
        return [result for result in self.results if result.status != "pass"]

    def enforce(self, strict: bool = True) -> None:
        """Raise `ContractViolation` if any check failed, or only log a warning if not `strict`."""
        if self.failed and strict:
            raise ContractViolation(str(self))
        if self.failed:
            log.warning("%d of %d checks failed", len(self.failed), len(self.results))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_df(spark, self.results, REPORT_SCHEMA)

    def store(
        self, table: Table, checked_at: datetime, mark: Mark | None = None
    ) -> None:
        """Append the results to a report table."""
        report_df = self.to_frame(table.spark).withColumn(
            "checked_at", instant(checked_at)
        )
        table.append(report_df.coalesce(1), mark=mark)


def get_referenced_tables(contract: Contract) -> set[str]:
    """Return the names of the tables a contract checks, plus its relationships' parent tables."""
    parents = (
        c.parent
        for checks in contract.values()
        for c in checks
        if isinstance(c, Relationship)
    )
    return {*contract, *parents}


def run_checks(
    tables: Tables, contract: Contract, *, scan_once: Collection[str] = ()
) -> Report:
    """Validate tables, keyed by name, against a contract. See `evaluate` for `scan_once`."""
    if not any(contract.values()):
        return Report()
    results = evaluate(tables, contract, scan_once=scan_once).collect()
    return Report(tuple(sorted(CheckResult(*row) for row in results)))


def check_and_store(
    tables: Tables,
    contract: Contract,
    report_table: Table,
    checked_at: datetime,
    strict: bool = True,
) -> DataFrame:
    """Run the checks, write the report, raise or warn on failure, and return the stored report."""
    report = run_checks(tables, contract)
    report.store(report_table, checked_at)
    report.enforce(strict)
    return (
        report_table.read()
        .filter(col("checked_at") == instant(checked_at))
        .drop("checked_at")
    )


def evaluate(
    tables: Tables,
    contract: Contract,
    by: Sequence[str] = (),
    *,
    scan_once: Collection[str] = (),
) -> DataFrame:
    """Return one report row per check, or per check and `by` group. Counts are exact.

    Each check emits observation rows with a common schema, which are unioned and aggregated
    together. Row checks emit only failing rows; key checks emit only the key, aggregated map-side
    before the shuffle. A check on a missing column reports one failure and zero failing rows.

    Row checks use a separate scan, which is faster when their filter enables data skipping or is
    pushed below a join. For tables in `scan_once`, row and key checks share one scan instead.
    """
    if missing_tables := sorted(get_referenced_tables(contract) - tables.keys()):
        raise MissingTableError(
            f"The contract names tables that are not given: {missing_tables}"
        )
    all_checks = [
        (table, check) for table, checks in contract.items() for check in checks
    ]

    def type_filter_sql(*check_types: type) -> str:
        return _check_id_filter_sql(
            [
                i
                for i, (_, check) in enumerate(all_checks)
                if isinstance(check, check_types)
            ]
        )

    observations, unrunnable_ids = [], []
    for table in contract:
        checks = {
            i: check for i, (name, check) in enumerate(all_checks) if name == table
        }
        runnable = {
            i: c for i, c in checks.items() if _can_run(c, tables[table], tables)
        }
        unrunnable_ids += checks.keys() - runnable.keys()
        observations += _build_observations(
            tables[table], runnable, tables, by, table in scan_once
        )
    observations.append(
        _build_placeholder_observations(
            [tables[table] for table in contract], len(all_checks), by
        )
    )

    is_failure = f"""CASE WHEN {type_filter_sql(Unique)} THEN hits > 1
                          WHEN {type_filter_sql(Relationship)} THEN hits > 0 AND NOT in_parent
                          ELSE hits > 0 END"""
    failure_count = f"IF({type_filter_sql(Unique, AcceptedValues)}, 1, hits)"
    counts_df = (
        reduce(DataFrame.union, observations)
        .toDF(*by, "check_id", "value", "hits", "in_parent")
        .groupBy(*by, "check_id", "value")
        .agg(expr("sum(hits) AS hits"), expr("bool_or(in_parent) AS in_parent"))
        .groupBy(*by, "check_id")
        .agg(
            expr(f"sum(IF({is_failure}, {failure_count}, 0)) AS counted"),
            expr(f"sum(IF({is_failure}, hits, 0)) AS failing_rows"),
        )
    )
    labels = ", ".join(
        f"array({', '.join(map(text_literal, (table, check.column, check.name)))})"
        for table, check in all_checks
    )
    return counts_df.selectExpr("*", f"array({labels})[check_id] AS label").selectExpr(
        *by,
        "label[0] AS table_name",
        "label[1] AS column_name",
        "label[2] AS check_name",
        f"IF({_check_id_filter_sql(unrunnable_ids)}, 1, counted) AS failures",
        "failing_rows",
        f"IF({_check_id_filter_sql(unrunnable_ids)} OR counted > 0, 'fail', 'pass') AS status",
    )


def _check_id_filter_sql(check_ids: Sequence[int]) -> str:
    return f"check_id IN ({', '.join(map(str, check_ids))})" if check_ids else "false"


def _can_run(check: Check, df: DataFrame, tables: Tables) -> bool:
    if isinstance(check, Relationship):
        return check.can_run_on(df) and Check(check.parent_key).can_run_on(
            tables[check.parent]
        )
    return check.can_run_on(df)


def _cast_to_string_sql(column: str) -> str:
    return f"CAST({quoted(column)} AS STRING)"


def _build_placeholder_observations(
    dfs: list[DataFrame], check_count: int, by: Sequence[str]
) -> DataFrame:
    """Build zero-count observations for every check so that passing checks are also reported."""
    if by:
        groups_df = union_by_name(
            df.select(*by) for df in dict.fromkeys(dfs)
        ).distinct()
    else:
        groups_df = dfs[0].sparkSession.range(1, numPartitions=1)
    check_id_sql = f"explode(sequence(0, {check_count - 1}))"
    return groups_df.selectExpr(*by, check_id_sql, "CAST(NULL AS STRING)", "0", "false")


def _build_observations(
    df: DataFrame,
    checks: Mapping[int, Check],
    tables: Tables,
    by: Sequence[str],
    scan_once: bool,
) -> Iterator[DataFrame]:
    """Yield DataFrames of (`by` columns, check ID, value, row count, exists in parent)."""
    row_checks = {i: c for i, c in checks.items() if isinstance(c, RowCheck)}
    key_checks = {
        i: c for i, c in checks.items() if isinstance(c, (Unique, Relationship))
    }
    if scan_once and row_checks and key_checks:
        yield _scan_row_and_key_checks(df, row_checks, key_checks, by)
    else:
        if row_checks:
            yield _scan_row_checks(df, row_checks, by)
        if key_checks:
            yield _scan_key_checks(df, key_checks, by)

    for i, check in checks.items():
        if isinstance(check, Relationship):
            yield tables[check.parent].selectExpr(
                *by, str(i), _cast_to_string_sql(check.parent_key), "0", "true"
            )
        elif isinstance(check, TableRule):
            yield check.find(df).selectExpr(
                *by, str(i), "CAST(NULL AS STRING)", "1", "false"
            )


def _scan_row_checks(
    df: DataFrame, checks: Mapping[int, RowCheck], by: Sequence[str]
) -> DataFrame:
    """Build row check observations in one scan. Predicate pushdown can skip Parquet row groups."""
    stack_args = ", ".join(
        f"{i}, {_cast_to_string_sql(c.column) if isinstance(c, AcceptedValues) else 'NULL'}, {c.failure_sql()}"
        for i, c in checks.items()
    )
    return (
        df.filter(any_failure_sql(checks.values()))
        .selectExpr(
            *by, f"stack({len(checks)}, {stack_args}) AS (_check, _value, _fails)"
        )
        .filter("_fails")
        .selectExpr(*by, "_check", "CAST(_value AS STRING)", "1", "false")
    )


def _scan_key_checks(
    df: DataFrame, checks: Mapping[int, Check], by: Sequence[str]
) -> DataFrame:
    """Build key check observations in one scan."""
    stack_args = ", ".join(
        f"{i}, {_cast_to_string_sql(check.column)}" for i, check in checks.items()
    )
    return df.selectExpr(
        *by, f"stack({len(checks)}, {stack_args}) AS (_check, _value)", "1", "false"
    ).filter("_value IS NOT NULL")


def _scan_row_and_key_checks(
    df: DataFrame,
    row_checks: Mapping[int, RowCheck],
    key_checks: Mapping[int, Check],
    by: Sequence[str],
) -> DataFrame:
    """Build row and key check observations in one scan, exploding valid rows by key checks only."""
    checks = {**row_checks, **key_checks}
    fails_row_check = expr(any_failure_sql(row_checks.values()))
    check_ids = when(fails_row_check, lit(list(checks))).otherwise(
        lit(list(key_checks))
    )
    filter_cases = " ".join(
        f"WHEN {i} THEN {c.failure_sql() if i in row_checks else quoted(c.column) + ' IS NOT NULL'}"
        for i, c in checks.items()
    )
    value_cases = " ".join(
        f"WHEN {i} THEN {_cast_to_string_sql(c.column)}"
        for i, c in checks.items()
        if i in key_checks or isinstance(c, AcceptedValues)
    )
    return (
        df.withColumn("_check", explode(check_ids))
        .filter(f"CASE _check {filter_cases} END")
        .selectExpr(*by, "_check", f"CASE _check {value_cases} END", "1", "false")
    )

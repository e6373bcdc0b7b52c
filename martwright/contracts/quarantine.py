"""Quarantine rows that violate a contract so they do not block valid rows from loading."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, when

from martwright.contracts.checks import Check
from martwright.contracts.runner import Tables
from martwright.contracts.violations import flag_rows
from martwright.functions import quoted
from martwright.session import run_concurrently
from martwright.sources.scratch import staged
from martwright.sources.tables import Table

# Quarantine reason -> the checks that trigger it.
QuarantineReasons = Mapping[str, Sequence[Check]]


def with_quarantine_reasons(
    rows: DataFrame, reasons: QuarantineReasons, parents: Tables | None = None
) -> DataFrame:
    """Add a comma-separated `reasons` column in declaration order, null for valid rows."""
    checks_by_flag = {
        f"_reason{i}": checks for i, checks in enumerate(reasons.values())
    }
    reasons_col = concat_ws(
        ",", *[when(col(flag), name) for flag, name in zip(checks_by_flag, reasons)]
    )
    return flag_rows(rows, checks_by_flag, parents).select(
        *map(quoted, rows.columns), nullif(reasons_col, lit("")).alias("reasons")
    )


def quarantine(
    rows: DataFrame,
    reasons: QuarantineReasons,
    valid_table: Table,
    quarantine_table: Table,
    parents: Tables | None = None,
) -> None:
    """Write valid rows to `valid_table` and the rest, with `reasons`, to `quarantine_table`."""
    with staged(with_quarantine_reasons(rows, reasons, parents)) as flagged_df:
        run_concurrently(
            rows.sparkSession,
            lambda: valid_table.replace(
                flagged_df.filter("reasons IS NULL").drop("reasons")
            ),
            lambda: quarantine_table.replace(flagged_df.filter("reasons IS NOT NULL")),
        )

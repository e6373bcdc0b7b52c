"""Source freshness checks."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from martwright.contracts.checks import TableRule
from martwright.contracts.runner import ContractViolation
from martwright.functions import instant, micros_between

log = logging.getLogger(__name__)

MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class Limits:
    """Warning and error thresholds for source age. Defaults let a nightly load run an hour late."""

    warn_after: timedelta = timedelta(hours=25)
    error_after: timedelta = timedelta(hours=49)

    @property
    def warn_micros(self) -> int:
        return self.warn_after // MICROSECOND

    def grade(self, age_micros_col: str) -> Column:
        """Classify an age column as 'pass', 'warn' or 'error'. A null age is an error."""
        return expr(f"""CASE WHEN {age_micros_col} <= {self.warn_micros} THEN 'pass'
                     WHEN {age_micros_col} <= {self.error_after // MICROSECOND} THEN 'warn'
                     ELSE 'error' END""")


def freshness(
    df: DataFrame,
    loaded_at_col: str,
    checked_at: datetime | str,
    thresholds: Limits = Limits(),
) -> DataFrame:
    """Return the age and freshness status of the latest timestamp in `loaded_at_col`.

    If `checked_at` is a datetime, the result has one row, even for an empty table. If it names a
    timestamp column, the result has one row per distinct value.
    """
    max_loaded_at = F.max(col(loaded_at_col).cast("timestamp_ntz")).alias(
        "max_loaded_at"
    )
    if isinstance(checked_at, str):
        latest_df = df.groupBy(col(checked_at).alias("checked_at")).agg(max_loaded_at)
    else:
        latest_df = df.agg(instant(checked_at).alias("checked_at"), max_loaded_at)
    return latest_df.withColumn(
        "age_micros", micros_between("max_loaded_at", "checked_at")
    ).withColumn("status", thresholds.grade("age_micros"))


def build_freshness_check(
    loaded_at_col: str, checked_at: datetime, thresholds: Limits = Limits()
) -> TableRule:
    """Build a contract check that fails when the freshness status is 'error'."""

    def find_freshness_errors(df: DataFrame) -> DataFrame:
        return freshness(df, loaded_at_col, checked_at, thresholds).filter(
            "status = 'error'"
        )

    return TableRule(loaded_at_col, "freshness", find_freshness_errors)


def enforce_freshness(freshness_df: DataFrame, strict: bool = True) -> None:
    """Raise a violation listing each `table_name` with status 'error'; warn if not `strict`."""
    stale_tables = (
        freshness_df.filter("status = 'error'")
        .select("table_name")
        .distinct()
        .collect()
    )
    if stale_tables:
        message = (
            f"Stale sources: {', '.join(sorted(name for (name,) in stale_tables))}"
        )
        if strict:
            raise ContractViolation(message)
        log.warning(message)

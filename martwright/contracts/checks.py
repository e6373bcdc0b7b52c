"""Check types for data contracts. Only `NotNull` fails on null values."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from martwright.functions import quoted, text_literal
from martwright.functions.text import parse_text_sql


@dataclass(frozen=True)
class Check:
    """A constraint on one table column. The whole check fails if the column is missing."""

    column: str
    name = "check"

    @property
    def needs(self) -> tuple[str, ...]:
        """The columns required by the check."""
        return (self.column,)

    def can_run_on(self, df: DataFrame) -> bool:
        """Return whether `df` has all required columns. Case-insensitive, like Spark."""
        return {name.lower() for name in self.needs} <= {
            name.lower() for name in df.columns
        }


class RowCheck(Check):
    """A check that validates each row independently. Subclass it to add a reusable check."""

    def failure_sql(self) -> str:
        """Return a SQL predicate that is true for failing rows and false or null otherwise."""
        raise NotImplementedError

    def fails(self) -> Column:
        return expr(self.failure_sql())


class NotNull(RowCheck):
    """Require non-null values. Empty strings pass."""

    name = "not_null"

    def failure_sql(self) -> str:
        return f"{quoted(self.column)} IS NULL"


class Positive(RowCheck):
    """Require values greater than zero."""

    name = "positive"

    def failure_sql(self) -> str:
        return f"{quoted(self.column)} <= 0"


class PositiveText(Positive):
    """Require string amounts to be positive when rounded to cents. Malformed values pass."""

    def failure_sql(self) -> str:
        return f"{parse_text_sql(self.column, 'decimal')} <= 0"


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Require an exact string match in `values`. Each distinct invalid value is one failure."""

    values: tuple
    name = "accepted_values"

    def failure_sql(self) -> str:
        values_sql = ", ".join(map(text_literal, self.values))
        return f"CAST({quoted(self.column)} AS STRING) NOT IN ({values_sql})"


@dataclass(frozen=True)
class WellFormed(RowCheck):
    """Require strings to match the feed format for a 'date', 'timestamp' or 'decimal'."""

    kind: str
    name = "well_formed"

    def failure_sql(self) -> str:
        parsed_sql = parse_text_sql(self.column, self.kind)
        return f"{quoted(self.column)} IS NOT NULL AND {parsed_sql} IS NULL"


@dataclass(frozen=True)
class Castable(RowCheck):
    """Require values to be castable to `sql_type`, regardless of the source column type."""

    sql_type: str
    name = "castable"

    def failure_sql(self) -> str:
        string_sql = f"CAST({quoted(self.column)} AS STRING)"
        return f"{string_sql} IS NOT NULL AND try_cast({string_sql} AS {self.sql_type}) IS NULL"


@dataclass(frozen=True)
class Rule(RowCheck):
    """A custom row-level check that fails rows matching the SQL predicate `broken_when`.

    `also_needs` lists any additional columns that the predicate references.
    """

    rule_name: str
    broken_when: str
    also_needs: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.rule_name

    @property
    def needs(self) -> tuple[str, ...]:
        return (self.column, *self.also_needs)

    def failure_sql(self) -> str:
        return self.broken_when


class Unique(Check):
    """Require unique values. Each duplicated value is one failure."""

    name = "unique"


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity against a parent table, using the same column name by default."""

    parent: str
    parent_column: str | None = None
    name = "relationships"

    @property
    def parent_key(self) -> str:
        return self.parent_column or self.column


@dataclass(frozen=True)
class TableRule(Check):
    """A custom table-level check. `find` takes the table and returns its failing rows."""

    rule_name: str
    find: Callable[[DataFrame], DataFrame]

    @property
    def name(self) -> str:
        return self.rule_name


def any_failure_sql(checks: Iterable[RowCheck]) -> str:
    """Return a SQL predicate that is true for rows failing any of the checks."""
    return " OR ".join(f"({check.failure_sql()})" for check in checks) or "false"

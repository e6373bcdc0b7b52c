"""Validate source tables against their declared schemas without reading any rows."""

from collections.abc import Mapping
from typing import NamedTuple

from martwright.contracts.runner import ContractViolation, Tables
from martwright.sources.schemas import SCHEMAS, TEXT, TIME

# Table -> column -> type.
DeclaredSchemas = Mapping[str, Mapping[str, str]]

# (inferred, declared) pairs where the type from CSV schema inference casts back losslessly.
_NARROWER_TYPE_PAIRS = {("date", TIME), ("bigint", TEXT), ("boolean", TEXT)}


class SchemaDifference(NamedTuple):
    """Sorted column names, such as 'raw_orders.channel'. A rename is one missing and one extra."""

    missing: list[str]
    mistyped: list[str]
    extra: list[str]

    def enforce(self) -> None:
        """Raise `SchemaViolation` on missing columns or type mismatches. Allow extra columns."""
        if self.missing or self.mistyped:
            differences = self._asdict().items()
            details = (
                f"{category}: {', '.join(names)}"
                for category, names in differences
                if names
            )
            raise SchemaViolation(
                "\n  ".join(["The sources' columns have changed", *details])
            )


class SchemaViolation(ContractViolation):
    """Raised when source columns are dropped, renamed or change type. The message lists them."""


def compare_schemas(
    tables: Tables,
    expected_schemas: DeclaredSchemas = SCHEMAS,
    *,
    accept_text: bool = False,
) -> SchemaDifference:
    """Compare actual and expected schemas, ignoring column order, case and decimal precision.

    `accept_text` allows tables loaded from text, whose values are strictly cast later in staging.
    """
    missing, mistyped, extra = [], [], []
    for table, df in tables.items():
        actual_types = {
            name.lower(): dtype.partition("(")[0] for name, dtype in df.dtypes
        }
        for name, dtype in expected_schemas[table].items():
            actual = actual_types.pop(name.lower(), None)
            expected = dtype.partition("(")[0]
            is_text_compatible = accept_text and (
                actual == TEXT or (actual, expected) in _NARROWER_TYPE_PAIRS
            )
            if actual != expected and not is_text_compatible:
                (mistyped if actual else missing).append(f"{table}.{name}")
        extra += [f"{table}.{name}" for name in actual_types]
    return SchemaDifference(*map(sorted, (missing, mistyped, extra)))

"""Helpers for safely interpolating column names and values into SQL expressions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

Names = str | Sequence[str]


def as_list(columns: Names) -> list[str]:
    """Normalize one or more column names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def quoted(name: str) -> str:
    """Quote a SQL identifier so that it can safely contain dots, spaces or keywords."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: object) -> str:
    """Escape a value as a SQL string literal, preventing Spark's `${...}` variable substitution."""
    escapes = {"\\": r"\\", "'": r"\'", "$": r"\u0024"}
    return f"'{str(value).translate(str.maketrans(escapes))}'"


def struct_of(columns: Iterable[str]) -> Column:
    """Combine columns into a struct, which compares field by field with nulls first."""
    return expr(f"struct({', '.join(map(quoted, columns))})")

"""Deterministic hash keys that any task can generate without a shared counter."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from martwright.functions.names import Names, as_list, quoted

NULL_KEY_PLACEHOLDER = "_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns cast to strings and joined by '-'.

    Nulls and empty strings hash differently. The separator is not escaped, so ('a-b', 'c') and
    ('a', 'b-c') collide; `operators.dedup.key_collisions` detects such cases.
    """
    parts = (
        f"coalesce(CAST({quoted(name)} AS STRING), '{NULL_KEY_PLACEHOLDER}')"
        for name in columns
    )
    return expr(f"md5(concat_ws('-', {', '.join(parts)}))")


def version_id(keys: Names, valid_from: str) -> Column:
    """Return a record version's ID: the MD5 hex digest of `keys` and `valid_from` joined by '|'."""
    parts = (f"CAST({quoted(name)} AS STRING)" for name in [*as_list(keys), valid_from])
    return expr(f"md5(concat_ws('|', {', '.join(parts)}))")

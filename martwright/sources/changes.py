"""Merge-on-read SQL for keyed tables with separate change logs, shared by DataFrames and views."""

from collections.abc import Sequence

from martwright.functions import quoted

# Column holding the sequence number of the write that produced each change.
CHANGE_NUMBER = "_change"


def latest_changes_sql(changes: str, keys: Sequence[str]) -> str:
    """Build SQL for the latest change per key. At most one per key per write, so no key is skewed."""
    quoted_keys = [quoted(key) for key in keys]
    rank_sql = f"rank() OVER (PARTITION BY {', '.join(quoted_keys)} ORDER BY {CHANGE_NUMBER} DESC)"
    has_null_key = " OR ".join(f"{name} IS NULL" for name in quoted_keys)
    return f"""(SELECT * EXCEPT (_rank) FROM (SELECT *, {rank_sql} AS _rank FROM {changes})
                WHERE _rank = 1 OR {has_null_key})"""


def apply_changes_sql(
    base: str, changes: str, keys: Sequence[str], columns: Sequence[str]
) -> str:
    """Build SQL that unions the unchanged rows of `base` with the latest changes."""
    select_list, join_keys = (
        ", ".join(map(quoted, names)) for names in (columns, keys)
    )
    return f"""SELECT {select_list} FROM {base} AS kept LEFT ANTI JOIN {changes} AS new USING ({join_keys})
               UNION ALL SELECT {select_list} FROM {latest_changes_sql(changes, keys)}"""

"""SCD Type 2 history: one row per record version, with its validity interval.

A history table has the source columns plus:

- `scd_id`, `scd_updated_at`: the version ID and the source update timestamp when it was opened;
- `valid_from`, `valid_to`: the half-open validity interval; `valid_to` is null for open versions;
- `opened_by`, `closed_by`: the timestamps of the runs that opened and closed the version;
- `is_newest`: whether this is the key's latest version, either open or closed by a deletion.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.functions import as_list, instant, quoted, struct_of, version_id
from martwright.functions.names import Names
from martwright.functions.times import timestamp_literal_sql
from martwright.operators.dedup import latest_per_key
from martwright.sources.tables import Mark, Table

RUN_COLUMNS = ("opened_by", "closed_by", "is_newest")


def snapshot(
    history: DataFrame | None,
    source: DataFrame,
    keys: Names,
    run_at: datetime,
    *,
    updated_at: str = "updated_at",
    close_deleted: bool = True,
    defer_future: bool = True,
    watch: Names = (),
) -> DataFrame:
    """Merge a full `source` extract into `history`. Pass `history=None` for the initial load.

    - A later `updated_at` closes the open version at that time and opens a new one.
    - An equal, earlier or null `updated_at` is ignored, even if other columns differ.
    - With `defer_future`, an `updated_at` after `run_at` is also ignored, since it would block
      subsequent valid updates.
    - A change to a `watch` column that would otherwise be ignored is recorded at `run_at`.
    - With `close_deleted`, a key missing from the source is closed at `run_at`.
    - A deleted key that reappears opens at `updated_at`, or at `run_at` if that would overlap its
      previous version.
    - A column added to or dropped from the source is null in the versions that lacked it.
    """
    keys = as_list(keys)
    updated_col = quoted(updated_at)
    run_ts = timestamp_literal_sql(run_at)
    start = (
        f"IF({updated_col} <= {run_ts}, {updated_col}, NULL)"
        if defer_future
        else updated_col
    )
    incoming = latest_per_key(source, keys, updated_at).selectExpr(
        "*", f"{start} AS _start", "true AS _present"
    )
    new_exprs = {
        **{name: quoted(name) for name in source.columns},
        "scd_id": "_id",
        "scd_updated_at": updated_col,
        "valid_from": "_start",
        "valid_to": timestamp_literal_sql(None),
        "opened_by": run_ts,
        "closed_by": timestamp_literal_sql(None),
        "is_newest": "true",
    }
    if history is None:
        return (
            incoming.filter("_start IS NOT NULL")
            .withColumn("_id", version_id(keys, "_start"))
            .selectExpr(
                *[f"{expr} AS {quoted(name)}" for name, expr in new_exprs.items()]
            )
        )

    old_exprs = {
        **{name: f"_old.{quoted(name)}" for name in history.columns},
        "valid_to": "coalesce(_old.valid_to, _end)",
        "closed_by": f"coalesce(_old.closed_by, IF(_end IS NULL, NULL, {run_ts}))",
        "is_newest": "_start IS NULL",
    }
    has_changed = (
        " OR ".join(f"NOT ({c} <=> _old.{c})" for c in map(quoted, as_list(watch)))
        or "false"
    )
    new_start = f"""CASE WHEN _old IS NULL THEN _start
                         WHEN _old.valid_to IS NOT NULL
                             THEN IF(_start < _old.valid_to, greatest({run_ts}, _old.valid_to), _start)
                         WHEN _start > _old.valid_from THEN _start
                         WHEN _present AND ({has_changed}) AND {run_ts} > _old.valid_from THEN {run_ts} END"""
    deleted_at = f"greatest({run_ts}, _old.valid_from)" if close_deleted else "NULL"
    old_end = f"IF(_present, _start, {deleted_at})"
    existing = history.filter("is_newest").select(
        *keys, struct_of(history.columns).alias("_old")
    )

    def build_expr(name: str) -> str:
        return (
            f"IF(_is_new, {new_exprs.get(name, 'NULL')}, {old_exprs.get(name, 'NULL')})"
        )

    # Emit up to two rows per key: the existing version, closed if needed, and a new version.
    versions = (
        incoming.join(existing, keys, "full")
        .withColumn("_start", F.expr(new_start))
        .withColumns({"_end": F.expr(old_end), "_id": version_id(keys, "_start")})
        .selectExpr("*", "stack(2, false, true) AS _is_new")
        .filter("IF(_is_new, _start IS NOT NULL, _old IS NOT NULL)")
        .selectExpr(
            *[f"{build_expr(name)} AS {quoted(name)}" for name in old_exprs | new_exprs]
        )
    )
    return versions.unionByName(
        history.filter("NOT is_newest"), allowMissingColumns=True
    )


def record_snapshot(
    table: Table, source: DataFrame, keys: Names, run_at: datetime, **options
) -> None:
    """Apply `snapshot` to a history table idempotently, skipping runs already recorded.

    Only the latest version of each key is read and rewritten. Superseded versions are appended
    to a separate partition, so runs do not slow down as the history grows.
    """
    run_marker = Mark.of_run(run_at)
    if not table.exists():
        initial_history = snapshot(None, source, keys, run_at, **options)
        table.replace(initial_history, partition_by="is_newest", mark=run_marker)
    elif not table.has(run_marker):
        updated_history = snapshot(
            table.read(["true"]), source, keys, run_at, **options
        )
        table.replace_partitions(updated_history, ["true"], mark=run_marker)


def current_rows(history: DataFrame) -> DataFrame:
    """Return the open version of each record, excluding deleted records."""
    return history.filter("is_newest AND valid_to IS NULL")


def rows_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at `as_of`, at most one per key."""
    as_of_ts = instant(as_of)
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of_ts)
    return history.filter((col("valid_from") <= as_of_ts) & not_expired)

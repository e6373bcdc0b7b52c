"""Incremental loads: detect changed rows and upsert them into a keyed table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, max_by, when

from martwright.functions import as_list, instant, quoted, struct_of
from martwright.functions.names import Names
from martwright.sources.changes import CHANGE_NUMBER
from martwright.sources.scratch import staged
from martwright.sources.tables import Mark, Table

Transform = Callable[[DataFrame], DataFrame]


def high_water_mark(
    df: DataFrame, column: str = "updated_at", by: Names = ()
) -> DataFrame:
    """Return the maximum of `column`, overall or per `by` group, or null if it has no values."""
    return df.groupBy(*as_list(by)).agg(F.max(column).alias("high_water_mark"))


def filter_after_watermark(
    source: DataFrame,
    target: DataFrame,
    column: str = "updated_at",
    target_column: str | None = None,
) -> DataFrame:
    """Return source rows strictly after the target's high-water mark, or no rows if it is null."""
    return source.filter(
        col(column) > high_water_mark(target, target_column or column).scalar()
    )


def upsert(
    target: DataFrame, changes: DataFrame, keys: Names, resolve: Transform | None = None
) -> DataFrame:
    """Return `target` with matching rows updated from `changes` and new rows inserted.

    Keys must be unique on both sides. By default a change overwrites the matching row. To override
    this, pass `resolve`: it takes the changes and their matching rows and returns one row per key.
    """
    keys = as_list(keys)
    changed_keys = changes.select(*keys)
    if resolve:
        changes = resolve(
            changes.unionByName(target.join(changed_keys, keys, "left_semi"))
        )
    merged_df = changes.unionByName(target.join(changed_keys, keys, "left_anti"))
    return merged_df.selectExpr(*map(quoted, target.columns))


def merge_actions(target: DataFrame, changes: DataFrame, keys: Names) -> DataFrame:
    """Label each change with the `merge_action` an upsert would take: 'inserted' or 'updated'."""
    keys = as_list(keys)
    existing_keys = target.select(*keys, lit("updated").alias("merge_action"))
    return changes.join(existing_keys, keys, "left").fillna(
        {"merge_action": "inserted"}
    )


def merge_into(
    table: Table,
    changes: DataFrame,
    keys: Names,
    *,
    resolve: Transform | None = None,
    partition_by: str | None = None,
    mark: Mark | None = None,
) -> None:
    """Upsert into a stored table, creating it with `partition_by` if it does not exist.

    Only the changes are written, whichever partitions they affect, and existing rows are read only
    for `resolve`. The changes are merged on read until the table is compacted.
    """
    if table.has(mark):
        return
    if not table.exists():
        table.replace(changes, partition_by=partition_by, mark=mark)
        return
    keys = as_list(keys)
    if resolve is None:
        table.add_changes(changes, keys, mark=mark)
        return
    with staged(changes) as changes:
        candidates_df = changes.unionByName(read_matching_rows(table, changes, keys))
        table.add_changes(resolve(candidates_df), keys, mark=mark)


def read_matching_rows(table: Table, changes: DataFrame, keys: Names) -> DataFrame:
    """Read the rows whose keys appear in `changes`, pushing a key range filter down to Parquet."""
    keys = as_list(keys)
    min_key, max_key = _collect_as_literals(changes.agg(F.min(keys[0]), F.max(keys[0])))
    in_range_df = table.read().filter(col(keys[0]).between(min_key, max_key))
    return in_range_df.join(changes.select(keys).distinct(), keys, "left_semi")


def _collect_as_literals(df: DataFrame) -> list[Column]:
    """Collect the first row, if any, as literals that later queries can push down into scans."""
    return [
        instant(value) if dtype == "timestamp_ntz" else lit(value).cast(dtype)
        for value, (_, dtype) in zip(df.first() or (), df.dtypes)
    ]


def _get_high_water_mark(table: Table, column: str) -> Column:
    """Return the high-water mark of a stored table as a literal.

    The latest change set usually contains the maximum, and its rows cannot have been superseded.
    Changes are merged only if an earlier row has a greater value, to check it is still current.
    """
    latest_max_df = (
        high_water_mark(table.read_unmerged(), column, by=CHANGE_NUMBER)
        .coalesce(1)
        .agg(
            max_by("high_water_mark", CHANGE_NUMBER).alias("of_last"),
            F.max("high_water_mark").alias("of_all"),
        )
        .filter("of_last <=> of_all")
        .select("of_last")
    )
    (watermark,) = _collect_as_literals(latest_max_df) or _collect_as_literals(
        high_water_mark(table.read(), column)
    )
    return watermark


def get_rows_to_load(
    table: Table,
    source: DataFrame,
    updated_at: str = "updated_at",
    full_refresh: bool = False,
) -> DataFrame:
    """Return the source rows that the next `load_incremental` call would load."""
    if full_refresh or not table.exists():
        return source
    return source.filter(col(updated_at) > _get_high_water_mark(table, updated_at))


def load_incremental(
    table: Table,
    source: DataFrame,
    keys: Names,
    model: Transform = lambda df: df,
    *,
    updated_at: str = "updated_at",
    full_refresh: bool = False,
    partition_by: str | None = None,
    mark: Mark | None = None,
) -> None:
    """Apply `model` to the source rows after the table's high-water mark and upsert the result.

    All rows are loaded if the table does not exist or `full_refresh` is set. Otherwise, late rows
    at or before the high-water mark and source deletes are ignored until the next full refresh.
    """
    if table.has(mark) and not full_refresh:
        return
    df = model(get_rows_to_load(table, source, updated_at, full_refresh))
    if full_refresh:
        table.replace(
            df, partition_by=partition_by, mark=None if table.has(mark) else mark
        )
    else:
        merge_into(table, df, keys, partition_by=partition_by, mark=mark)


def reconcile(actual: DataFrame, expected: DataFrame, keys: Names) -> DataFrame:
    """Compare two keyed tables on the columns of `expected` and return the mismatched keys.

    `difference` is 'missing' (only in `expected`), 'extra' (only in `actual`) or 'changed'.
    `changed_columns` is sorted by name. The `actual` and `expected` structs hold each side's values.
    """
    keys = as_list(keys)
    value_columns = sorted(name for name in expected.columns if name not in keys)
    diff_exprs = [
        when(expr(f"NOT (actual.{quoted(name)} <=> expected.{quoted(name)})"), name)
        for name in value_columns
    ]
    return (
        actual.select(*keys, struct_of(value_columns).alias("actual"))
        .join(
            expected.select(*keys, struct_of(value_columns).alias("expected")),
            keys,
            "full",
        )
        .filter("NOT (actual <=> expected)")
        .selectExpr(
            "*",
            """CASE WHEN actual IS NULL THEN 'missing'
                    WHEN expected IS NULL THEN 'extra'
                    ELSE 'changed' END AS difference""",
        )
        .withColumn(
            "changed_columns",
            when(col("difference") == "changed", concat_ws(",", *diff_exprs)),
        )
    )

"""Load CSV files from a drop folder into the four raw tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from martwright.functions import quoted
from martwright.operators.combine import union_labelled
from martwright.session import run_concurrently, create_small_df
from martwright.sources import csv_files
from martwright.sources.csv_files import DROP_TABLES
from martwright.sources.csv_types import infer_types
from martwright.sources.schemas import SCHEMAS, ddl
from martwright.sources.scratch import staged
from martwright.sources.tables import Namespace

REJECTS_TABLE = "rejected_records"

# Guards against headerless files, whose first rows would add an unbounded number of columns.
MAX_COLUMNS = 4_000


def load_drops(
    folder: str,
    raw: Namespace,
    type_overrides: Mapping[str, Mapping[str, str]] | None = None,
    *,
    max_columns: int = MAX_COLUMNS,
    small_file_bytes: int = csv_files.SMALL_FILE_BYTES,
) -> DataFrame:
    """Overwrite the raw tables with the CSV files in `folder` and return a per-table summary.

    Each table gets the union of its files' columns, aligned by name. Lossless types are inferred
    unless set in `type_overrides`. Records with the wrong field count go to `rejected_records`.
    Files can be any size, and their records are parsed only once.
    """
    spark = raw.spark
    read_table = partial(
        csv_files.read_drops, spark, folder, small_file_bytes=small_file_bytes
    )
    readers = (partial(read_table, table) for table in DROP_TABLES)
    drops_by_table = dict(zip(DROP_TABLES, run_concurrently(spark, *readers)))
    raw.create()
    parsed_df = union_labelled(
        {table: drops.records for table, drops in drops_by_table.items()}
    ).selectExpr("* EXCEPT (record)", "IF(is_accepted, NULL, record) AS record")
    with staged(parsed_df) as records:
        types = _infer_storage_types(records, max_columns)
        for table, overrides in (type_overrides or {}).items():
            types[table] |= overrides
        run_concurrently(
            spark,
            lambda: raw[REJECTS_TABLE].replace(csv_files.rejected_records(records)),
            *[
                partial(_write_raw_table, raw, table, records, types[table])
                for table in DROP_TABLES
            ],
        )
    raw.publish()
    return union_labelled(
        {
            t: _summarize_table(raw, t, types[t], drops_by_table[t].file_count)
            for t in DROP_TABLES
        }
    )


def _infer_storage_types(
    records: DataFrame, max_columns: int
) -> dict[str, dict[str, str]]:
    """Return a table -> column -> type mapping, with declared columns first in schema order."""
    inferred_columns = (
        infer_types(records).filter("column_name != ''").head(max_columns + 1)
    )
    if len(inferred_columns) > max_columns:
        raise ValueError(
            f"The drops name over {max_columns} columns; do some files lack a header?"
        )
    types = {}
    for table in DROP_TABLES:
        column_types = {
            row.column_name: row.storage_type
            for row in inferred_columns
            if row.table_name == table
        }
        column_order = dict.fromkeys([*SCHEMAS[f"raw_{table}"], *sorted(column_types)])
        types[table] = {
            name: column_types[name] for name in column_order if name in column_types
        }
    return types


def _write_raw_table(
    raw: Namespace, table: str, records: DataFrame, types: Mapping[str, str]
) -> None:
    if types:
        accepted_df = csv_files.select_accepted_rows(
            records.filter(f"table_name = '{table}'"), list(types)
        )
        casts = [
            f"CAST({quoted(c)} AS {dtype}) AS {quoted(c)}" for c, dtype in types.items()
        ]
        typed_df = accepted_df.selectExpr(*casts)
    else:
        typed_df = create_small_df(raw.spark, [], ddl(SCHEMAS[f"raw_{table}"]))
    raw[f"raw_{table}"].replace(typed_df)


def _summarize_table(
    raw: Namespace, table: str, types: Mapping[str, str], file_count: int
) -> DataFrame:
    null_count_sql = (
        " + ".join(f"count_if({quoted(name)} IS NULL)" for name in types) or "0L"
    )
    rejected_df = raw[REJECTS_TABLE].read().filter(f"startswith(file_path, '{table}/')")
    return (
        raw[f"raw_{table}"]
        .read()
        .selectExpr(
            f"{file_count}L AS file_count",
            f"{len(types)}L AS column_count",
            "count(*) AS row_count",
            f"{null_count_sql} AS null_count",
        )
        .withColumn("rejected_count", rejected_df.selectExpr("count(*)").scalar())
        .select(
            "file_count", "column_count", "row_count", "rejected_count", "null_count"
        )
    )

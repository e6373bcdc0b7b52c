"""Test data builders and helpers for comparing results against reference SQL."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from martwright.session import create_small_df
from martwright.sources.schemas import SCHEMAS, ddl

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "int": pa.int32(),
    "boolean": pa.bool_(),
}


def data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def day(number: float) -> datetime:
    """Return the timestamp `number` days after 2025-01-01."""
    return datetime(2025, 1, 1) + timedelta(days=number)


def order(order_id: str | None, customer_id: str | None = "c1", **changes) -> dict:
    """Build a raw order with defaults that satisfy the contract, overridden by `changes`."""
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_date": date(2025, 1, 1),
        "order_status": "pending",
        "channel": "web",
        "created_at": day(0),
        "updated_at": day(0),
        "total_amount": Decimal("10.00"),
        **changes,
    }


def customer(customer_id: str | None, **changes) -> dict:
    """Build a synthetic raw customer with valid defaults, overridden by `changes`."""
    return {
        "customer_id": customer_id,
        "first_name": "First",
        "last_name": "Last",
        "email": f"{customer_id}@example.com",
        "segment": "B2C",
        "tier": "Bronze",
        "created_at": day(0),
        "updated_at": day(0),
        **changes,
    }


def to_landing_row(
    row: Mapping, ingested_at: datetime, file: str | None = None
) -> dict:
    """Convert a raw row to the all-string landing format and add audit columns."""
    file = file or f"drop_{ingested_at:%Y%m%d}.csv"
    string_values = {
        name: None if value is None else str(value) for name, value in row.items()
    }
    audit = {
        "_source_file": file,
        "_batch_id": file,
        "ingest_date": str(ingested_at.date()),
    }
    return {**string_values, **audit, "_ingest_timestamp": ingested_at}


def make_source_df(spark, name: str, rows: Iterable[Mapping]):
    """Create a DataFrame with the source's declared schema. Omitted columns are null."""
    schema = SCHEMAS[name]
    return create_small_df(
        spark, [[row.get(c) for c in schema] for row in rows], ddl(schema)
    )


def write_source(source_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a source table in `source_dir` as a new Parquet file."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    table_dir = source_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), part_file)


def read_source(source_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(source_dir) / f"{name}.parquet").to_pylist()


def expected_rows(
    sql: str, source_dir: str | Path, columns: Sequence[str] | None = None
) -> list[tuple]:
    """Run reference SQL on the sources in DuckDB, checking the output `columns` if given."""
    with duckdb.connect() as conn:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        result = conn.sql(sql)
        assert columns is None or result.columns == list(columns)
        return result.fetchall()


def collect_sorted(df, *exprs: str) -> list[tuple]:
    """Collect rows as tuples sorted nulls first, optionally selecting SQL expressions."""
    selected_df = df.selectExpr(*exprs) if exprs else df
    return sorted(map(tuple, selected_df.collect()), key=_nulls_first_key)


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates. Only floats have a tolerance."""
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    extra = sorted((actual - expected).elements(), key=_nulls_first_key)
    missing = sorted((expected - actual).elements(), key=_nulls_first_key)
    rows_match = len(extra) == len(missing) and all(
        a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b))
        for extra_row, missing_row in zip(extra, missing)
        for a, b in zip(extra_row, missing_row, strict=True)
    )
    assert (
        rows_match
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"

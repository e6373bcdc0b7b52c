import csv
import io
import random
import re
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright.session import new_session, create_small_df
from martwright.sources import csv_files, csv_lines, queries
from martwright.sources.csv_load import REJECTS_TABLE, load_drops
from martwright.sources.schemas import SCHEMAS, STATUS_CODES, ddl
from martwright.sources.seeds import export_seed, load_seed
from tests.csv_by_hand import expected_aligned_rows, expected_load_summary, parse_drops
from tests.support import (
    assert_same_rows,
    data_dir,
    day,
    read_source,
    collect_sorted,
    write_source,
)
from tests.task_log import logged_tasks

# Synthetic test files with deliberately inconsistent headers and malformed records.
FILES = {
    "orders/orders_1.csv": (
        'order_id,zip,total_amount,note\n1,007,1.5,"a, ""b""\r\nc"\n\n2,10,2,""\n'
    ),
    "orders/orders_2 +é%20.csv": (
        "\N{BYTE ORDER MARK}\r\nTOTAL_AMOUNT,ORDER_ID,Is Gift.x\r\n-0.125,3,TRUE\r\nshort\r\n4,5,,"
    ),
    "orders/orders_3.csv": (
        "order_date,created_at,odd\n2025-01-31,2025-01-31,2025-02-30\n,2025-03-09T02:30:00.5, "
    ),
    "orders/orders_header.csv": "never_filled",
    "orders/orders_empty.csv": "",
    "orders/orders_1.csv.bak": "order_id\n9\n",
    "orders/customers_1.csv": "order_id\n9\n",
    "products/products_1.csv": 'product_id\n""\n',
}


def write_files(base_dir, files):
    for path, text in files.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(text.encode())
    return str(base_dir)


parametrize_read_modes = pytest.mark.parametrize(
    "small", [csv_files.SMALL_FILE_BYTES, 0]
)


@parametrize_read_modes
def test_load_aligns_columns_by_name_and_infers_lossless_types(
    warehouse, tmp_path, small
):
    summary_df = load_drops(
        write_files(tmp_path / "drops", FILES), warehouse, small_file_bytes=small
    )
    assert_same_rows(summary_df.collect(), expected_load_summary(parse_drops(FILES)))
    orders_df = warehouse["raw_orders"].read()
    with_id_df = orders_df.dropna(subset="order_id")
    assert collect_sorted(
        with_id_df, "order_id", "zip", "total_amount", "`is gift.x`"
    ) == [
        (1, "007", Decimal("1.5"), None),
        (2, "10", Decimal(2), None),
        (3, None, Decimal("-0.125"), True),
    ]
    assert collect_sorted(
        orders_df.filter("odd IS NOT NULL"), "order_date", "created_at", "odd"
    ) == [
        (None, datetime(2025, 3, 9, 2, 30, 0, 500000), " "),
        (date(2025, 1, 31), datetime(2025, 1, 31), "2025-02-30"),
    ]
    assert collect_sorted(warehouse[REJECTS_TABLE].read(), "file_path", "record") == [
        ("orders/orders_2 +é%20.csv", "4,5,,"),
        ("orders/orders_2 +é%20.csv", "short"),
    ]


def test_missing_drop_directory_raises(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        load_drops(str(tmp_path / "nowhere"), warehouse)


def test_exceeding_max_columns_raises(warehouse, tmp_path):
    with pytest.raises(ValueError, match="over 3 columns"):
        load_drops(write_files(tmp_path / "drops", FILES), warehouse, max_columns=3)


@parametrize_read_modes
def test_quoted_text_round_trips_across_input_splits(spark, tmp_path, small):
    spark = new_session(spark)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "60k")
    rng, files = random.Random(7), {}
    for file_index in range(12):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(rng.sample("abc", 3))
        for length in [*range(8)] * 8 + [50_000]:
            num_fields = rng.choice([2, 3, 3, 3, 4])
            writer.writerow(
                "".join(rng.choices('x é,"\\\r\n#', k=length))
                for _ in range(num_fields)
            )
        files[f"orders/orders_{file_index}.csv"] = buffer.getvalue()
    drops = csv_files.read_drops(spark, write_files(tmp_path, files), "orders", small)
    accepted_df = csv_files.select_accepted_rows(
        drops.records, list("abcd"), "file_path"
    )
    assert_same_rows(
        accepted_df.collect(),
        expected_aligned_rows(parse_drops(files), "orders", list("abcd")),
    )


def test_single_line_records_in_large_file_are_not_shuffled(
    spark, tmp_path, without_broadcasts
):
    files = {
        "orders/orders_1.csv": "a,b\n" + "".join(f'{n},"x, y"\n' for n in range(5_000))
    }
    with logged_tasks(spark, tmp_path / "log") as tasks:
        drops = csv_files.read_drops(spark, write_files(tmp_path, files), "orders", 0)
        rows = csv_files.select_accepted_rows(drops.records, ["a", "b"]).collect()
    assert_same_rows(rows, [(str(n), "x, y") for n in range(5_000)])
    assert sum(task.shuffled_rows for task in tasks) < 50


def test_multiline_records_are_distributed_across_tasks_by_size(spark, tmp_path):
    count, note = 4_000, "x\n" * 199
    files = {
        "orders/orders_1.csv": "a,b\n"
        + "".join(f'{n},"{note}"\n' for n in range(count))
    }
    with logged_tasks(spark, tmp_path / "log") as tasks:
        drops = csv_files.read_drops(spark, write_files(tmp_path, files), "orders", 0)
        rows = csv_files.select_accepted_rows(drops.records, ["a", "b"]).collect()
    assert_same_rows(rows, [(str(n), note) for n in range(count)])
    assert max(task.shuffled_rows for task in tasks) < count * 200 / 2


@pytest.mark.parametrize("block_lines", [1, 3])
def test_headers_and_records_may_span_blocks(spark, tmp_path, monkeypatch, block_lines):
    monkeypatch.setattr(csv_lines, "BLOCK_LINES", block_lines)
    # Synthetic test data; the second file has an unterminated quote.
    files = {
        "orders/orders_1.csv": '\n\r\n\n\n"a\n\nb",c\r\n1,2\n\n3,"\n\n\nx\r\n\n\n\n"\n"4\n","\n5"',
        "orders/orders_2.csv": 'a,b\n"1\n",2\n3,"open\n\n4,5\n6,7\na,b\n',
        "orders/orders_3.csv": "\n\r\n\n\n",
    }
    records_df = csv_files.read_drops(
        spark, write_files(tmp_path, files), "orders", 0
    ).records
    expected_1 = [None, "1,2", '3,"\n\n\nx\r\n\n\n\n"', '"4\n","\n5"']
    expected_2 = [None, '"1\n",2', '3,"open', "4,5", "6,7", "a,b"]
    assert_same_rows(
        collect_sorted(records_df, "array_join(header, '|')", "record"),
        [
            *(("a\n\nb|c", record) for record in expected_1),
            *(("a|b", record) for record in expected_2),
        ],
    )


@pytest.fixture(params=["made up", "sf0.01"])
def archived(request, tmp_path):
    """Return a source directory with a `csv_drops` table and the reference parser's output."""
    if request.param == "made up":
        rows = [
            {"file_path": p, "landed_at": day(0), "csv_text": t}
            for p, t in FILES.items()
        ]
        write_source(tmp_path, "csv_drops", rows)
    source_dir = (
        str(tmp_path) if request.param == "made up" else data_dir(request.param)
    )
    files = {
        row["file_path"]: row["csv_text"]
        for row in read_source(source_dir, "csv_drops")
    }
    return source_dir, parse_drops(files)


def narrowest_type(values):
    def try_parse_datetime(value):
        try:
            return datetime.fromisoformat(value)
        except ValueError:
            return None

    patterns = {
        "boolean": r"(?i)true|false",
        "bigint": r"[+-]?\d{1,18}",
        "decimal": r"[+-]?\d{1,18}(\.\d{1,18})?",
        "date": r"\d{4}-\d\d-\d\d",
        "timestamp": r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?",
    }
    for dtype, pattern in patterns.items():
        if values and all(re.fullmatch(pattern, value, re.ASCII) for value in values):
            if dtype not in ("date", "timestamp") or all(
                map(try_parse_datetime, values)
            ):
                return dtype
    return "string"


def test_inferred_types_fit_every_value(spark, archived):
    source_dir, drops = archived
    values_by_column = defaultdict(list)
    for drop in drops:
        for name in drop.header:
            values_by_column[drop.table, name] += [
                row[name] for row in drop.accepted if row[name]
            ]
    expected = [
        (*key, narrowest_type(values), len(values))
        for key, values in values_by_column.items()
    ]
    assert_same_rows(queries.csv_type_inference(spark, source_dir).collect(), expected)


def test_schema_drift_lists_missing_and_unexpected_columns(spark, archived):
    source_dir, drops = archived
    expected = [
        (
            drop.path,
            drop.table,
            name,
            "unexpected" if name in drop.header else "missing",
        )
        for drop in drops
        for name in set(drop.header) ^ set(SCHEMAS[f"raw_{drop.table}"])
    ]
    assert_same_rows(queries.csv_schema_drift(spark, source_dir).collect(), expected)


def test_seed_round_trips_special_characters_and_overwrites_table(
    spark, warehouse, tmp_path
):
    texts = ["", " ", " a ", 'say "hi", ok', "a\nb", "a\r\nb", "a\rb"]
    texts += ["\\", '\\"', '""', "#é", "null"]
    rows = [(text, text, n % 2 == 0, n) for n, text in enumerate([*texts, None])]
    export_seed(create_small_df(spark, rows, ddl(STATUS_CODES)), str(tmp_path / "seed"))
    for _ in range(2):
        loaded_df = load_seed(warehouse["codes"], str(tmp_path / "seed"), STATUS_CODES)
        assert_same_rows(loaded_df.collect(), rows)


def test_seed_with_mismatched_header_is_rejected(warehouse, tmp_path):
    seed_dir = write_files(tmp_path, {"seed.csv": "b,a\nx,y\n"})
    with pytest.raises(Exception, match="header does not conform"):
        load_seed(
            warehouse["codes"], f"{seed_dir}/seed.csv", {"a": "string", "b": "string"}
        )
    assert not warehouse["codes"].exists()

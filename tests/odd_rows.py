"""Generate synthetic source tables with edge cases and malformed data.

Values are sampled from short lists so that nulls, duplicates, ties and boundary values co-occur.
"""

import hashlib
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from martwright.sources import schemas
from tests.support import write_source

TICK = timedelta(microseconds=1)
RUN_TIMES = [datetime(2025, 1, 1), datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 15)]
RUN_TIMES += [datetime(2025, 6, 1), datetime(2025, 10, 1), datetime(2025, 11, 2, 1, 30)]
TIMES = [
    run + shift for run in RUN_TIMES for shift in (-timedelta(9), -TICK, timedelta(0))
]
TIMES += [
    datetime(1960, 1, 1),
    datetime(2025, 2, 1, 0, 0, 0, 120000),
    datetime(2025, 12, 25),
]
DATES = [date(2025, 1, 1) + timedelta(weeks=n) for n in range(12)] * 3
DATES += [date(2024, 12, 31), date(2025, 3, 31), date(2025, 7, 2), date(2025, 7, 3)]
DATES += [date(2025, 9, 30), date(2025, 10, 1), date(2026, 1, 1)]
AMOUNTS = [Decimal(text) for text in "0 -1 1 2 0.01 100 100.01 9999999999.99".split()]
LOAD_TIMES = [
    datetime(2025, 3, 8, 1, 30) + timedelta(hours=n)
    for n in (0, 25, 26, 75, 125, 150.5)
]
WORDS = ["", " ", "a", "A", "a ", "É", "it's", "a-b"]
MALFORMED = ["", "2025-02-30", "$1", "NaN", " 2025-01-01T00:00:00 ", " 1.005 ", "0.004"]

VALUES_BY_COLUMN = {
    "order_id": [f"o{n}" for n in range(120)] + WORDS,
    "customer_id": [f"c{n}" for n in range(40)] + ["c0"] * 25 + WORDS,
    "order_item_id": [f"i{n}" for n in range(150)] + WORDS,
    "product_id": [f"p{n}" for n in range(12)] + ["b-a", *WORDS],
    "order_status": [*schemas.ORDER_STATUSES, "Cancelled", ""],
    "channel": [*schemas.CHANNELS, "web", "web", "web ", ""],
    "segment": [*schemas.SEGMENTS, "b2b"],
    "tier": [*schemas.TIERS, ""],
    "email": [f"{name}{n}@example.com" for name in "xX" for n in range(40)] + WORDS,
    "phone": [f" {n}" for n in range(200)] + WORDS,
    "is_active": ["True", " false ", "Y", ""],
    "quantity": [-1, 0, 1, 2, 2**31 - 1],
}
VALUES_BY_TYPE = {
    schemas.TIME: TIMES,
    "date": DATES,
    schemas.AMOUNT: AMOUNTS,
    schemas.TEXT: WORDS,
}


def write_edge_case_sources(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)

    def generate_rows(schema: dict[str, str], count: int) -> list[dict]:
        choices = {
            name: VALUES_BY_COLUMN.get(name) or VALUES_BY_TYPE[dtype]
            for name, dtype in schema.items()
        }
        rows = [
            {
                c: None if rng.random() < 0.08 else rng.choice(v)
                for c, v in choices.items()
            }
            for _ in range(count)
        ]
        # Add duplicates that differ in at most one column to exercise tie-breaking on that column.
        for row in rows[: count // 2]:
            column = rng.choice(list(schema))
            rows.append(
                {**row, column: rng.choice([None, row[column], *choices[column]])}
            )
        return rows

    def generate_extracts(
        schema: dict[str, str], count: int, run_times: list[datetime]
    ) -> list[dict]:
        snapshot, extracts = [], []
        for run_time in run_times:
            cutoff = run_time + timedelta(days=7)
            new_rows = [
                row
                for row in generate_rows(schema, count)
                if (row["updated_at"] or run_time) < cutoff
            ]
            snapshot = rng.sample(snapshot, len(snapshot) // 2) + new_rows
            extracts += [{**row, "extracted_at": run_time} for row in snapshot]
        return extracts

    def generate_bronze_rows(schema: dict[str, str], count: int) -> list[dict]:
        bronze_rows = []
        for row in generate_rows(schema, count):
            raw_row = {
                name: None if value is None else str(value)
                for name, value in row.items()
            }
            raw_row[rng.choice(list(schema))] = rng.choice(MALFORMED)
            loaded_at = rng.choice(LOAD_TIMES)
            source_file = rng.choice("fg")
            batch_id = rng.choice(
                [hashlib.md5(source_file.encode()).hexdigest(), "other"]
            )
            audit = dict(
                zip(
                    schemas.AUDIT,
                    (loaded_at, source_file, batch_id, str(loaded_at.date())),
                )
            )
            bronze_rows += [raw_row | audit] * rng.choice([1, 1, 2])
        return bronze_rows

    codes = [
        ("pending", "", False, 2),
        ("cancelled", "x", True, 1),
        ("unused", "y", False, 2),
    ]
    sources = {
        "raw_orders": generate_rows(schemas.ORDERS, 160),
        "raw_customers": generate_rows(schemas.CUSTOMERS, 50),
        "raw_order_items": generate_rows(schemas.ORDER_ITEMS, 200),
        "raw_products": generate_rows(schemas.PRODUCTS, 20),
        "order_extracts": generate_extracts(
            schemas.ORDERS, 80, RUN_TIMES[:3] + RUN_TIMES[4:]
        ),
        "customer_extracts": generate_extracts(
            schemas.CUSTOMERS, 50, RUN_TIMES[:1] + RUN_TIMES[2:]
        ),
        "bronze_orders": generate_bronze_rows(schemas.ORDERS, 400),
        "bronze_customers": generate_bronze_rows(schemas.CUSTOMERS, 200),
        "order_status_codes": [dict(zip(schemas.STATUS_CODES, code)) for code in codes],
        "csv_drops": [],
    }
    for name, records in sources.items():
        write_source(output_dir, name, records)
    return str(output_dir)

"""Test each report and product mart against hand-calculated results for a small synthetic shop."""

import hashlib
from datetime import date, timedelta
from decimal import Decimal
from itertools import count

import pytest

from martwright.cli import discover_queries
from martwright.sources.schemas import ORDER_ITEMS, STATUS_CODES
from tests.support import (
    assert_same_rows,
    customer,
    day,
    order,
    collect_sorted,
    write_source,
)

JAN, FEB = date(2025, 1, 1), date(2025, 2, 1)
JAN_30 = date(2025, 1, 30)
JAN_31 = date(2025, 1, 31)


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


# A customer ID included in the hash-based sample, which excludes "c2" and "idle".
SAMPLED_CUSTOMER_ID = next(f"c{n}" for n in count() if md5(f"c{n}").startswith("0"))

EXPECTED = {
    "rpt_daily_revenue": [
        (JAN_30, 2, 1, 1, 10, 10, 10),
        (JAN_31, 0, 0, 0, 0, 10, 10),
        (FEB, 2, 0, 2, 40, 50, 40),
    ],
    "rpt_channel_performance": [
        (JAN, "web", 2, 0.5, 10, 1.0, None),
        (FEB, "web", 1, 0.0, 30, 0.75, 2.0),
        (FEB, "api", 1, 0.0, 10, 0.25, None),
    ],
    "rpt_cohort_retention": [
        (JAN, 0, 1, 1, 1, 10),
        (JAN, 1, 1, 1, 1, 30),
        (FEB, 0, 1, 1, 1, 10),
    ],
    "rpt_executive_summary": [
        (0, None, None, None, 3, 2, 50),
        (1, JAN, None, None, 3, 2, 50),
        (2, JAN, "US", None, 3, 2, 50),
        (3, JAN, "US", "B2C", 3, 2, 50),
    ],
    "rpt_order_status_backlog": [
        ("pending", None, None, None, 3, 50, 3, day(0)),
        ("cancelled", "Called off", True, 5, 1, 99, 0, day(0)),
    ],
    "rpt_product_margin": [
        (JAN, "Tools", None, 1, 2, 10, 4, 0),
        (FEB, None, None, 1, 1, 30, 0, 1),
    ],
    "rpt_tier_lifetime_spend": [("B2C", "Bronze", 3, 2, 50, 40, 10)],
    "rpt_top_customers": [
        (None, None, 1, SAMPLED_CUSTOMER_ID, "Bronze", 2, 40),
        (None, None, 2, "c2", "Bronze", 1, 10),
    ],
    "rpt_tier_migration": [(JAN, "Bronze", "Gold", "up", 1, 1)],
    "rpt_customer_base_by_month": [(JAN, "B2C", "Bronze", 1), (FEB, "B2C", "Gold", 1)],
    "dim_products": [
        (md5("p1"), "p1", None, "Tools", None, None, None, 3, None, True, None)
    ],
    "fact_order_items": [
        (
            md5("i1"),
            "i1",
            md5("o1"),
            "o1",
            md5("p1"),
            "p1",
            SAMPLED_CUSTOMER_ID,
            JAN_30,
            "pending",
            2,
            5,
            0,
            10,
            3,
        ),
        (
            md5("i2"),
            "i2",
            md5("o3"),
            "o3",
            None,
            "gone",
            SAMPLED_CUSTOMER_ID,
            FEB,
            "pending",
            1,
            30,
            0,
            30,
            None,
        ),
    ],
    "consistent_test_subset": [
        ("raw_customers", SAMPLED_CUSTOMER_ID, 1),
        ("raw_orders", "o1", 2),
        ("raw_orders", "o3", 1),
        ("raw_order_items", "i1", 1),
        ("raw_order_items", "i2", 1),
        ("raw_products", "p1", 1),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    def make_order(order_id, customer_id, order_date, amount, **overrides):
        values = {
            "order_date": order_date,
            "total_amount": Decimal(amount),
            "shipping_country": "US",
        }
        return order(order_id, customer_id, **values, **overrides)

    order_items = [("i1", "o1", "p1", 2, 5, 0, 10), ("i2", "o3", "gone", 1, 30, 0, 30)]
    product = {
        "product_id": "p1",
        "category": "Tools",
        "cost_price": 3,
        "is_active": " true",
    }
    tables = {
        "raw_orders": [
            make_order("o1", SAMPLED_CUSTOMER_ID, JAN_30, 777),
            make_order("o1", SAMPLED_CUSTOMER_ID, JAN_30, 10, updated_at=day(1)),
            make_order("o2", "c2", JAN_30, 99, order_status="cancelled"),
            make_order("o3", SAMPLED_CUSTOMER_ID, FEB, 30),
            make_order("o4", "c2", FEB, 10, channel="api"),
        ],
        "raw_customers": [
            customer(SAMPLED_CUSTOMER_ID),
            customer("c2"),
            customer("idle"),
        ],
        "raw_order_items": [dict(zip(ORDER_ITEMS, item)) for item in order_items],
        "raw_products": [product],
        "order_status_codes": [
            dict(zip(STATUS_CODES, ("cancelled", "Called off", True, 5)))
        ],
        "customer_extracts": [
            customer(SAMPLED_CUSTOMER_ID, extracted_at=day(5)),
            customer(
                SAMPLED_CUSTOMER_ID,
                tier="Gold",
                updated_at=day(20),
                extracted_at=day(40),
            ),
        ],
    }
    source_dir = tmp_path_factory.mktemp("shop")
    for name, rows in tables.items():
        write_source(source_dir, name, rows)
    return str(source_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop, name):
    assert_same_rows(discover_queries()[name](spark, shop).collect(), EXPECTED[name])


def test_detects_volume_spike_and_drop_against_eight_week_baseline(spark, tmp_path):
    weeks = [*range(8), 8, 8, 8, 10, 10]
    orders = [
        order(f"o{n}", order_date=JAN + timedelta(weeks=w)) for n, w in enumerate(weeks)
    ]
    write_source(tmp_path, "raw_orders", orders)
    assert collect_sorted(
        discover_queries()["daily_volume_anomalies"](spark, str(tmp_path))
    ) == [
        (JAN + timedelta(weeks=8), "web", 3, 1, "spike"),
        (JAN + timedelta(weeks=9), "web", 0, 1, "drop"),
    ]

"""Check that sketch-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from martwright.contracts import profile, queries
from martwright.reports.queries import approx_active_customers
from martwright.session import create_small_df
from martwright.sources.schemas import RAW_TABLES
from tests.support import data_dir, read_source, collect_sorted


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.1")


@pytest.fixture(scope="module")
def raw(folder):
    return {name: read_source(folder, name) for name in RAW_TABLES}


def test_column_profile(spark, folder, raw):
    profiles = queries.approx_column_profile(spark, folder).collect()
    assert len(profiles) == 40
    for table, column, row_count, null_count, estimate in profiles:
        values = [row[column] for row in raw[table]]
        assert (row_count, null_count) == (len(values), values.count(None))
        assert estimate == pytest.approx(len(set(values) - {None}), rel=0.03)


def test_profile_counts_empty_strings_as_values_but_not_nulls(spark):
    df = create_small_df(
        spark, [("", None), ("", None), (None, None)], "blank string, unset string"
    )
    assert collect_sorted(profile.profile_columns(df)) == [
        ("blank", 3, 1, 1),
        ("unset", 3, 3, 0),
    ]
    assert collect_sorted(
        profile.profile_columns(df.limit(0)), "distinct_estimate"
    ) == [(0,), (0,)]
    assert collect_sorted(profile.find_frequent_values(df, df.columns)) == [
        ("blank", "", 2, 2)
    ]


def test_active_customers(spark, folder, raw):
    customers_by_date = defaultdict(set)
    for row in raw["raw_orders"]:
        if row["order_date"] and row["customer_id"] is not None:
            customers_by_date[row["order_date"]].add(row["customer_id"])
    exact = {
        day: len(
            set().union(
                *[customers_by_date.get(day - timedelta(lag), ()) for lag in range(30)]
            )
        )
        for day in customers_by_date
    }
    assert dict(approx_active_customers(spark, folder).collect()) == pytest.approx(
        exact, rel=0.03
    )


def test_amount_quantiles(spark, folder):
    groups = defaultdict(list)
    for row in read_source(folder, "order_extracts"):
        if row["total_amount"] is not None:
            groups[row["extracted_at"], row["channel"]].append(row["total_amount"])
    estimates = queries.approx_amount_quantiles(spark, folder).collect()
    assert len(estimates) == 6 * len(groups)
    for extracted_at, channel, percentile, count, estimate in estimates:
        values = sorted(groups[extracted_at, channel])
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.001 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_dominant_values(spark, folder, raw):
    reported = defaultdict(dict)
    for table, column, value, *counts in queries.approx_dominant_values(
        spark, folder
    ).collect():
        reported[table, column][value] = counts
    assert len(reported) >= 4
    for (table, column), actual in reported.items():
        exact = Counter(row[column] for row in raw[table] if row[column] is not None)
        total = exact.total()
        assert {
            value for value, count in exact.items() if count >= 0.008 * total
        } <= actual.keys()
        for value, (value_count, estimate) in actual.items():
            assert value_count == total and exact[value] >= 0.004 * total
            assert estimate == pytest.approx(exact[value], abs=0.002 * total)

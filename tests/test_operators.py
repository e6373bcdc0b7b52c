import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, spark_partition_id, struct

from martwright.operators.components import connected_components
from martwright.operators.dedup import key_collisions, key_issues, latest_per_key
from martwright.operators.median import exact_median
from martwright.operators.skew import find_hot_keys, lookup_join, with_next_row
from martwright.session import create_small_df
from tests.support import assert_same_rows, day, collect_sorted


@pytest.fixture
def versions(spark):
    rows = [
        ("a", "x", day(1)),
        ("a", "z", day(0)),
        ("a", "zz", None),
        (None, "x", day(5)),
    ]
    rows += [
        ("b", None, day(1)),
        ("b", "Z", day(1)),
        ("b", "a", day(1)),
        ("c", None, None),
    ]
    rows += [("d", "\N{FULLWIDTH TILDE}", None), ("d", "\N{GRINNING FACE}", None)]
    return create_small_df(
        spark, rows, "id string, `the.text` string, updated_at timestamp_ntz"
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_latest_per_key_breaks_ties_by_code_point_with_nulls_lowest(
    versions, partitions
):
    assert collect_sorted(latest_per_key(versions.repartition(partitions), "id")) == [
        ("a", "x", day(1)),
        ("b", "a", day(1)),
        ("c", None, None),
        ("d", "\N{GRINNING FACE}", None),
    ]


def test_key_issues_reports_null_and_duplicate_keys(versions):
    duplicates = [
        (key, "repeated_key", count) for key, count in (("a", 3), ("b", 3), ("d", 2))
    ]
    assert collect_sorted(key_issues(versions, "id")) == [
        (None, "null_key", 1),
        *duplicates,
    ]


def test_key_collisions_detects_ambiguous_separator(spark):
    pairs = [("a-b", "c"), ("a", "b-c"), ("a", None), ("a", None), ("a", "")]
    keys = key_collisions(
        create_small_df(spark, pairs, "x string, y string"), ["x", "y"]
    )
    assert collect_sorted(keys, "y", "row_count", "is_collision") == [
        (None, 2, False),
        ("", 1, False),
        ("b-c", 1, True),
        ("c", 1, True),
    ]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key"
    return spark.range(6000, numPartitions=40).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    rows = [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("unused", 5)]
    return create_small_df(spark, rows, "key string, found int")


def test_find_hot_keys_returns_only_skewed_keys(spark, skewed):
    assert len(find_hot_keys(skewed, "key")) == 2
    assert find_hot_keys(skewed, "id") == {}
    assert find_hot_keys(skewed.filter("id < 0"), "key") == {}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(skewed, lookup, without_broadcasts, how):
    joined_df = lookup_join(skewed, "key", lookup, how=how)
    expected_df = skewed.join(lookup, "key", how).select(*joined_df.columns)
    assert_same_rows(joined_df.collect(), expected_df.collect())


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["distinct rows", "exact copies"]
)
def test_lookup_join_distributes_hot_keys(
    spark, skewed, lookup, without_broadcasts, columns
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = lookup_join(
            skewed.select(columns), "key", lookup.filter("found != 2")
        )
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(F.count("*"), F.max("found"))
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(row_count for _, row_count, _ in partition_stats) < 6000 / 4


def test_with_next_row_matches_lead_across_hot_key_partitions(spark):
    rng = random.Random(1)
    rows = {
        (rng.choice(["hot", f"k{n % 90}"]), day(rng.randrange(-999, 999) / 1440), n % 2)
        for n in range(600)
    }
    events = create_small_df(spark, rows, "key string, at timestamp_ntz, tie int")
    assert len(find_hot_keys(events, "key")) == 1
    lead_col = lead(struct("at", "tie")).over(
        Window.partitionBy("key").orderBy("at", "tie")
    )
    assert_same_rows(
        with_next_row(events, "key", ["at", "tie"]).collect(),
        events.select("*", lead_col).collect(),
    )


def test_exact_median_matches_python_median_per_group(spark):
    rng = random.Random(2)
    groups = {
        None if size == 4 else f"g{size}": [
            Decimal(rng.choice([0, rng.randrange(-50, 50), rng.randrange(10**12)]))
            / 100
            for _ in range(size)
        ]
        for size in [*range(1, 12), 200, 201]
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    amounts = create_small_df(spark, rows, "g string, amount decimal(22,2)")
    expected = {
        group: float(statistics.median(values)) for group, values in groups.items()
    }
    assert dict(exact_median(amounts, "g", "amount").collect()) == expected


def reference_components(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_by_node = {}
    for start in sorted(neighbours):
        if start not in component_by_node:
            members = [start]
            for node in members:
                members += neighbours[node] - set(members)
            component_by_node |= dict.fromkeys(members, (start, len(members)))
    return [(node, *component) for node, component in component_by_node.items()]


def test_connected_components_handles_chain_star_and_random_edges(
    spark, without_broadcasts
):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1300)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges += [(5000, 5000), (1, 0)]
    components_df = connected_components(create_small_df(spark, edges, "a int, b int"))
    assert_same_rows(components_df.collect(), reference_components(edges))


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(
        create_small_df(spark, [], "a string, b string")
    ).isEmpty()

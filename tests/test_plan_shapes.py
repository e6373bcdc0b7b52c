"""Check physical plans for performance regressions that would only be noticeable at scale."""

import re

import pytest

from martwright.cli import discover_queries
from martwright.contracts import evaluate
from martwright.contracts.sales import SOURCE_CONTRACT
from martwright.contracts.violations import find_duplicate_values
from martwright.models.marts import build_fact_orders, enrich_orders
from martwright.models.queries import orders_with_customers, stg_customers, stg_orders
from martwright.operators.dedup import current_records
from martwright.operators.history import current_rows, record_snapshot
from martwright.operators.incremental import filter_after_watermark, upsert
from martwright.operators.skew import find_hot_keys
from martwright.session import new_session
from martwright.sources.declared import Sources
from martwright.sources.scratch import staged
from tests.support import data_dir, day


@pytest.fixture(scope="module")
def sources(spark):
    return Sources(spark, data_dir("sf0.01"))


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def get_shuffle_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle in the plan."""
    return re.findall(r"^\(\d+\) Exchange\nInput.*: \[(.*)\]", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "check_relationships",
        "csv_type_inference",
        "extract_change_feed",
        "fact_orders_point_in_time",
        "incremental_run_audit",
        "order_status_transitions",
        "rpt_customer_base_by_month",
        "rpt_executive_summary",
        "scd2_run_summary",
    ],
)
def test_plan_avoids_unscalable_operators(
    spark, sources, plan_of, without_broadcasts, name
):
    plan = plan_of(discover_queries()[name](spark, sources.root))
    assert not re.findall("Cartesian|NestedLoop|Broadcast|SinglePartition|Python", plan)


def test_watermark_filter_is_applied_before_shuffle(sources, plan_of):
    orders = sources.read("raw_orders")
    plan = plan_of(
        current_records(filter_after_watermark(orders, sources.read("order_extracts")))
    )
    assert plan.index("updated_at > Subquery") < plan.index("partial_max(struct")


def test_salted_join_allows_filter_pushdown_and_column_pruning(
    spark, sources, plan_of, without_broadcasts
):
    enriched = orders_with_customers(spark, sources.root)
    plan = plan_of(enriched.filter("order_channel = 'web'").select("customer_tier"))
    assert "_salt" in plan and "EqualTo(channel,web)" in plan
    assert not re.findall("ReadSchema:.*(shipping_city|email)", plan)


def test_heavily_duplicated_order_is_distributed_across_partitions(spark, sources):
    session = new_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    orders = session.range(0, 6400, numPartitions=16).selectExpr(
        "'ORD-1' AS order_id",
        "concat('CUST-', id DIV 6400) AS customer_id",
        "0 AS updated_at",
    )
    enriched = enrich_orders(orders, stg_customers(session, sources.root))
    partition_sizes = (
        enriched.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(count for _, count in partition_sizes) == 6400
    assert max(count for _, count in partition_sizes) <= 3200


def test_orders_are_shuffled_once_for_both_lookups(
    spark, sources, plan_of, without_broadcasts
):
    customers = stg_customers(spark, sources.root)
    dimension = customers.selectExpr("customer_id", "email AS customer_key")
    plan = plan_of(
        build_fact_orders(stg_orders(spark, sources.root), customers, dimension)
    )
    assert sum("order_id" in columns for columns in get_shuffle_columns(plan)) == 1


def test_small_upsert_avoids_shuffle(sources, plan_of):
    target = sources.read("raw_orders")
    with staged(current_records(target.filter("order_status = 'pending'"))) as changes:
        assert get_shuffle_columns(plan_of(upsert(target, changes, "order_id"))) == []


def test_contract_evaluation_uses_two_shuffles_and_filter_pushdown(sources, plan_of):
    plan = plan_of(evaluate(sources.read_all(*SOURCE_CONTRACT), SOURCE_CONTRACT))
    assert len(get_shuffle_columns(plan)) == 2
    assert re.search(r"PushedFilters:.*IsNull\(order_id\)", plan)
    assert "shipping_city" not in plan


def test_current_rows_uses_partition_pruning(sources, warehouse, plan_of):
    record_snapshot(
        warehouse["history"], sources.read("raw_customers"), "customer_id", day(400)
    )
    plan = plan_of(current_rows(warehouse["history"].read()))
    assert re.search("PartitionFilters:.*is_newest", plan)


def test_find_duplicate_values_shuffles_only_duplicate_rows(sources, plan_of):
    plan = plan_of(find_duplicate_values(sources.read("raw_orders"), ["order_id"]))
    assert plan.index(") BroadcastHashJoin") < plan.index(") Exchange")


def test_hot_key_threshold_scales_with_shuffle_partitions(spark):
    session = new_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", 4000)
    df = session.range(1_000_000).selectExpr("IF(id % 250 = 0, -1, id) AS key")
    assert len(find_hot_keys(df, "key")) == 1

"""End-to-end tests of warehouse jobs across multiple runs, using files on disk."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from martwright.contracts import ContractViolation
from martwright.contracts.freshness import Limits
from martwright.contracts.queries import ORDER_CONTRACT_WITHOUT_API
from martwright.models.queries import stage_bronze_customers, stage_bronze_orders
from martwright.plans import build, maintenance, steps
from martwright.plans.deliveries import (
    Archive,
    Delivery,
    load_delivery,
    restore_warehouse,
)
from martwright.plans.gate import Gate, read_run_log, run_warehouse
from martwright.sources import generators
from martwright.sources.declared import Sources
from martwright.sources.environments import generate_environment
from martwright.sources.tables import MissingTableError, Namespace
from tests.support import (
    assert_same_rows,
    customer,
    day,
    to_landing_row,
    order,
    collect_sorted,
    make_source_df,
    write_source,
)


@pytest.fixture(scope="module")
def generated(spark, tmp_path_factory):
    """The default generated environment: 20 customers, 50 orders, 50 order items, 10 products."""
    raw = Namespace(spark, str(tmp_path_factory.mktemp("raw")))
    assert sorted(generate_environment(raw).values()) == [5, 10, 20, 50, 50]
    return Sources(spark, raw.root)


def test_generated_sources_pass_all_checks_and_match_expected_totals(
    spark, generated, warehouse
):
    (outcome,) = run_warehouse(
        spark, generated.root, warehouse.root, day(0), schema="first_run"
    )
    outcome.enforce()
    assert (
        len(outcome.report.results) == warehouse["check_reports"].read().count() == 80
    )
    assert collect_sorted(read_run_log(warehouse)) == [
        (day(0), "passed", 0, 0, 20, 20, 50, 18387.5)
    ]
    totals_sql = "order_channel, count(*), sum(order_amount)"
    assert collect_sorted(
        spark.sql(f"SELECT {totals_sql} FROM first_run.fact_orders GROUP BY 1")
    ) == [
        ("api", 12, 4350),
        ("mobile", 13, 4712.5),
        ("store", 13, 4849),
        ("web", 12, 4476),
    ]
    assert collect_sorted(generated.read("raw_order_items"), "sum(line_total)") == [
        (26625,)
    ]
    assert run_warehouse(spark, generated.root, warehouse.root, day(0)) == [outcome]


@pytest.mark.parametrize(
    ("gate", "failures"),
    [
        (
            Gate({"raw_orders": ORDER_CONTRACT_WITHOUT_API}),
            [("accepted_values", 1, 12)],
        ),
        (Gate(freshness=Limits()), [("freshness", 1, 1)] * 2),
    ],
)
def test_blocked_run_writes_only_check_report_and_run_log(
    spark, generated, warehouse, gate, failures
):
    (outcome,) = run_warehouse(spark, generated.root, warehouse.root, day(0), gate=gate)
    assert [result[2:5] for result in outcome.report.failed] == failures
    assert warehouse.table_names() == ["check_reports", "run_log"]
    with pytest.raises(ContractViolation, match="blocked"):
        outcome.enforce()


def test_rebuild_updates_only_changed_and_downstream_models(generated, warehouse):
    first_build = build.rebuild_changed(generated, warehouse, ["stg_orders"], day(0))
    assert (first_build.models, len(first_build.report.results)) == (build.MODELS, 80)

    second_build = build.rebuild_changed(generated, warehouse, ["stg_orders"], day(1))
    assert second_build.models == ("stg_orders", "fact_orders")
    assert {result.table_name for result in second_build.report.results} == set(
        second_build.models
    )
    assert [warehouse[name].version for name in build.STORED_MODELS] == [1, 1, 1, 2]


def test_rejects_unknown_models():
    with pytest.raises(ValueError, match="dim_costumers"):
        build.get_affected_models(["dim_costumers"])


def test_dimension_requires_customer_snapshot(warehouse):
    with pytest.raises(MissingTableError, match="Build snap_customers first"):
        steps.replace_dimension(warehouse)


@pytest.fixture(scope="module")
def archive(spark):
    """Two runs with late, deleted and month-changing orders, and added and deleted customers."""
    early_arriving_order = order("early", "late", updated_at=day(5))
    first_orders = [order("moved"), order("purged", "leaves"), early_arriving_order]
    second_orders = [
        order("moved", order_date=date(2025, 2, 1), updated_at=day(15)),
        early_arriving_order,
        order("straggler", updated_at=day(2), total_amount=Decimal(3)),
        order(None),
    ]
    first_customers = [customer("c1"), customer("leaves")]
    second_customers = [
        customer("c1", tier="Gold", updated_at=day(12)),
        *[customer("late")] * 2,
    ]

    def make_extracts_df(name, *runs):
        rows = [
            {**r, "extracted_at": day(10 * n)}
            for n, run in enumerate(runs, 1)
            for r in run
        ]
        return make_source_df(spark, name, rows)

    return Archive(
        make_extracts_df("order_extracts", first_orders, second_orders),
        make_extracts_df("customer_extracts", first_customers, second_customers),
    )


@pytest.fixture
def restored(spark, archive, tmp_path):
    warehouse = Namespace(spark, str(tmp_path / "restored"))
    restore_warehouse(warehouse, archive)
    return warehouse


def test_run_resumes_after_fact_merge_failure(spark, archive, restored, warehouse):
    first, second = archive.deliveries()
    load_delivery(warehouse, first)
    rows_before = collect_sorted(steps.read_fact(warehouse))

    failing_expr = expr("IF(order_id = 'moved', raise_error('disk full'), channel)")
    failing_df = second.orders.repartition(2).withColumn("channel", failing_expr)
    with pytest.raises(Exception, match="disk full"):
        load_delivery(warehouse, replace(second, orders=failing_df))
    assert warehouse["snap_customers"].has(second.mark)
    assert collect_sorted(steps.read_fact(warehouse)) == rows_before

    restarted = Namespace(spark, warehouse.root)
    for delivery in (first, second, second):
        load_delivery(restarted, delivery)
    for name in build.MARTS:
        assert restarted[name].version == 2
        assert_same_rows(
            restarted[name].read().collect(), restored[name].read().collect()
        )
    assert collect_sorted(restarted["key_issues"].read()) == [
        ("raw_customers", "late", "repeated_key", 2, day(20)),
        ("raw_orders", None, "null_key", 1, day(20)),
    ]


def test_incremental_load_continues_from_restored_warehouse(spark, archive, restored):
    orders_df = make_source_df(
        spark, "raw_orders", [order("next", updated_at=day(25)), order("old")]
    )
    load_delivery(restored, Delivery(day(30), orders_df, archive.last().customers))
    assert collect_sorted(restored["fact_orders"].read(), "order_id", "written_at") == [
        ("early", day(10)),
        ("moved", day(20)),
        ("next", day(30)),
        ("purged", day(10)),
    ]


def test_key_repair_updates_only_missing_keys(restored):
    before_df = restored["fact_orders"].read()
    outcomes = collect_sorted(
        maintenance.repair_customer_keys(restored), "order_id", "outcome"
    )
    assert outcomes == [("early", "repaired"), ("purged", "deleted")]
    after_df = restored["fact_orders"].read()
    assert after_df.filter("customer_key IS DISTINCT FROM md5(customer_id)").isEmpty()
    assert collect_sorted(after_df.drop("customer_key")) == collect_sorted(
        before_df.drop("customer_key")
    )


def test_backfill_and_full_refresh_remove_drift(archive, restored):
    def get_drift():
        drift_df = maintenance.find_fact_drift(restored, archive.last())
        return dict(collect_sorted(drift_df, "order_id", "difference"))

    assert get_drift() == {
        "early": "changed",
        "purged": "extra",
        "straggler": "missing",
    }
    backfill_results = []
    for _ in range(2):
        january_range = date(2025, 1, 1), date(2025, 1, 31)
        maintenance.backfill_orders(restored, archive.last(), *january_range, day(21))
        backfill_results.append(collect_sorted(restored["fact_orders"].read()))
    assert backfill_results[0] == backfill_results[1]
    assert get_drift() == {"purged": "extra"}

    load_delivery(restored, archive.last(), full_refresh=True)
    assert get_drift() == {}
    assert restored["snap_customers"].version == 1


def test_order_mirror_loads_late_arriving_rows_and_applies_soft_deletes(
    archive, warehouse
):
    for delivery in [*archive.deliveries(), *archive.deliveries()]:
        maintenance.mirror_orders(warehouse["orders"], delivery.orders, delivery.run_at)
    assert collect_sorted(
        warehouse["orders"].read(), "order_id", "loaded_at", "is_deleted"
    ) == [
        ("early", day(10), False),
        ("moved", day(20), False),
        ("purged", day(10), True),
        ("straggler", day(20), False),
    ]


@pytest.mark.parametrize("i", [399_999_990, 952_380_943, 999_999_995, 2**63 - 2])
def test_generated_amounts_are_exact_for_large_row_indexes(spark, i):
    generator_fns = generators.orders, generators.order_items, generators.products
    order_row, item_row, product_row = (
        generate(spark, i, first=i).first() for generate in generator_fns
    )
    assert order_row.total_amount == 100 + Decimal("10.5") * i
    assert (item_row.unit_price, item_row.line_total) == (
        50 + 5 * i,
        (i % 5 + 1) * (50 + 5 * i),
    )
    assert product_row[5:8] == (50 + 10 * i, 20 + 4 * i, 1 + Decimal(i) / 2)


def test_landing_rows_are_loaded_or_quarantined_and_reported(
    spark, warehouse, tmp_path, monkeypatch
):
    # Synthetic data; the second row of each feed is deliberately malformed.
    feeds = {
        "bronze_orders": [order("good"), order("bad", total_amount="12,50")],
        "bronze_customers": [customer("good"), customer("bad", created_at="soon")],
    }
    for feed, rows in feeds.items():
        write_source(tmp_path, feed, [to_landing_row(row, day(1)) for row in rows])
    build_result = build.build_from_landing(
        Sources(spark, str(tmp_path)), warehouse, day(2.5)
    )
    assert collect_sorted(steps.read_fact(warehouse), "order_id") == [("good",)]
    assert (
        warehouse["check_reports"].read().count()
        == len(build_result.report.results)
        == 80
    )
    assert (
        collect_sorted(warehouse["freshness_reports"].read(), "status")
        == [("warn",)] * 2
    )

    staging = Namespace(spark, str(tmp_path / "staging"))
    monkeypatch.setattr(Namespace, "scratch", lambda *_: staging)
    for feed, stage in zip(feeds, (stage_bronze_orders, stage_bronze_customers)):
        assert [row[0] for row in stage(spark, str(tmp_path)).collect()] == ["good"]
        for namespace in (warehouse, staging):
            [row] = namespace[f"{feed}_quarantine"].read().collect()
            assert (row[0], row.reason) == ("bad", "malformed_value")

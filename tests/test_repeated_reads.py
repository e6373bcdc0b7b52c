"""Test table scan counts in warehouse runs, and that avoiding rescans does not change results."""

import pytest
from pyspark import StorageLevel
from pyspark.sql.functions import udf

from martwright.contracts import NotNull, Relationship, Rule, Unique, run_checks
from martwright.contracts.sales import SOURCE_CONTRACT
from martwright.plans.deliveries import Delivery, load_delivery, read_once
from martwright.plans.gate import Gate, run_warehouse
from martwright.sources.declared import Sources
from martwright.sources.scratch import CACHE_COMPRESSION_SETTING
from tests.support import (
    customer,
    day,
    order,
    collect_sorted,
    make_source_df,
    write_source,
)
from tests.task_log import input_rows, logged_tasks

# Synthetic data: null and duplicate keys, and rows that fail multiple checks.
EDGE_CASE_SOURCES = {
    "raw_orders": [
        order("clean"),
        *[order("twice", "stranger", channel="fax")] * 2,
        *[order(None, None, channel="", order_status=None)] * 2,
        {},
    ],
    "raw_customers": [
        customer("c1"),
        customer("c1", tier="Tin"),
        customer("", email=None),
        customer(None, email=None),
    ],
}


def test_quality_gate_scans_each_source_once(spark, tmp_path):
    for name, rows in EDGE_CASE_SOURCES.items():
        write_source(tmp_path, name, rows)
    delivery = Delivery.of_sources(Sources(spark, str(tmp_path)), day(1))
    with logged_tasks(spark, tmp_path / "log", input_rows) as rows_read:
        assert len(Gate().check(delivery).results) == 23
    # The check runner reads one extra row, which it uses to generate the list of checks.
    assert sum(rows_read) == sum(map(len, EDGE_CASE_SOURCES.values())) + 1


@pytest.mark.parametrize("kept", [0, None], ids=["empty", "odd"])
def test_scan_once_does_not_change_check_results(spark, kept):
    tables = {
        name: make_source_df(spark, name, rows[:kept])
        for name, rows in EDGE_CASE_SOURCES.items()
    }
    extra_checks = [
        Relationship("customer_id", "raw_customers"),
        Rule("total_amount", "too_small", "total_amount < 20 AND channel != 'web'"),
        NotNull("missing"),
        Unique("missing"),
    ]
    contract = {
        **SOURCE_CONTRACT,
        "raw_orders": [*SOURCE_CONTRACT["raw_orders"], *extra_checks],
    }
    assert run_checks(tables, contract, scan_once=list(tables)) == run_checks(
        tables, contract
    )


def test_replay_reads_archive_once_per_pending_run(
    spark, warehouse, tmp_path, monkeypatch
):
    # Synthetic runs: one valid, one with null and duplicate keys, and one without orders.
    first_run, second_run, third_run = ({"extracted_at": day(n)} for n in (1, 2, 3))
    edge_case_orders = [
        {**row, **second_run} for row in EDGE_CASE_SOURCES["raw_orders"]
    ]
    write_source(
        tmp_path, "order_extracts", [order("o1", **first_run), *edge_case_orders]
    )
    write_source(
        tmp_path,
        "customer_extracts",
        [customer("c1", **run) for run in (first_run, third_run)],
    )
    read_counter = spark.sparkContext.accumulator(0)
    original_as_delivered = Sources.as_delivered

    @udf
    def count_read(value):
        read_counter.add(1)
        return value

    def read_with_counter(sources, name):
        return original_as_delivered(sources, name).withColumn(
            "customer_id", count_read("customer_id")
        )

    monkeypatch.setattr(Sources, "as_delivered", read_with_counter)
    for _ in range(2):
        assert [
            run.log_entry for run in run_warehouse(spark, str(tmp_path), warehouse.root)
        ] == [
            (day(1), "passed", 0, 0, 1, 1, 1, 10),
            (day(2), "blocked", 10, None, 1, 1, 1, 10),
            (day(3), "passed", 0, 0, 1, 1, 1, 10),
        ]
        assert read_counter.value == len(edge_case_orders) + 3


def test_read_once_unpersists_on_failure_but_preserves_caller_cache(spark):
    orders, customers = (
        make_source_df(spark, *source) for source in EDGE_CASE_SOURCES.items()
    )
    customers.cache()
    with pytest.raises(OSError), read_once(Delivery(day(1), orders, customers)):
        assert orders.storageLevel == StorageLevel.DISK_ONLY
        raise OSError
    assert orders.storageLevel == StorageLevel.NONE
    assert (
        customers.storageLevel.useMemory
        and spark.conf.get(CACHE_COMPRESSION_SETTING) == "true"
    )
    customers.unpersist()


def test_incremental_load_scans_for_new_orders_once(spark, warehouse, tmp_path):
    # Synthetic data: many old orders, plus new ones with duplicate and null keys.
    old_orders = [order(f"o{n}") for n in range(1_000)]
    new_orders = [
        order(key, customer_id, updated_at=day(2))
        for key in ("new", None)
        for customer_id in ("c1", None)
    ]
    write_source(
        tmp_path,
        "raw_orders",
        [*old_orders, *new_orders, order("undated", updated_at=None)],
    )
    orders = Sources(spark, str(tmp_path)).read("raw_orders")
    customers = make_source_df(
        spark, "raw_customers", EDGE_CASE_SOURCES["raw_customers"]
    )
    load_delivery(
        warehouse, Delivery(day(1), orders.filter("order_id = 'o1'"), customers)
    )
    with logged_tasks(spark, tmp_path / "log", input_rows) as rows_read:
        load_delivery(warehouse, Delivery(day(3), orders, customers))
    # One scan finds the new orders and another finds the key issues.
    assert sum(row_count > len(old_orders) for row_count in rows_read) == 2
    fact_df = warehouse["fact_orders"].read()
    assert collect_sorted(fact_df, "order_id", "customer_tier") == [
        ("new", "Tin"),
        ("o1", "Tin"),
    ]

"""Test that partitioning an archive by run preserves its rows and each run reads only its own."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from martwright.plans.deliveries import Archive, split_by_run
from martwright.plans.gate import run_warehouse
from martwright.plans.queries import warehouse_restart
from martwright.sources.declared import Sources
from martwright.sources.scratch import MAX_FILE_WRITERS_SETTING, PARTITIONS_PER_PASS
from tests.support import assert_same_rows, customer, day, order, write_source
from tests.task_log import input_rows, logged_tasks

# Synthetic data: duplicate, empty and null keys, plus an all-null row.
EDGE_CASE_ORDERS = [
    order("twice"),
    order("twice"),
    order("", ""),
    order(None, None),
    {},
]


def write_archive(source_dir: Path, orders_by_run: dict, customers_by_run: dict) -> str:
    """Write the order and customer archives from rows keyed by run timestamp."""
    for name, runs in (
        ("order_extracts", orders_by_run),
        ("customer_extracts", customers_by_run),
    ):
        write_source(
            source_dir,
            name,
            [
                {**row, "extracted_at": run_at}
                for run_at in runs
                for row in runs[run_at]
            ],
        )
    return str(source_dir)


@pytest.mark.parametrize(
    "customers", [{}, {day(1): [customer(None)] * 2}], ids=["empty", "odd"]
)
def test_split_by_run_preserves_rows_and_schema(spark, tmp_path, customers):
    # The runs are one microsecond apart, within a DST gap in the session time zone.
    orders = {datetime(2025, 3, 9, 2, 30, 0, n): EDGE_CASE_ORDERS[n:] for n in (0, 1)}
    archive = Archive.of_sources(
        Sources(spark, write_archive(tmp_path, orders, customers))
    )
    with split_by_run(archive) as partitioned:
        for actual, expected in zip(
            partitioned.deliveries(), archive.deliveries(), strict=True
        ):
            assert actual.run_at == expected.run_at
            for name, df in actual.tables.items():
                assert df.dtypes == expected.tables[name].dtypes
                assert_same_rows(df.collect(), expected.tables[name].collect())


def test_split_by_run_handles_many_runs_without_sorting_and_cleans_up(spark, tmp_path):
    orders = {day(n): EDGE_CASE_ORDERS for n in range(PARTITIONS_PER_PASS + 2)}
    archive = Archive.of_sources(Sources(spark, write_archive(tmp_path, orders, {})))
    with logged_tasks(spark, tmp_path / "log") as task_metrics, split_by_run(
        archive, skip=1
    ) as partitioned:
        assert partitioned.runs == archive.runs[1:]
        assert len(partitioned.orders.collect()) == len(partitioned.runs) * len(
            EDGE_CASE_ORDERS
        )
        staging_dir = Path(urlparse(partitioned.orders.inputFiles()[0]).path).parents[1]
        assert staging_dir.exists()
    assert set(task_metrics) == {(0, 0)}
    assert not staging_dir.exists() and spark.conf.get(MAX_FILE_WRITERS_SETTING) == "0"


def test_gated_runs_avoid_full_archive_scan_per_run(spark, warehouse, tmp_path):
    source_dir = write_archive(
        tmp_path, {day(n): EDGE_CASE_ORDERS * 20 for n in (1, 2, 3)}, {}
    )
    with logged_tasks(spark, tmp_path / "log", input_rows) as rows_read:
        outcomes = run_warehouse(spark, source_dir, warehouse.root)
    assert [outcome.status for outcome in outcomes] == ["blocked"] * 3
    # One scan lists the runs and another partitions the archive by run.
    assert rows_read.count(300) == 2


def test_restarted_runs_avoid_full_archive_scan_per_run(spark, tmp_path):
    orders = {
        day(1): EDGE_CASE_ORDERS * 20,
        day(2): [*EDGE_CASE_ORDERS * 20, order("new", updated_at=day(2))],
    }
    source_dir = write_archive(tmp_path, orders, {day(1): [customer("c1")]})
    with logged_tasks(spark, tmp_path / "log", input_rows) as rows_read:
        fact_df = warehouse_restart(spark, source_dir).filter(
            "table_name = 'fact_orders'"
        )
    written_rows = fact_df.select("record_id", "written_at").collect()
    assert_same_rows(written_rows, [("", day(1)), ("twice", day(1)), ("new", day(2))])
    # One scan lists the runs and another partitions the archive by run.
    assert rows_read.count(201) == 2

"""Test that streaming output is independent of arrival order, batch boundaries and restarts."""

import hashlib
import os
import random
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from martwright.plain_sql import render_sql
from martwright.sources.declared import Sources
from martwright.sources.tables import Mark, Namespace
from martwright.streaming.batches import await_streams
from martwright.streaming.csv_ingest import start_csv_ingest
from martwright.streaming.jobs import JOBS, start_job
from tests.support import (
    assert_same_rows,
    customer,
    data_dir,
    day,
    expected_rows,
    to_landing_row,
    order,
    read_source,
    collect_sorted,
    write_source,
)

# Maps each streaming job to the SQL query that defines its expected final output.
SQL_BY_JOB = {
    "fact": "stream_fact_merge",
    "history": "stream_customer_history",
    "revenue": "stream_daily_revenue",
    "milestones": "stream_order_milestones",
    "dedup": "stream_replay_dedup",
    "violations": "stream_contract_monitor",
    "gaps": "stream_freshness_gaps",
}
METADATA_COLUMNS = (
    "_ingest_timestamp",
    "order_month",
    "first_month",
    "end_month",
    "file_bucket",
)


@pytest.fixture(scope="module")
def arrivals():
    """Randomly split each feed into three batches, adding key conflicts, date changes and bad rows."""
    # Synthetic rows; some are deliberately malformed.
    edge_cases = {
        "bronze_orders": [
            [
                order("moves", order_date=date(2020, 1, 1)),
                order("tie", channel="web"),
                order(None),
            ],
            [
                order("moves", order_date=None, updated_at=day(1)),
                order("tie", channel="api"),
            ],
            [
                order("moves", order_date=date(2021, 1, 1), updated_at=day(2)),
                order(None),
            ]
            + [order("bad", total_amount="12,50")],
        ],
        "bronze_customers": [
            [
                customer("hot", updated_at=day(n / 70))
                for n in range(batch_index, 300, 3)
            ]
            + [customer("tie", tier=tier), customer("bad", updated_at=None)]
            for batch_index, tier in enumerate(["Gold", "Silver", "Bronze"])
        ],
    }
    batches_by_feed = {}
    for feed, extra_rows in edge_cases.items():
        rows = read_source(data_dir("sf0.001"), feed)
        random.Random(11).shuffle(rows)
        batches_by_feed[feed] = [
            rows[n::3] + [to_landing_row(row, day(3)) for row in extra_rows[n]]
            for n in range(3)
        ]
    return batches_by_feed


def delete_last_commit(warehouse):
    """Delete the last checkpoint commit to simulate a post-write crash and force a batch replay."""
    for commits_dir in Path(warehouse.root).glob("_streams/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_out_of_order_data_and_restarts(
    spark, arrivals, warehouse, tmp_path, name
):
    landing_dir = tmp_path / "landing"
    write_source(
        landing_dir, "raw_customers", read_source(data_dir("sf0.001"), "raw_customers")
    )
    for batch_index in range(3):
        for feed, batches in arrivals.items():
            write_source(landing_dir, feed, batches[batch_index])
        if batch_index > 0:
            sources = Sources(spark, str(landing_dir))
            reopened_warehouse = Namespace(spark, warehouse.root)
            stream = start_job(name, sources, reopened_warehouse, bytes_per_batch=1)
            stream.awaitTermination()
        if batch_index == 1:
            delete_last_commit(warehouse)
    assert stream.lastProgress.batchId == 2

    actual_df = warehouse[JOBS[name]].read().drop(*METADATA_COLUMNS)
    sql = render_sql(f"streaming/{SQL_BY_JOB[name]}")
    assert_same_rows(
        actual_df.collect(), expected_rows(sql, landing_dir, actual_df.columns)
    )
    if name == "fact":
        quarantined_df = (
            warehouse["bronze_orders_quarantine"]
            .read()
            .filter("ingest_date = '2025-01-04'")
        )
        assert collect_sorted(
            quarantined_df, "reason", "malformed_columns", "_source_file"
        ) == [
            ("malformed_value", "total_amount", "drop_20250104.csv"),
            *[("missing_order_id", "", "drop_20250104.csv")] * 2,
        ]


@pytest.mark.parametrize("name", ["fact", "history", "revenue", "milestones", "dedup"])
def test_single_row_batch_writes_only_affected_rows(spark, warehouse, tmp_path, name):
    table = warehouse["live_orders" if name == "revenue" else JOBS[name]]
    write_source(tmp_path, "raw_customers", [customer("c1")])
    files = []
    for timestamp, row_count in ((day(1), 50), (day(2), 1)):
        for feed, make_row in (
            ("bronze_orders", order),
            ("bronze_customers", customer),
        ):
            rows = [
                to_landing_row(make_row(f"id{n}", updated_at=timestamp), timestamp)
                for n in range(row_count)
            ]
            write_source(tmp_path, feed, rows)
        start_job(name, Sources(spark, str(tmp_path)), warehouse).awaitTermination()
        files.append(set(table.read().inputFiles()))
    assert spark.read.parquet(*files[1] - files[0]).count() == (
        2 if name == "history" else 1
    )


def test_revenue_job_recovers_from_failure_between_table_writes(
    spark, warehouse, tmp_path
):
    def run_revenue_job(target):
        start_job("revenue", Sources(spark, str(tmp_path)), target).awaitTermination()

    write_source(tmp_path, "bronze_orders", [to_landing_row(order("o1"), day(1))])
    run_revenue_job(warehouse)
    updated_order = order("o1", order_date=date(2025, 2, 1), updated_at=day(1))
    write_source(tmp_path, "bronze_orders", [to_landing_row(updated_order, day(2))])
    warehouse["live_daily_revenue"].replace = Mock(side_effect=OSError("disk full"))
    with pytest.raises(Exception, match="disk full"):
        run_revenue_job(warehouse)

    run_revenue_job(Namespace(spark, warehouse.root))
    assert collect_sorted(warehouse["live_daily_revenue"].read()) == [
        (date(2025, 2, 1), "web", 1, 0, 10)
    ]


def test_csv_files_are_ingested_exactly_once_regardless_of_age(
    spark, warehouse, tmp_path
):
    drop_dir = tmp_path / "drops"
    (drop_dir / "customers").mkdir(parents=True)
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    files = [
        (
            "customers/customers_1.csv",
            "customer_id,tier\nc1,Gold\nshort\n",
            dst_gap_time,
        ),
        (
            "customers/customers_2.csv",
            "TIER,customer_id,other\n,c2,x\n",
            datetime(2020, 1, 1),
        ),
        ("customers/customers_2.csv.tmp", "customer_id\nc3\n", datetime(2025, 1, 1)),
    ]
    for file_index, (path, text, modified_at) in enumerate(files):
        (drop_dir / path).write_text(text)
        os.utime(drop_dir / path, (0, modified_at.replace(tzinfo=UTC).timestamp()))
        await_streams(start_csv_ingest(str(drop_dir), "customers", warehouse))
        if file_index == 0:
            delete_last_commit(warehouse)

    sources = Sources(spark, warehouse.root)
    bronze_df = sources.read("bronze_customers")
    assert all("/ingest_date=" in file for file in bronze_df.inputFiles())
    assert collect_sorted(bronze_df, "customer_id", "tier") == [
        ("c1", "Gold"),
        ("c2", None),
    ]
    assert collect_sorted(
        bronze_df, "_source_file", "_batch_id", "_ingest_timestamp", "ingest_date"
    ) == [
        (
            path,
            hashlib.md5(path.encode()).hexdigest(),
            modified_at,
            str(modified_at.date()),
        )
        for path, _, modified_at in files[:2]
    ]
    assert collect_sorted(
        sources.as_delivered("bronze_customers_rejects"), "record"
    ) == [("short",)]


def test_streaming_job_consumes_csv_ingest_output(spark, warehouse, tmp_path):
    (tmp_path / "orders").mkdir()
    landing = Namespace(spark, str(tmp_path / "landing"))
    for file_index, status in enumerate(["pending", "delivered"], 1):
        text = f"order_id,order_status,updated_at\no1,{status},2025-01-0{file_index}\n"
        (tmp_path / "orders" / f"orders_{file_index}.csv").write_text(text)
        await_streams(start_csv_ingest(str(tmp_path), "orders", landing))
        start_job(
            "milestones", Sources(spark, landing.root), warehouse
        ).awaitTermination()
    milestones = warehouse["order_milestones"].read()
    assert collect_sorted(milestones, "order_id", "delivery_micros") == [
        ("o1", 86_400_000_000)
    ]


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, warehouse):
    warehouse["order_milestones"].replace(spark.range(1), mark=Mark("milestones", 4))
    with pytest.raises(RuntimeError, match="progress"):
        start_job("milestones", Sources(spark, data_dir("sf0.001")), warehouse)

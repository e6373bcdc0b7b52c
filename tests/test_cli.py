from datetime import date

import pytest

from martwright.cli import main
from martwright.session import new_session
from martwright.sources.schemas import SCHEMAS, STATUS_CODES
from martwright.sources.tables import Namespace
from tests.support import (
    customer,
    data_dir,
    day,
    to_landing_row,
    order,
    collect_sorted,
    make_source_df,
)


@pytest.fixture(autouse=True)
def session(spark):
    return spark


def run(command_line: str) -> int:
    return main(command_line.split())


def test_loads_repairs_and_validates_new_environment(spark, tmp_path, capsys):
    raw, marts = tmp_path / "raw", tmp_path / "marts"
    args = f"--source {raw} --target {marts}"
    assert (
        run(
            f"generate --target {raw} --orders 3000 --customers 2000 --customer-days 200"
        )
        == 0
    )
    assert run(f"run {args} --at 2025-01-01") == 0
    assert run(f"backfill {args} 2024-01-01 2024-01-10") == 0
    assert run(f"repair-keys --target {marts}") == 0
    assert run(f"drift {args}") == 0
    capsys.readouterr()
    assert (
        run(f"check --source {raw} --warehouse {marts} --layers source staging marts")
        == 0
    )
    assert "0 of 80 checks failed" in capsys.readouterr().out
    assert Namespace(spark, str(marts))["fact_orders"].read().count() == 3000


def test_loads_csv_drops_and_builds_marts(spark, tmp_path):
    # Synthetic test data.
    files = {
        "orders": "ORDER_ID,customer_id,order_date,total_amount\no1,c1,2025-01-02,9.995\n",
        "customers": "customer_id,tier,updated_at\nc1,Gold,2025-01-01\n",
    }
    for table, csv_text in files.items():
        (tmp_path / table).mkdir()
        (tmp_path / table / f"{table}_1.csv").write_text(csv_text)
    raw, marts = tmp_path / "raw", tmp_path / "marts"
    assert run(f"load-csv --drops {tmp_path} --target {raw}") == 0
    assert run(f"build --source {raw} --target {marts}") == 1 and not marts.exists()
    for table in files:
        (tmp_path / table / f"{table}_2.csv").write_text(
            ",".join(SCHEMAS[f"raw_{table}"])
        )
    assert run(f"load-csv --drops {tmp_path} --target {raw}") == 0
    seed_path = tmp_path / "codes.csv"
    seed_path.write_text(",".join(STATUS_CODES) + "\nheld,On hold,false,1\n")
    assert run(f"seed {seed_path} --target {raw}") == 0
    assert run(f"build --source {raw} --target {marts}") == 1
    target = Namespace(spark, str(marts))
    assert collect_sorted(target["order_status_codes"].read()) == [
        ("held", "On hold", False, 1)
    ]
    fact_df = target["fact_orders"].read()
    assert collect_sorted(fact_df, "order_id", "customer_tier", "order_amount") == [
        ("o1", "Gold", 10)
    ]


def test_loads_catalog_tables_unless_blocked_by_stricter_contract(
    spark, warehouse, tmp_path
):
    spark.sql("CREATE SCHEMA shop")
    for table, row in {
        "orders": order("o1", channel="api"),
        "customers": customer("c1"),
    }.items():
        bronze_df = make_source_df(
            spark, f"bronze_{table}", [to_landing_row(row, day(1))]
        )
        bronze_df.withColumnRenamed("customer_id", "CUSTOMER_ID").write.saveAsTable(
            f"shop.{table}"
        )
    contract_path = tmp_path / "contract.toml"
    contract_path.write_text('[raw_orders.channel]\naccepted_values = ["web"]')

    args = f"--source catalog:shop --target {warehouse.root}"
    assert run(f"run {args} --at 2025-01-02 --contract {contract_path}") == 1
    assert not warehouse["fact_orders"].exists()
    assert run(f"run {args} --at 2025-01-03") == 0
    assert run(f"stream revenue {args} --batch-bytes 1000") == 0
    assert run("query rpt_top_customers --source catalog:shop") == 0
    assert run(f"compact --target {warehouse.root}") == 0
    assert collect_sorted(
        warehouse["fact_orders"].read(), "order_id", "order_amount"
    ) == [("o1", 10)]
    assert collect_sorted(warehouse["live_daily_revenue"].read(), "revenue_amount") == [
        (10,)
    ]
    assert collect_sorted(warehouse["run_log"].read(), "status") == [
        ("blocked",),
        ("passed",),
    ]


def test_contract_violations_and_missing_sources_set_exit_code(tmp_path, capsys):
    source_dir = data_dir("sf0.001")
    assert run(f"check --source {source_dir}") == 1
    assert "unique(raw_orders.order_id)" in capsys.readouterr().err
    command = f"freshness --source {source_dir} --tables bronze_orders --column _ingest_timestamp"
    assert run(f"{command} --at 2026-01-01") == 0
    assert run(f"{command} --at 2027-01-01") == 1
    assert run(f"check --source {tmp_path}") == 2


def test_builtin_query_writes_result_to_target(warehouse):
    args = f"--source {data_dir('sf0.001')} --target {warehouse.root}"
    assert run(f"query load_row_counts {args}") == 0
    assert warehouse["load_row_counts"].read().count() == 10


def write_delivery(spark, source_dir, *orders, change=lambda df: df):
    for name, rows in {"raw_orders": orders, "raw_customers": [customer("c1")]}.items():
        transformed_df = change(make_source_df(spark, name, rows))
        transformed_df.write.parquet(f"{source_dir}/{name}.parquet", mode="overwrite")


def test_retries_refreshes_and_backfills_do_not_mask_failures_or_rows(
    spark, warehouse, tmp_path
):
    def read_ids():
        return [
            order_id
            for (order_id,) in collect_sorted(
                warehouse["fact_orders"].read(), "order_id"
            )
        ]

    args = f"--source {tmp_path} --target {warehouse.root} --schema retried"
    write_delivery(spark, tmp_path, order("a", channel="fax"))
    assert [run(f"run {args} --at 2025-01-02") for _ in range(2)] == [1, 1]
    write_delivery(spark, tmp_path, order("a"))
    assert run(f"run {args} --at 2025-01-02") == 0 and read_ids() == ["a"]

    write_delivery(spark, tmp_path, order("a"), order("late"))
    assert new_session(spark).table("retried.stg_orders").count() == 2
    assert run(f"run {args} --at 2025-01-02") == 0 and read_ids() == ["a"]
    assert run(f"run {args} --at 2025-01-02 --full-refresh") == 0 and read_ids() == [
        "a",
        "late",
    ]

    feb_order = order(
        "february", "unknown", order_date=date(2025, 2, 1), updated_at=day(31)
    )
    write_delivery(
        spark, tmp_path, order("a", updated_at=day(40)), order("later"), feb_order
    )
    assert run(f"backfill {args} 2025-01-01 2025-01-31") == 0
    assert [run(f"run {args} --at 2025-03-01") for _ in range(2)] == [1, 1]
    assert read_ids() == ["a", "february", "late", "later"]
    assert collect_sorted(spark.table("retried.fact_orders"), "max(updated_at)") == [
        (day(40),)
    ]


@pytest.mark.parametrize("command", ["run", "build"])
def test_renamed_or_retyped_column_fails_before_any_write(
    spark, tmp_path, capsys, command
):
    def alter_schema(df):
        renamed_df = df.withColumnRenamed("phone", "mobile")
        return renamed_df.selectExpr("* EXCEPT (created_at)", "1 AS created_at")

    write_delivery(spark, tmp_path, order("a"), change=alter_schema)
    assert run(f"{command} --source {tmp_path} --target {tmp_path}/marts") == 1
    stderr = capsys.readouterr().err
    assert (
        "missing: raw_customers.phone" in stderr and "raw_orders.created_at" in stderr
    )
    assert not (tmp_path / "marts").exists()

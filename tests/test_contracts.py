from datetime import timedelta
from decimal import Decimal

import pytest

from martwright import contracts
from martwright.contracts import (
    AcceptedValues,
    ContractViolation,
    NotNull,
    Relationship,
    Unique,
    WellFormed,
    audits,
    run_checks,
    sales,
    violations,
)
from martwright.contracts.changes import compare_contracts, enforce_change
from martwright.contracts.declarations import load_contract
from martwright.contracts.drafting import draft_contract
from martwright.contracts.freshness import enforce_freshness, freshness
from martwright.contracts.quarantine import quarantine
from martwright.contracts.queries import contract_draft
from martwright.operators.combine import union_labelled
from martwright.session import create_small_df
from tests.support import customer, data_dir, day, order, collect_sorted, make_source_df


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        ("a", 1),
        ("a", 0),
        ("a", -1),
        ("b", 2),
        ("B", 2),
        ("", None),
        (None, 3),
        (None, 4),
    ]
    return {
        "child": create_small_df(spark, rows, "code string, n int"),
        "parent": create_small_df(
            spark, [("b",), ("b",), (None,), ("unused",)], "id string"
        ),
    }


class IsEven(contracts.RowCheck):
    name = "even"

    def failure_sql(self) -> str:
        return f"{self.column} % 2 != 0"


EXPECTED_COUNTS = {
    NotNull("code"): (2, 2),
    Unique("code"): (1, 3),
    Unique("n"): (1, 2),
    AcceptedValues("code", ("b", "it's")): (3, 5),
    AcceptedValues("n", (-1, 0, 1, 2, 3, 4)): (0, 0),
    Relationship("code", "parent", "id"): (5, 5),
    contracts.Positive("n"): (2, 2),
    contracts.Castable("code", "int"): (6, 6),
    contracts.Castable("n", "decimal(12,2)"): (0, 0),
    contracts.Rule("n", "small_b", "code = 'b' AND n < 5", ("code",)): (1, 1),
    contracts.TableRule("n", "gapless", lambda df: df.filter("n = 4")): (1, 1),
    IsEven("n"): (3, 3),
}


def test_each_check_type_reports_failure_and_row_counts(tables):
    report = run_checks(tables, {"child": list(EXPECTED_COUNTS)})
    actual = {
        (r.column_name, r.check_name): (r.failures, r.failing_rows)
        for r in report.results
    }
    assert actual == {
        (check.column, check.name): counts for check, counts in EXPECTED_COUNTS.items()
    }
    assert len(report.failed) == 10


@pytest.mark.parametrize(
    "check", EXPECTED_COUNTS, ids=lambda check: f"{check.name}-{check.column}"
)
def test_failing_rows_keep_all_columns_and_match_reported_count(tables, check):
    failing_df = violations.failing_rows(tables["child"], check, tables)
    assert (failing_df.columns, failing_df.count()) == (
        ["code", "n"],
        EXPECTED_COUNTS[check][1],
    )


def test_empty_tables_pass_every_check(tables):
    report = run_checks(
        {**tables, "child": tables["child"].limit(0)}, {"child": list(EXPECTED_COUNTS)}
    )
    assert len(report.results) == len(EXPECTED_COUNTS)
    report.enforce()


def test_missing_column_fails_only_dependent_checks(tables):
    invalid_tables = {**tables, "child": tables["child"].drop("code").limit(0)}
    report = run_checks(invalid_tables, {"child": list(EXPECTED_COUNTS)})
    assert len(report.failed) == sum("code" in check.needs for check in EXPECTED_COUNTS)
    with pytest.raises(ContractViolation, match=r"unique\(child.code\)"):
        report.enforce()


def test_missing_landing_column_fails_type_check(tables):
    summary_df = violations.summarize_malformed_values(
        tables["child"], [WellFormed("code", "date"), WellFormed("absent", "date")]
    )
    assert collect_sorted(
        summary_df, "column_name", "malformed_rows", "example_value", "status"
    ) == [
        ("absent", 0, None, "fail"),
        ("code", 6, "", "fail"),
    ]


def test_layers_declare_expected_check_counts():
    counts = {
        layer: sum(map(len, contract.values()))
        for layer, contract in sales.CONTRACTS_BY_LAYER.items()
    }
    assert counts == {"source": 23, "staging": 24, "marts": 33}


def test_loads_contract_from_toml(tmp_path):
    contract_path = tmp_path / "contract.toml"
    contract_path.write_text("""
        [child.code]
        not_null = true
        unique = false
        accepted_values = ["a", "b"]
        relationships = "parent.id"

        [child.n]
        positive = true
        castable = "int"
        relationships = "parent"
        rules = { too_large = "n > 3" }
        """)
    assert load_contract(contract_path) == {
        "child": [
            NotNull("code"),
            AcceptedValues("code", ("a", "b")),
            Relationship("code", "parent", "id"),
            contracts.Positive("n"),
            contracts.Castable("n", "int"),
            Relationship("n", "parent"),
            contracts.Rule("n", "too_large", "n > 3"),
        ]
    }
    contract_path.write_text("[child.code]\nnot_nul = true")
    with pytest.raises(ValueError, match="not_nul"):
        load_contract(contract_path)


def test_draft_proposes_checks_that_pass_within_tolerance(spark):
    df = spark.range(1000).selectExpr(
        "string(greatest(id, 1)) AS key",
        "IF(id < 5, 'typo', IF(id % 2 = 0, 'even', '')) AS code",
        "IF(id % 2 = 0, NULL, id % 99 + 1) AS amount",
        "id - 500 AS balance",
        "CAST(NULL AS STRING) AS unused",
    )
    assert collect_sorted(
        draft_contract({"t": df, "empty": df.limit(0)}, tolerance=0.01)
    ) == [
        ("t", "amount", "positive", None, 1000, 0),
        ("t", "balance", "not_null", None, 1000, 0),
        ("t", "code", "accepted_values", '["", "even"]', 1000, 5),
        ("t", "code", "not_null", None, 1000, 0),
        ("t", "key", "not_null", None, 1000, 0),
        ("t", "key", "unique", None, 1000, 2),
    ]


@pytest.mark.parametrize("size", [2_000, 200_000])
def test_draft_accepted_values_are_independent_of_table_size(spark, size):
    expr = "CASE WHEN id % 1000 = 0 THEN concat('typo', id) WHEN id % 250 = 1 THEN 'b' ELSE 'a' END"
    draft_df = draft_contract(
        {"t": spark.range(size).selectExpr(f"{expr} AS code")}, tolerance=0.002
    )
    expected = [("accepted_values", '["a", "b"]'), ("not_null", None)]
    assert collect_sorted(draft_df, "check_name", "accepted_values") == expected


def test_draft_infers_order_item_and_product_keys(spark):
    draft_df = contract_draft(spark, data_dir("sf0.01")).filter("check_name = 'unique'")
    expected_keys = {
        ("raw_order_items", "order_item_id"),
        ("raw_products", "product_id"),
    }
    assert expected_keys <= set(collect_sorted(draft_df, "table_name", "column_name"))


def test_freshness_thresholds_trigger_only_when_exceeded(spark):
    micro = timedelta(microseconds=1)
    hour = timedelta(hours=1)
    expected = {
        -hour: "pass",
        25 * hour: "pass",
        25 * hour + micro: "warn",
        49 * hour: "warn",
    }
    expected[49 * hour + micro] = "error"
    loaded_at = day(66)
    rows = [(loaded_at, loaded_at + age) for age in expected]
    df = create_small_df(spark, rows, "loaded timestamp_ntz, now timestamp_ntz")
    results = freshness(df, "loaded", "now").collect()
    assert {row.age_micros * micro: row.status for row in results} == expected

    empty_feed_result_df = union_labelled(
        {"feed": freshness(df.limit(0), "loaded", day(0))}
    )
    assert collect_sorted(empty_feed_result_df) == [
        ("feed", day(0), None, None, "error")
    ]
    with pytest.raises(ContractViolation, match="feed"):
        enforce_freshness(empty_feed_result_df)


def test_contract_change_is_evaluated_per_delivery(spark):
    rows = [(1, "a", "web"), (2, "a", "api"), (2, "b", "api")]
    rows += [(3, "a", "api"), (3, "a", "web"), (3, "b", "api")]
    archive_df = create_small_df(spark, rows, "delivery int, id string, channel string")
    current = [Unique("id"), AcceptedValues("channel", ("web", "api"))]
    proposed = [Unique("id"), AcceptedValues("channel", ("web",))]
    comparison_df = compare_contracts(archive_df, current, proposed, "delivery")
    assert collect_sorted(comparison_df.drop("newly_failing_checks")) == [
        (1, 0, 0, 0, "passed"),
        (2, 0, 1, 2, "newly_blocked"),
        (3, 1, 2, 1, "already_blocked"),
    ]
    with pytest.raises(ContractViolation, match=r"accepted_values\(channel\)"):
        enforce_change(comparison_df)


def test_quarantine_records_all_reasons_and_preserves_all_rows(spark, warehouse):
    rows = [
        order("good"),
        order("twice"),
        order("twice"),
        order(None),
        order(None, None),
    ]
    rows.append(
        order(
            "bad", "nobody", order_status="PENDING", channel="", total_amount=Decimal(0)
        )
    )
    parent_tables = {
        "raw_customers": make_source_df(spark, "raw_customers", [customer("c1")] * 2)
    }
    valid_table = warehouse["good"]
    quarantine_table = warehouse["bad"]
    orders_df = make_source_df(spark, "raw_orders", rows)
    quarantine(
        orders_df,
        sales.ORDER_QUARANTINE_REASONS,
        valid_table,
        quarantine_table,
        parent_tables,
    )
    assert collect_sorted(valid_table.read()) == collect_sorted(
        orders_df.filter("order_id = 'good'")
    )
    assert collect_sorted(quarantine_table.read(), "order_id", "reasons") == [
        *[(None, "missing_value")] * 2,
        ("bad", "bad_status,bad_channel,not_positive,unknown_customer"),
        *[("twice", "repeated_id")] * 2,
    ]


def test_identity_clusters_match_transitively_and_ignore_placeholders(spark):
    # Emails and phone numbers are synthetic test data.
    contacts = [
        ("a", "X@example.com ", None),
        ("b", "x@example.com", "1"),
        ("c", "", " 1"),
    ]
    contacts += [
        ("c", "y@example.com", None),
        ("d", "y@example.com", audits.PLACEHOLDER_PHONE),
    ]
    contacts += [
        ("e", "", audits.PLACEHOLDER_PHONE),
        ("f", "1", "2"),
        (None, "x@example.com", "2"),
    ]
    rows = [customer(key, email=email, phone=phone) for key, email, phone in contacts]
    clusters_df = audits.identity_clusters(make_source_df(spark, "raw_customers", rows))
    assert collect_sorted(clusters_df) == [
        *[(key, "a", 4) for key in "abcd"],
        ("e", "e", 1),
        ("f", "f", 1),
    ]

"""Data quality and audit jobs. Each takes a SparkSession and the source data directory.

Jobs with a `strict` flag raise `ContractViolation` on failure if it is set, and log otherwise.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from martwright.contracts import audits, profile, sales, violations
from martwright.contracts.changes import compare_contracts, enforce_change
from martwright.contracts.checks import AcceptedValues, Check, NotNull
from martwright.contracts.drafting import draft_contract
from martwright.contracts.freshness import Limits, enforce_freshness, freshness
from martwright.contracts.quarantine import quarantine
from martwright.contracts.runner import Contract, Tables, check_and_store, evaluate
from martwright.functions import lower_case
from martwright.models.queries import stg_customers, stg_orders
from martwright.operators.combine import union_by_name, union_labelled
from martwright.operators.dedup import key_collisions
from martwright.sources.declared import open_sources
from martwright.sources.schemas import LANDING_TABLES, RAW_TABLES, key_of
from martwright.sources.scratch import checkpoint_df
from martwright.sources.tables import Namespace

CHECKED_AT = datetime(2026, 1, 1, 12)

ORDER_CONTRACT = sales.SOURCE_CONTRACT["raw_orders"]
ORDER_CONTRACT_WITHOUT_API = [
    (
        AcceptedValues("channel", ("web", "mobile", "store"))
        if check == sales.ACCEPTED_CHANNEL_CHECK
        else check
    )
    for check in ORDER_CONTRACT
]


def _run_contract_report(
    spark: SparkSession, tables: Tables, contract: Contract, strict: bool
) -> DataFrame:
    report_table = Namespace.scratch(spark, "quality")["check_reports"]
    return check_and_store(tables, contract, report_table, CHECKED_AT, strict)


def source_contract_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate raw orders and customers against their contract; write and return the report."""
    sources = open_sources(spark, data_dir)
    contract = sales.CONTRACTS_BY_LAYER["source"]
    return _run_contract_report(
        spark, {name: sources.as_delivered(name) for name in contract}, contract, strict
    )


def source_contract_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the source contract per archived extract to show when a check started failing."""
    sources = open_sources(spark, data_dir)
    extracts = {
        "raw_orders": sources.as_delivered("order_extracts"),
        "raw_customers": sources.as_delivered("customer_extracts"),
    }
    return evaluate(extracts, sales.SOURCE_CONTRACT, by=["extracted_at"])


def contract_draft(
    spark: SparkSession, data_dir: str, tolerance: float = 0.03
) -> DataFrame:
    """Suggest checks for order items and products, which have no contract yet."""
    tables = open_sources(spark, data_dir).read_all("raw_order_items", "raw_products")
    return draft_contract(tables, tolerance)


def staging_check_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Publish and validate both staging views; write and return the report."""
    views = {
        "stg_orders": stg_orders(spark, data_dir),
        "stg_customers": stg_customers(spark, data_dir),
    }
    return _run_contract_report(
        spark, views, sales.CONTRACTS_BY_LAYER["staging"], strict
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    checked_at: datetime = CHECKED_AT,
    limits: Limits = Limits(),
    strict: bool = False,
) -> DataFrame:
    """Report the freshness of extracts at extraction time and of landing tables at `checked_at`."""
    sources = open_sources(spark, data_dir)
    time_specs = {
        **dict.fromkeys(
            ("order_extracts", "customer_extracts"), ("updated_at", "extracted_at")
        ),
        **dict.fromkeys(LANDING_TABLES, ("_ingest_timestamp", checked_at)),
    }
    results = {
        name: freshness(sources.read(name), *spec, limits)
        for name, spec in time_specs.items()
    }
    freshness_df = checkpoint_df(union_labelled(results))
    enforce_freshness(freshness_df, strict)
    return freshness_df


def contract_change_gate(
    spark: SparkSession,
    data_dir: str,
    current: Sequence[Check] = ORDER_CONTRACT,
    proposed: Sequence[Check] = ORDER_CONTRACT_WITHOUT_API,
    strict: bool = False,
) -> DataFrame:
    """Report which past order extracts a proposed contract (default: no 'api') would reject."""
    extracts_df = open_sources(spark, data_dir).read("order_extracts")
    comparison_df = checkpoint_df(
        compare_contracts(extracts_df, current, proposed, "extracted_at")
    )
    enforce_change(comparison_df, strict)
    return comparison_df.drop("newly_failing_checks")


def _list_source_failures(
    spark: SparkSession, data_dir: str, contract: Contract
) -> dict[str, DataFrame]:
    """Return each source's failing rows, once per failed check, with the key as `record_id`."""
    sources = open_sources(spark, data_dir)
    return {
        name: violations.list_failures(sources.read(name), checks).withColumn(
            "record_id", col(key_of(name))
        )
        for name, checks in contract.items()
    }


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the required columns of raw orders and customers."""
    failures = _list_source_failures(
        spark, data_dir, sales.filter_checks_by_type(NotNull, sales.SOURCE_CONTRACT)
    )
    return union_labelled(failures).select(
        "table_name", "column_name", "record_id", "updated_at"
    )


def check_positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zero or negative amounts in raw orders, order items and products."""
    invalid_amounts = {}
    for name, failures_df in _list_source_failures(
        spark, data_dir, sales.POSITIVE_AMOUNTS
    ).items():
        cases = " ".join(
            f"WHEN '{c.column}' THEN {c.column}" for c in sales.POSITIVE_AMOUNTS[name]
        )
        invalid_amounts[name] = failures_df.selectExpr(
            "column_name", "record_id", f"CASE column_name {cases} END AS amount"
        )
    return union_labelled(invalid_amounts)


def check_custom_rules(
    spark: SparkSession, data_dir: str, rules: Contract = sales.BUSINESS_RULES
) -> DataFrame:
    """Find raw rows that violate a user-defined rule."""
    return union_labelled(_list_source_failures(spark, data_dir, rules)).selectExpr(
        "table_name", "check_name AS rule_name", "record_id"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs and emails (raw and lowercased), and whether their rows differ."""
    tables = open_sources(spark, data_dir).read_all(*RAW_TABLES)
    tables["raw_customers"] = tables["raw_customers"].withColumn(
        "staged", lower_case("email")
    )
    email_columns = {"raw_customers": ["email", "staged"]}
    duplicates = {
        name: violations.find_duplicate_values(
            df, [key_of(name), *email_columns.get(name, [])]
        )
        for name, df in tables.items()
    }
    return union_labelled(duplicates).withColumns(
        {
            "table_name": expr(
                "IF(column_name = 'staged', 'stg_customers', table_name)"
            ),
            "column_name": expr("IF(column_name = 'staged', 'email', column_name)"),
        }
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values outside the accepted lists, with row counts and first and last seen times."""
    sources = open_sources(spark, data_dir)
    checks_by_table = sales.filter_checks_by_type(AcceptedValues, sales.SOURCE_CONTRACT)
    return union_labelled(
        {
            name: violations.find_unaccepted_values(sources.read(name), c)
            for name, c in checks_by_table.items()
        }
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys in raw orders and order items."""
    tables = open_sources(spark, data_dir).read_all(*RAW_TABLES, "order_status_codes")
    return union_labelled(
        {
            name: union_by_name(
                violations.find_orphan_keys(tables[name], c, tables) for c in checks
            )
            for name, checks in sales.FOREIGN_KEYS.items()
        }
    )


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per landing column, the values that staging cannot parse as the declared type."""
    sources = open_sources(spark, data_dir)
    return union_labelled(
        {
            name: violations.summarize_malformed_values(
                sources.as_delivered(name), checks
            )
            for name, checks in sales.LANDING_TYPE_CHECKS.items()
        }
    )


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid raw orders to one table and quarantine the rest with their failure reasons."""
    sources = open_sources(spark, data_dir)
    namespace = Namespace.scratch(spark, "quality")
    orders_df = sources.read("raw_orders")
    tables = {name: namespace[f"{name}_orders"] for name in ("accepted", "quarantined")}
    quarantine(
        orders_df,
        sales.ORDER_QUARANTINE_REASONS,
        **tables,
        parents=sources.read_all("raw_customers"),
    )
    result_df = union_labelled(
        {name: table.read() for name, table in tables.items()}, "destination"
    )
    return result_df.select(*orders_df.columns, "destination", "reasons")


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total does not match their line items, and line items without an order."""
    orders_df, items_df = map(
        open_sources(spark, data_dir).read, ("raw_orders", "raw_order_items")
    )
    return audits.reconcile_order_totals(orders_df, items_df)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order status transitions, flagging those that move backwards or reopen an order."""
    sources = open_sources(spark, data_dir)
    return audits.status_transitions(
        sources.read("bronze_orders"), sources.read("order_status_codes")
    )


def bronze_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ingested batch with the number of times its source file was loaded."""
    tables = open_sources(spark, data_dir).read_all(*LANDING_TABLES)
    return union_labelled(
        {name: audits.audit_batches(df) for name, df in tables.items()}
    )


def surrogate_key_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the surrogate key of each (order, product) pair and flag key collisions."""
    items_df = open_sources(spark, data_dir).read("raw_order_items")
    keys_df = key_collisions(items_df, ["order_id", "product_id"])
    return keys_df.withColumnRenamed("row_count", "line_count")


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer accounts linked by a shared email or phone number."""
    return audits.identity_clusters(open_sources(spark, data_dir).read("raw_customers"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for every raw column."""
    tables = open_sources(spark, data_dir).read_all(*RAW_TABLES)
    return union_labelled(
        {name: profile.profile_columns(df) for name, df in tables.items()}
    )


def approx_amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate order amount percentiles per extract and channel to show drift that checks miss."""
    extracts_df = open_sources(spark, data_dir).read("order_extracts")
    quantiles_df = profile.approx_quantiles(
        extracts_df, "total_amount", ["extracted_at", "channel"], percents
    )
    return quantiles_df.selectExpr(
        "extracted_at",
        "channel AS order_channel",
        "percentile_rank",
        "value_count",
        "estimate AS amount_estimate",
    )


def approx_dominant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in key and contact columns, such as default accounts or placeholders."""
    sources = open_sources(spark, data_dir)
    columns_by_table = {
        "raw_orders": ["customer_id", "shipping_city"],
        "raw_order_items": ["product_id"],
        "raw_customers": ["phone", "email"],
    }
    return union_labelled(
        {
            name: profile.find_frequent_values(sources.read(name), cols)
            for name, cols in columns_by_table.items()
        }
    )

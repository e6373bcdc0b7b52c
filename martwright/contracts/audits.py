"""Cross-row and cross-table audits for data quality issues that single-column checks miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from martwright.functions import lower_case, parse_text, total
from martwright.functions.money import TOTAL_TYPE
from martwright.operators.components import connected_components
from martwright.operators.dedup import current_records
from martwright.operators.skew import find_hot_keys, lookup_join, with_next_row

PLACEHOLDER_PHONE = "+1-555-000-0000"


def reconcile_order_totals(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return order and line total mismatches as 'no_lines', 'no_order' or 'amount_differs'."""
    line_totals_df = (
        current_records(items_df)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(expr("count(*) AS lines"), total("line_total").alias("lines_total"))
    )
    return (
        current_records(orders_df)
        .selectExpr("order_id", "total_amount", "true AS has_order")
        .join(line_totals_df, "order_id", "full")
        .filter("(total_amount = lines_total) IS NOT TRUE")
        .selectExpr(
            "order_id",
            """CASE WHEN lines IS NULL THEN 'no_lines'
                    WHEN has_order IS NULL THEN 'no_order'
                    ELSE 'amount_differs' END AS problem""",
            "total_amount AS order_amount",
            "coalesce(lines, 0) AS line_count",
            "coalesce(lines_total, 0) AS lines_amount",
            f"CAST(total_amount - coalesce(lines_total, 0) AS {TOTAL_TYPE}) AS difference_amount",
        )
    )


def status_transitions(feed_df: DataFrame, status_codes_df: DataFrame) -> DataFrame:
    """Count status transitions in the string-typed order feed and flag invalid ones.

    `leaves_terminal` and `is_backward` come from the status lookup and are null for unknown codes.
    """
    versions_df = (
        feed_df.select(
            "order_id",
            parse_text("updated_at", "timestamp").alias("at"),
            "order_status",
        )
        .dropna()
        .distinct()
    )
    transitions_df = (
        with_next_row(
            versions_df,
            "order_id",
            ["at", "order_status"],
            hot=find_hot_keys(feed_df, "order_id"),
        )
        .selectExpr(
            "order_id", "order_status AS from_status", "next.order_status AS to_status"
        )
        .filter("from_status != to_status")
        .groupBy("from_status", "to_status")
        .agg(
            expr("count(*) AS transition_count"),
            expr("count(DISTINCT order_id) AS orders"),
        )
    )
    from_status_df = status_codes_df.selectExpr(
        "order_status AS from_status", "is_terminal_state", "sort_order AS from_place"
    )
    to_status_df = status_codes_df.selectExpr(
        "order_status AS to_status", "sort_order AS to_place"
    )
    return (
        transitions_df.join(from_status_df, "from_status", "left")
        .join(to_status_df, "to_status", "left")
        .selectExpr(
            "from_status",
            "to_status",
            "transition_count",
            "orders AS order_count",
            "is_terminal_state AS leaves_terminal",
            "to_place < from_place AS is_backward",
        )
    )


def audit_batches(feed_df: DataFrame) -> DataFrame:
    """Count file loads and replayed rows for each `_batch_id` in a landing feed."""
    loads_df = feed_df.groupBy("_batch_id", "_source_file", "_ingest_timestamp").count()
    return (
        loads_df.groupBy("_batch_id", "_ingest_timestamp")
        .agg(
            expr("min(_source_file) AS file"),
            expr("sum(count) AS loaded_rows"),
            expr("bool_and(_batch_id = md5(_source_file)) AS matches"),
        )
        .groupBy("_batch_id")
        .agg(
            expr("min(file) AS source_file"),
            expr("count(*) AS load_count"),
            expr("min(_ingest_timestamp) AS first_loaded_at"),
            expr("max(_ingest_timestamp) AS last_loaded_at"),
            expr("sum(loaded_rows) AS row_count"),
            expr(
                "sum(loaded_rows) - min_by(loaded_rows, _ingest_timestamp) AS replayed_rows"
            ),
            expr("bool_and(matches) AS id_matches_file"),
        )
    )


def identity_clusters(customers_df: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by shared emails or phone numbers.

    `cluster_id` is the lowest customer ID in the connected component. Accounts sharing a contact
    link only to the lowest ID among them, so the edge count is linear rather than quadratic.
    """
    accounts_df = customers_df.filter("customer_id IS NOT NULL")
    contacts_df = (
        accounts_df.withColumn("email", lower_case("email"))
        .selectExpr(
            "customer_id",
            f"""stack(2, 'email', trim(email),
                         'phone', nullif(trim(phone), '{PLACEHOLDER_PHONE}')) AS (kind, contact)""",
        )
        .filter("contact != ''")
    )
    shared_contacts_df = (
        contacts_df.groupBy("kind", "contact")
        .agg(
            F.min("customer_id").alias("first_id"),
            F.max("customer_id").alias("last_id"),
        )
        .filter("first_id != last_id")
    )
    edges_df = lookup_join(
        contacts_df, ["kind", "contact"], shared_contacts_df, how="inner"
    ).filter("customer_id != first_id")
    clusters_df = connected_components(
        edges_df.select("customer_id", "first_id").distinct()
    )
    return (
        accounts_df.select("customer_id")
        .distinct()
        .join(
            clusters_df.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .selectExpr(
            "customer_id",
            "coalesce(component, customer_id) AS cluster_id",
            "coalesce(component_size, 1) AS cluster_size",
        )
    )

"""The star schema: customer and product dimensions, and order and order item fact tables.

Joins do not force a broadcast, because the customer and product tables grow with the business.
"""

from pyspark.sql import DataFrame

from martwright.functions import lower_case, parse_flag, surrogate_key
from martwright.models.staging import AUDIT_TIMESTAMP_EXPRS
from martwright.operators.dedup import current_records
from martwright.operators.history import current_rows
from martwright.operators.skew import HotKeys, find_hot_keys, lookup_join

FACT_ORDER_COLUMNS = (
    "order_key",
    "order_id",
    "customer_id",
    "customer_key",
    "order_date",
    "order_status",
    "order_channel",
    "shipping_city",
    "shipping_state",
    "shipping_country",
    "customer_segment",
    "customer_tier",
    "order_amount",
    "created_at",
    "updated_at",
)


def enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join staged orders to staged customer attributes.

    Unmatched orders get null attributes, and duplicate customers fan out their orders. Hot
    customer keys are salted by order version, which preserves predicate pushdown. If a single
    version has enough duplicates to overload a task, those are spread across tasks too.
    """
    attributes = customers.selectExpr(
        "customer_id",
        "full_name AS customer_name",
        "customer_segment",
        "customer_tier",
        *[
            f"{name} AS customer_{name}"
            for name in ("email", "city", "state", "country")
        ],
    )
    hot = find_hot_keys(orders, "customer_id")
    version_key = ["order_id", "updated_at"]
    hot_versions = hot and find_hot_keys(orders, ["customer_id", *version_key])
    return lookup_join(
        orders,
        "customer_id",
        attributes,
        hot=hot,
        spread_by=None if hot_versions else version_key,
    ).withColumnsRenamed(
        {"created_at": "order_created_at", "updated_at": "order_updated_at"}
    )


def build_dim_customers(history: DataFrame) -> DataFrame:
    """Build one dimension row per current customer. `customer_key` is stable across versions."""
    return (
        current_rows(history)
        .withColumns(
            {"customer_key": surrogate_key("customer_id"), "email": lower_case("email")}
        )
        .selectExpr(
            "customer_key",
            "customer_id",
            "first_name",
            "last_name",
            "email",
            "phone",
            "segment AS customer_segment",
            "tier AS customer_tier",
            "city",
            "state",
            "country",
            *AUDIT_TIMESTAMP_EXPRS,
            "valid_from AS scd_valid_from",
            "scd_id",
        )
    )


def build_fact_orders(
    orders: DataFrame,
    customers: DataFrame,
    dim_customers: DataFrame,
    *,
    on: tuple[str, ...] = ("customer_id",),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Build the order fact table from staged orders, with any passthrough columns last.

    Segment and tier come from the staged customers. `customer_key` is looked up, not hashed,
    so that it is null for customers missing from the dimension.
    """
    joined = lookup_join(
        orders,
        on,
        customers.selectExpr(*on, "customer_segment", "customer_tier"),
        dim_customers.selectExpr(*on, "customer_key"),
        hot=hot,
    )
    passthrough_columns = [
        name for name in orders.columns if name not in FACT_ORDER_COLUMNS
    ]
    return joined.withColumn("order_key", surrogate_key("order_id")).selectExpr(
        *FACT_ORDER_COLUMNS, *passthrough_columns
    )


def build_dim_products(products: DataFrame) -> DataFrame:
    """Build one dimension row per product in the raw catalogue, parsing `is_active` to boolean."""
    return (
        current_records(products)
        .withColumn("is_active", parse_flag("is_active"))
        .select(surrogate_key("product_id").alias("product_key"), "*")
    )


def build_fact_order_items(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one fact row per raw order line, joined to its raw order and the product dimension."""
    order_keys = current_records(orders).select(
        "order_id",
        surrogate_key("order_id").alias("order_key"),
        "customer_id",
        "order_date",
        "order_status",
    )
    product_keys = products.select("product_id", "product_key", "cost_price")
    lines = current_records(items)
    for key, lookup in (("order_id", order_keys), ("product_id", product_keys)):
        lines = lookup_join(
            lines, key, lookup, hot=find_hot_keys(items, key), spread_by="order_item_id"
        )
    return lines.withColumn(
        "order_item_key", surrogate_key("order_item_id")
    ).selectExpr(
        "order_item_key",
        "order_item_id",
        "order_key",
        "order_id",
        "product_key",
        "product_id",
        "customer_id",
        "order_date",
        "order_status",
        "quantity",
        "unit_price",
        "discount_pct",
        "line_total",
        "cost_price",
    )

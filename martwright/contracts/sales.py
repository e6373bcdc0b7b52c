"""Data contracts for each layer of the sales warehouse."""

from martwright.contracts.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Positive,
    PositiveText,
    Relationship,
    Rule,
    Unique,
    WellFormed,
)
from martwright.contracts.runner import Contract
from martwright.sources.schemas import CHANNELS, ORDER_STATUSES, SEGMENTS, TIERS


def required(columns: str) -> list[NotNull]:
    """Build a `NotNull` check for each space-separated column name."""
    return [NotNull(column) for column in columns.split()]


def filter_checks_by_type(check_type: type[Check], contract: Contract) -> Contract:
    """Return a contract containing only the checks of the given type."""
    return {
        table: [c for c in checks if isinstance(c, check_type)]
        for table, checks in contract.items()
    }


ORDER_NOT_NULL_CHECKS = required(
    "order_id customer_id order_date order_status channel total_amount created_at updated_at"
)
ACCEPTED_STATUS_CHECK = AcceptedValues("order_status", ORDER_STATUSES)
ACCEPTED_CHANNEL_CHECK = AcceptedValues("channel", CHANNELS)

SOURCE_CONTRACT: Contract = {
    "raw_orders": [
        *ORDER_NOT_NULL_CHECKS,
        Unique("order_id"),
        ACCEPTED_STATUS_CHECK,
        ACCEPTED_CHANNEL_CHECK,
    ],
    "raw_customers": [
        *required(
            "customer_id first_name last_name email segment tier created_at updated_at"
        ),
        Unique("customer_id"),
        Unique("email"),
        AcceptedValues("segment", SEGMENTS),
        AcceptedValues("tier", TIERS),
    ],
}

_ORDER_MODEL_CHECKS = [
    *required(
        "order_id customer_id order_date order_status order_channel order_amount"
    ),
    *required("created_at updated_at"),
    Unique("order_id"),
    ACCEPTED_STATUS_CHECK,
    AcceptedValues("order_channel", CHANNELS),
]

_CUSTOMER_MODEL_CHECKS = [
    *required("customer_id first_name last_name email customer_segment customer_tier"),
    *required("created_at updated_at"),
    Unique("customer_id"),
    Unique("email"),
    AcceptedValues("customer_segment", SEGMENTS),
    AcceptedValues("customer_tier", TIERS),
]

STAGING_CONTRACT: Contract = {
    "stg_orders": _ORDER_MODEL_CHECKS,
    "stg_customers": [*_CUSTOMER_MODEL_CHECKS, NotNull("full_name")],
}

MART_CONTRACT: Contract = {
    "dim_customers": [
        *_CUSTOMER_MODEL_CHECKS,
        *required("customer_key scd_valid_from scd_id"),
        Unique("customer_key"),
        Unique("scd_id"),
    ],
    "fact_orders": [
        *_ORDER_MODEL_CHECKS,
        *required("order_key customer_key"),
        Unique("order_key"),
        Relationship("customer_key", "dim_customers"),
        Positive("order_amount"),
    ],
}

MODEL_CONTRACT: Contract = {**STAGING_CONTRACT, **MART_CONTRACT}

CONTRACTS_BY_LAYER = {
    "source": SOURCE_CONTRACT,
    "staging": STAGING_CONTRACT,
    "marts": MART_CONTRACT,
}

PRODUCT_MART_CONTRACT: Contract = {
    "dim_products": [NotNull("product_key"), Unique("product_key")],
    "fact_order_items": [
        *required("order_item_key order_key product_key"),
        Unique("order_item_key"),
    ],
}

# Landing tables store every column as a string. Staging casts these columns to other types.
_AUDIT_TIMESTAMP_CHECKS = [
    WellFormed("created_at", "timestamp"),
    WellFormed("updated_at", "timestamp"),
]
LANDING_TYPE_CHECKS = {
    "bronze_orders": [
        WellFormed("order_date", "date"),
        *_AUDIT_TIMESTAMP_CHECKS,
        WellFormed("total_amount", "decimal"),
    ],
    "bronze_customers": _AUDIT_TIMESTAMP_CHECKS,
}

# Row-level checks that can run on landed orders before their string columns are cast.
LANDED_ORDER_CHECKS = (
    *ORDER_NOT_NULL_CHECKS,
    ACCEPTED_STATUS_CHECK,
    ACCEPTED_CHANNEL_CHECK,
    *LANDING_TYPE_CHECKS["bronze_orders"],
    PositiveText("total_amount"),
)

# The checks below are non-blocking audits: they inform the data producer but do not fail a run.
FOREIGN_KEYS: Contract = {
    "raw_orders": [
        Relationship("customer_id", "raw_customers"),
        Relationship("order_status", "order_status_codes"),
    ],
    "raw_order_items": [
        Relationship("order_id", "raw_orders"),
        Relationship("product_id", "raw_products"),
    ],
}

POSITIVE_AMOUNTS: Contract = {
    "raw_orders": [Positive("total_amount")],
    "raw_order_items": [Positive("unit_price"), Positive("line_total")],
    "raw_products": [Positive("unit_price"), Positive("cost_price")],
}

_UPDATED_BEFORE_CREATED = Rule(
    "updated_at",
    "updated_before_created",
    "updated_at < created_at",
    also_needs=("created_at",),
)

BUSINESS_RULES: Contract = {
    "raw_orders": [
        _UPDATED_BEFORE_CREATED,
        Rule(
            "order_date",
            "date_differs_from_created",
            "order_date != CAST(created_at AS DATE)",
            also_needs=("created_at",),
        ),
    ],
    "raw_customers": [_UPDATED_BEFORE_CREATED],
    "raw_order_items": [
        Rule(
            "line_total",
            "line_total_mismatch",
            "line_total != quantity * unit_price",
            also_needs=("quantity", "unit_price"),
        ),
        Rule(
            "discount_pct",
            "discount_out_of_range",
            "discount_pct NOT BETWEEN 0 AND 100",
        ),
    ],
    "raw_products": [
        Rule(
            "unit_price",
            "priced_below_cost",
            "unit_price < cost_price",
            also_needs=("cost_price",),
        )
    ],
}

ORDER_QUARANTINE_REASONS = {
    "missing_value": ORDER_NOT_NULL_CHECKS,
    "repeated_id": [Unique("order_id")],
    "bad_status": [ACCEPTED_STATUS_CHECK],
    "bad_channel": [ACCEPTED_CHANNEL_CHECK],
    "not_positive": [Positive("total_amount")],
    "unknown_customer": [Relationship("customer_id", "raw_customers")],
}

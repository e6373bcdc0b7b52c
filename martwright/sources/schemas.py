"""Declared schemas for all sources. The first column of a raw table is its natural key."""

from collections.abc import Mapping

TEXT = "string"
TIME = "timestamp_ntz"
AMOUNT = "decimal(12,2)"

ORDERS = {
    "order_id": TEXT,
    "customer_id": TEXT,
    "order_date": "date",
    "order_status": TEXT,
    "channel": TEXT,
    "shipping_city": TEXT,
    "shipping_state": TEXT,
    "shipping_country": TEXT,
    "created_at": TIME,
    "updated_at": TIME,
    "total_amount": AMOUNT,
}

CUSTOMERS = {
    "customer_id": TEXT,
    "first_name": TEXT,
    "last_name": TEXT,
    "email": TEXT,
    "phone": TEXT,
    "segment": TEXT,
    "tier": TEXT,
    "city": TEXT,
    "state": TEXT,
    "country": TEXT,
    "created_at": TIME,
    "updated_at": TIME,
}

ORDER_ITEMS = {
    "order_item_id": TEXT,
    "order_id": TEXT,
    "product_id": TEXT,
    "quantity": "int",
    "unit_price": AMOUNT,
    "discount_pct": AMOUNT,
    "line_total": AMOUNT,
}

PRODUCTS = {
    "product_id": TEXT,
    "product_name": TEXT,
    "category": TEXT,
    "subcategory": TEXT,
    "brand": TEXT,
    "unit_price": AMOUNT,
    "cost_price": AMOUNT,
    "weight_kg": AMOUNT,
    "is_active": TEXT,
    "created_at": TIME,
}

STATUS_CODES = {
    "order_status": TEXT,
    "status_description": TEXT,
    "is_terminal_state": "boolean",
    "sort_order": "int",
}

# Audit columns added to every row by the file ingestion job.
AUDIT = {
    "_ingest_timestamp": TIME,
    "_source_file": TEXT,
    "_batch_id": TEXT,
    "ingest_date": TEXT,
}

SCHEMAS = {
    "raw_orders": ORDERS,
    "raw_customers": CUSTOMERS,
    "raw_order_items": ORDER_ITEMS,
    "raw_products": PRODUCTS,
    "order_extracts": {**ORDERS, "extracted_at": TIME},
    "customer_extracts": {**CUSTOMERS, "extracted_at": TIME},
    "bronze_orders": {**dict.fromkeys(ORDERS, TEXT), **AUDIT},
    "bronze_customers": {**dict.fromkeys(CUSTOMERS, TEXT), **AUDIT},
    "csv_drops": {"file_path": TEXT, "landed_at": TIME, "csv_text": TEXT},
    "order_status_codes": STATUS_CODES,
}

RAW_TABLES = ("raw_orders", "raw_customers", "raw_order_items", "raw_products")
LANDING_TABLES = ("bronze_orders", "bronze_customers")

# Accepted values. Statuses are in lifecycle order, and tiers are in ascending order.
ORDER_STATUSES = ("pending", "confirmed", "shipped", "delivered", "cancelled")
CHANNELS = ("web", "mobile", "store", "api")
SEGMENTS = ("B2B", "B2C")
TIERS = ("Bronze", "Silver", "Gold", "Platinum")


def ddl(schema: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def key_of(source: str) -> str:
    """Return the natural key column of a source."""
    return next(iter(SCHEMAS[source]))

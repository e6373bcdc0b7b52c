"""Synthetic raw tables that satisfy the source contract, for new environments and load tests.

Row `i` depends only on `i`, so tables of any size are generated in parallel without a shuffle.
Pass `first` to resume generation from that row number.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, get, lit

from martwright.functions import zero_pad
from martwright.sources.schemas import (
    CHANNELS,
    ORDER_STATUSES,
    SCHEMAS,
    SEGMENTS,
    TIERS,
)

# Dates wrap after ten years. Amounts that scale with the row number use a decimal type wide enough
# for any 64-bit row number.
DAYS = 3650
WIDE_AMOUNT = "decimal(24,2)"


def _generate(
    spark: SparkSession,
    source: str,
    numbers: range,
    columns: Mapping[str, Column],
    **amount_exprs: str,
) -> DataFrame:
    typed_columns = {
        name: value.cast(SCHEMAS[source][name]) for name, value in columns.items()
    }
    typed_columns |= {
        name: expr(sql).cast(WIDE_AMOUNT) for name, sql in amount_exprs.items()
    }
    df = spark.range(numbers.start - 1, numbers.stop - 1).selectExpr("id + 1 AS i")
    return df.select([typed_columns[name].alias(name) for name in SCHEMAS[source]])


def _format_id(prefix: str, number_sql: str, width: int) -> Column:
    return concat(lit(prefix), zero_pad(expr(number_sql), width))


def _cycle(values: Sequence[str]) -> Column:
    return get(lit(list(values)), expr(f"CAST(i % {len(values)} AS INT)"))


def _days_after(start_date: str, days_sql: str = "i", period: int = DAYS) -> Column:
    return expr(f"date_add(DATE '{start_date}', CAST(({days_sql}) % {period} AS INT))")


def _customer_id(number_sql: str) -> Column:
    return _format_id("CUST-", number_sql, 5)


def _product_id(number_sql: str) -> Column:
    return _format_id("PROD-", number_sql, 4)


def _order_id() -> Column:
    return _format_id("ORD-", "i", 6)


def customers(
    spark: SparkSession, count: int = 20, period: int = DAYS, first: int = 1
) -> DataFrame:
    """Generate customers that cycle through all segments and tiers, and through `period` days."""
    columns = {
        "customer_id": _customer_id("i"),
        "first_name": expr("concat('First', i)"),
        "last_name": expr("concat('Last', i)"),
        "email": expr("concat('cust-', i, '@example.com')"),
        "phone": _format_id("+1-555-000-", "i", 4),
        "segment": _cycle(SEGMENTS),
        "tier": _cycle(TIERS),
        "city": expr("concat('City', i)"),
        "state": lit("CA"),
        "country": lit("US"),
        "created_at": _days_after("2024-01-01", period=period),
        "updated_at": _days_after("2024-06-01", period=period),
    }
    return _generate(spark, "raw_customers", range(first, count + 1), columns)


def orders(
    spark: SparkSession, count: int = 50, customer_count: int = 20, first: int = 1
) -> DataFrame:
    """Generate orders that cycle through all statuses, channels and generated customers."""
    order_date = _days_after("2024-01-01")
    columns = {
        "order_id": _order_id(),
        "customer_id": _customer_id(f"i % {max(customer_count, 1)} + 1"),
        "order_date": order_date,
        "order_status": _cycle(ORDER_STATUSES),
        "channel": _cycle(CHANNELS),
        "shipping_city": expr("concat('City', i)"),
        "shipping_state": lit("CA"),
        "shipping_country": lit("US"),
        "created_at": order_date,
        "updated_at": order_date,
    }
    amounts = {"total_amount": "100 + 10.5 * i"}
    return _generate(spark, "raw_orders", range(first, count + 1), columns, **amounts)


def order_items(
    spark: SparkSession, count: int = 50, product_count: int = 10, first: int = 1
) -> DataFrame:
    """Generate one item per order, cycling through the generated products."""
    quantity, price = "(i % 5 + 1)", "(50 + 5.0 * i)"
    columns = {
        "order_item_id": _format_id("ITEM-", "i", 7),
        "order_id": _order_id(),
        "product_id": _product_id(f"i % {max(product_count, 1)} + 1"),
        "quantity": expr(quantity),
        "discount_pct": lit(0),
    }
    amounts = {"unit_price": price, "line_total": f"int{quantity} * {price}"}
    return _generate(
        spark, "raw_order_items", range(first, count + 1), columns, **amounts
    )


def products(spark: SparkSession, count: int = 10, first: int = 1) -> DataFrame:
    """Generate products in three categories, with every tenth product inactive."""
    columns = {
        "product_id": _product_id("i"),
        "product_name": expr("concat('Product ', i)"),
        "category": expr("concat('Category', i % 3)"),
        "subcategory": expr("concat('Sub', i % 5)"),
        "brand": expr("concat('Brand', i % 4)"),
        "is_active": expr("IF(i % 10 = 0, 'False', 'True')"),
        "created_at": _days_after("2020-01-01", f"30 * (i % {DAYS})"),
    }
    amounts = {
        "unit_price": "50 + 10.0 * i",
        "cost_price": "20 + 4.0 * i",
        "weight_kg": "1 + 0.5 * i",
    }
    return _generate(spark, "raw_products", range(first, count + 1), columns, **amounts)

"""Infer each column's type from all values across a table's CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.functions.text import DATE_PATTERN, TIME_PATTERN

# One bit flag per type, narrowest first. A column's mask is the bitwise AND of its values' masks.
BOOLEAN = 1
BIGINT = 2
DECIMAL = 4
DATE = 8
TIMESTAMP = 16

_IS_VALID_DATE = "try_cast(value AS DATE) IS NOT NULL"
_CANDIDATE_TYPES_MASK = rf"""
    CASE WHEN value IS NULL THEN NULL
         WHEN value RLIKE r'(?i)\A(true|false)\z' THEN {BOOLEAN}
         WHEN value RLIKE r'\A[+-]?[0-9]{{1,18}}\z' THEN {BIGINT | DECIMAL}
         WHEN value RLIKE r'\A[+-]?[0-9]{{1,18}}\.[0-9]{{1,18}}\z' THEN {DECIMAL}
         WHEN value RLIKE r'\A{DATE_PATTERN}\z' AND {_IS_VALID_DATE} THEN {DATE | TIMESTAMP}
         WHEN value RLIKE r'\A{TIME_PATTERN}\z' AND {_IS_VALID_DATE} THEN {TIMESTAMP}
         ELSE 0 END"""

_NARROWEST_TYPE = f"""
    CASE WHEN types & {BOOLEAN} > 0 THEN 'boolean'
         WHEN types & {BIGINT} > 0 THEN 'bigint'
         WHEN types & {DECIMAL} > 0 THEN 'decimal'
         WHEN types & {DATE} > 0 THEN 'date'
         WHEN types & {TIMESTAMP} > 0 THEN 'timestamp'
         ELSE 'string' END"""

_LOSSLESS_TYPE = """
    CASE WHEN inferred_type IN ('bigint', 'decimal') AND is_code THEN 'string'
         WHEN inferred_type = 'decimal' THEN concat('decimal(', 18 + scale, ',', scale, ')')
         WHEN inferred_type = 'timestamp' THEN 'timestamp_ntz'
         ELSE inferred_type END"""


def infer_types(records: DataFrame) -> DataFrame:
    """Return `inferred_type`, `value_count` and `storage_type` per `table_name` and `column_name`.

    `inferred_type` is the narrowest type that fits all values. `storage_type` is the Spark type
    that stores them losslessly, so numbers with a leading zero or plus sign, such as postal codes
    and phone numbers, remain strings.
    """
    is_numeric = f"types & {DECIMAL} > 0"
    return (
        records.selectExpr(
            "table_name", "header", "IF(is_accepted, fields, array()) AS fields"
        )
        .selectExpr(
            "table_name", "inline(arrays_zip(header, fields)) AS (column_name, field)"
        )
        .withColumn("value", expr("nullif(field, '')"))
        .withColumn("types", expr(_CANDIDATE_TYPES_MASK))
        .groupBy("table_name", "column_name")
        .agg(
            expr("count(value) AS value_count"),
            expr("bit_and(types) AS types"),
            expr(
                f"max(IF(types = {DECIMAL}, length(value) - instr(value, '.'), 0)) AS scale"
            ),
            expr(
                rf"bool_or({is_numeric} AND value RLIKE r'\A(\+|-?0[0-9])') AS is_code"
            ),
        )
        .withColumn("inferred_type", expr(_NARROWEST_TYPE))
        .withColumn("storage_type", expr(_LOSSLESS_TYPE))
        .select(
            "table_name", "column_name", "inferred_type", "value_count", "storage_type"
        )
    )

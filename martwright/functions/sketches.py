"""Sketch aggregates that summarize a column in a fixed amount of memory."""

from martwright.functions.names import quoted

# 2^14 registers take 16 kB and give a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def distinct_sketch_sql(column: str) -> str:
    """Build the SQL for a mergeable HyperLogLog sketch of a column's non-null values.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    column_sql = quoted(column)
    return f"hll_sketch_agg(IF({column_sql} IS NULL, NULL, xxhash64({column_sql})), {HLL_PRECISION_BITS})"

"""Skew-aware joins and window functions.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
never splits a window. These operators detect hot keys first and distribute only those keys across
multiple tasks. Hot key detection affects partitioning only, never the results.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lag, lead, lit, when

from martwright.functions import as_list, epoch_micros, quoted, struct_of
from martwright.functions.names import Names

# Hot key hash -> number of splits for that key's rows.
HotKeys = Mapping[int, int]

MIN_HOT_ROWS = 50
# Enough counters per task to keep the sketch error to a fraction of the hot key threshold.
COUNTERS_PER_TASK = 32
MIN_COUNTERS, MAX_COUNTERS = 1024, 1_000_000
SKETCH_SHARDS = 32
# Splits are hash partitioned, so each must be much smaller than a task to balance the load.
PIECES_PER_TASK = 16
SLICE_MICROS = 3_600_000_000


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, columns))})"


def find_hot_keys(rows: DataFrame, keys: Names) -> HotKeys:
    """Find the keys, including null, whose row count exceeds half an average shuffle partition.

    Scans the key columns once and shuffles only frequency sketches. At most two keys per task can
    be hot, so sketch size scales with the number of tasks rather than the number of rows.
    """
    num_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    capacity = min(max(num_tasks * COUNTERS_PER_TASK, MIN_COUNTERS), MAX_COUNTERS)
    shard_stats = (
        rows.selectExpr(
            f"{_hash_sql(as_list(keys))} AS key",
            f"spark_partition_id() % {SKETCH_SHARDS} AS shard",
        )
        .groupBy("shard")
        .agg(
            F.count("*"),
            expr(f"approx_top_k(key, {min(4 * num_tasks, capacity)}, {capacity})"),
        )
        .collect()
    )
    key_counts: Counter[int] = Counter()
    for _, _, top_keys in shard_stats:
        key_counts.update(dict(top_keys))
    row_count = sum(shard_size for _, shard_size, _ in shard_stats)
    hot_threshold = max(row_count / (2 * num_tasks), MIN_HOT_ROWS)
    return {
        key_hash: math.ceil(count / row_count * num_tasks * PIECES_PER_TASK)
        for key_hash, count in key_counts.items()
        if count > hot_threshold
    }


def _split_count_sql(keys: Sequence[str], hot: HotKeys) -> str:
    """Build SQL for a key's split count, rounded up to a power of two to limit the IN lookups."""
    hashes_by_split_count = defaultdict(list)
    for key_hash, split_count in sorted(hot.items()):
        hashes_by_split_count[1 << (split_count - 1).bit_length()].append(
            f"{key_hash}L"
        )
    when_clauses = " ".join(
        f"WHEN {_hash_sql(keys)} IN ({', '.join(hashes)}) THEN {split_count}"
        for split_count, hashes in hashes_by_split_count.items()
    )
    return f"CASE {when_clauses} ELSE 1 END"


def lookup_join(
    rows: DataFrame,
    keys: Names,
    *lookups: DataFrame,
    how: str = "left",
    hot: HotKeys | None = None,
    spread_by: Names | None = None,
) -> DataFrame:
    """Equi-join `rows` to each lookup, with the same result as `rows.join(lookup, keys, how)`.

    Hot keys are salted, and only their lookup rows are replicated, once per salt value.
    `rows` is shuffled once for all lookups, or not at all if the lookups are small enough for
    Spark to broadcast.

    The salt is a hash of the row and its input partition ID, so it distributes exact duplicates
    and is deterministic across task retries. If some columns identify the rows, pass them as
    `spread_by` so that later filters and projections can still be pushed down to the scan.

    Pass `hot`, computed from the source table, when `rows` is expensive to evaluate twice.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    keys = as_list(keys)
    hot = find_hot_keys(rows, keys) if hot is None else hot
    input_columns = rows.columns
    if hot:
        splits_sql = _split_count_sql(keys, hot)
        row_hash_sql = f"xxhash64({_hash_sql(input_columns)}, spark_partition_id())"
        salt_hash_sql = _hash_sql(as_list(spread_by)) if spread_by else row_hash_sql
        rows = rows.selectExpr(
            "*", f"CAST(pmod({salt_hash_sql}, {splits_sql}) AS INT) AS _salt"
        )
        explode_salts_sql = f"explode(sequence(0, {splits_sql} - 1)) AS _salt"
        lookups = tuple(lookup.selectExpr("*", explode_salts_sql) for lookup in lookups)
        keys = [*keys, "_salt"]
    for lookup in lookups:
        rows = rows.join(lookup, keys, how)
    added_columns = [
        name for name in rows.columns if name not in input_columns and name != "_salt"
    ]
    return rows.selectExpr(*map(quoted, input_columns + added_columns))


def with_next_row(
    rows: DataFrame, keys: Names, order_by: Names, *, hot: HotKeys | None = None
) -> DataFrame:
    """Add a `next` struct with the `order_by` values of the key's next row, or null if none.

    The first `order_by` column must be a non-null timestamp. Hot keys are split into hourly slices
    sorted in separate tasks. Each slice gets a copy of the first row of the key's next non-empty
    slice, so that `lead` works across slice boundaries.
    """
    keys, order_by = as_list(keys), as_list(order_by)
    hot = find_hot_keys(rows, keys) if hot is None else hot
    next_row = lead(struct_of(order_by))
    if not hot:
        return rows.withColumn(
            "next", next_row.over(Window.partitionBy(*keys).orderBy(*order_by))
        )

    is_hot = expr(_hash_sql(keys)).isin(sorted(hot))
    epoch_hour = floor(epoch_micros(quoted(order_by[0])) / SLICE_MICROS)
    sliced_df = rows.withColumn("_slice", when(is_hot, epoch_hour))
    boundary_df = (
        sliced_df.filter(is_hot)
        .groupBy(*keys, "_slice")
        .agg(F.min(struct_of(order_by)).alias("_first"))
        .withColumn(
            "_slice", lag("_slice").over(Window.partitionBy(*keys).orderBy("_slice"))
        )
        .filter("_slice IS NOT NULL")
        .select(*keys, "_slice", "_first.*", lit(True).alias("_borrowed"))
    )
    return (
        sliced_df.unionByName(boundary_df, allowMissingColumns=True)
        .withColumn(
            "next",
            next_row.over(Window.partitionBy(*keys, "_slice").orderBy(*order_by)),
        )
        .filter("_borrowed IS NULL")
        .drop("_slice", "_borrowed")
    )

"""DataFrame helpers shared by the corpus operators."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    lit,
    regexp_replace,
    split,
)

from martwright.functions import struct_of
from martwright.operators.skew import lookup_join
from martwright.session import create_small_df

MAX_BROADCAST_ROWS = 500_000


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    normalised = regexp_replace(coalesce(text, lit("")), r"[\x09-\x0D]", " ")
    return array_remove(split(normalised, " "), "")


def pack_passthrough_columns(df: DataFrame, *excluded: str) -> Column:
    """Pack all columns except `excluded` into a `row` struct.

    This prevents name collisions with an operator's internal columns.
    """
    return struct_of(name for name in df.columns if name.lower() not in excluded).alias(
        "row"
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if `lookup_df` is small, and a salted join otherwise.

    The choice is based on row count, so `lookup_df` should be narrow and cheap to count.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return lookup_join(df, join_keys, lookup_df, how=how)


def with_group_position(df: DataFrame, group_column: str) -> DataFrame:
    """Add a contiguous, zero-based `position` per group without sorting or shuffling rows.

    `df` must have an integer `group_column` and the Parquet `file` and `row_index` of each row.
    Each file must belong to a single group. Only one count per file is collected to the driver,
    which is smaller than Spark's own file listing.
    """
    group_counts: Counter[int] = Counter()
    file_offsets = []
    for group_id, file, count in sorted(
        df.groupBy(group_column, "file").count().collect()
    ):
        file_offsets.append((file, group_counts[group_id]))
        group_counts[group_id] += count
    offsets_df = create_small_df(
        df.sparkSession, file_offsets, "file string, position long"
    )
    joined_df = broadcast_or_salted_join(df, offsets_df, ["file"])
    return joined_df.withColumn("position", col("position") + col("row_index"))

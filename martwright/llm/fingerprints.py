"""Document fingerprints: bottom-k sketches of hashed word shingles (Broder, 1997).

A fingerprint is a sorted `array<long>`. It is a uniform sample of the text's distinct shingles,
and sampling is consistent across texts, so fingerprints can be compared and merged. All functions
use native Spark expressions, and only `merge_fingerprints_by_key` requires a shuffle.

All functions must be given the same `size`. Estimates are exact for texts with fewer than `size`
shingles; otherwise the error is about `1 / sqrt(size)` or less. A null fingerprint is treated as
empty.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    greatest,
    lit,
    lpad,
    row_number,
    shiftrightunsigned,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from martwright.functions import as_list, quoted, struct_of
from martwright.functions.names import Names
from martwright.llm.frames import split_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
MAX_HASH = 2**63 - 1


def fingerprint(
    text: Column | str, size: int = SKETCH_SIZE, shingle_width: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's case-sensitive fingerprint from shingles of `shingle_width` words.

    A shorter text yields a single shingle of all its words. A null or blank text yields none.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(word: Column, index: Column) -> Column:
            next_words = (
                get(words, index + offset) for offset in range(1, shingle_width)
            )
            return shiftrightunsigned(xxhash64(word, *next_words), 1)

        shingle_count = greatest(F.size(words) - (shingle_width - 1), lit(1))
        return F.slice(transform(words, hash_shingle_at), 1, shingle_count)

    word_hashes = transform(split_words(text), lambda word: xxhash64(word))
    return _bottom_k_hashes(_evaluate_once(word_hashes, hash_shingles), size)


def merge_fingerprints(*sketches: Column | str, size: int = SKETCH_SIZE) -> Column:
    """Merge fingerprints into one that represents the union of their shingles.

    For chunks of one text, the result equals the full text's fingerprint if consecutive chunks
    overlap by one word less than the shingle width.
    """
    return _bottom_k_hashes(concat(*map(_coalesce_to_empty, sketches)), size)


def merge_fingerprints_by_key(
    df: DataFrame, keys: Names, column: str = "fingerprint", size: int = SKETCH_SIZE
) -> DataFrame:
    """Merge fingerprints grouped by `keys`, for example per book or per source.

    Each task emits at most `size` hashes per key, so this is safe for skewed keys.
    """
    hashes_df = df.select(
        struct_of(as_list(keys)).alias("key"),
        explode_outer(quoted(column)).alias("hash"),
    ).distinct()
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    return (
        hashes_df.withColumn("rank", rank)
        .filter(col("rank") <= size)
        .groupBy("key")
        .agg(sort_array(collect_list("hash")).alias("merged"))
        .select("key.*", col("merged").alias(column))
    )


def estimate_jaccard_similarity(
    left: Column | str, right: Column | str, size: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 if both are empty."""
    left = _coalesce_to_empty(left)
    right = _coalesce_to_empty(right)
    intersection_size = F.size(array_intersect(left, right))
    union_size = (
        _count_comparable_hashes(left, right, size)
        + _count_comparable_hashes(right, left, size)
        - intersection_size
    )
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def estimate_containment(
    query: Column | str, reference: Column | str, size: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in `query` that also occur in `reference`.

    Returns 1 if `query` is empty. The effective sample shrinks as `reference` grows relative to
    `query`, and the result is null if no comparable hashes remain.
    """
    query = _coalesce_to_empty(query)
    reference = _coalesce_to_empty(reference)
    containment = try_divide(
        F.size(array_intersect(query, reference)),
        _count_comparable_hashes(query, reference, size),
    )
    return when(F.size(query) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(sketch: Column | str, size: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles with the k-minimum values (KMV) estimator."""
    sketch = _coalesce_to_empty(sketch)
    estimate = try_divide(lit(float(MAX_HASH) * (size - 1)), get(sketch, size - 1))
    return coalesce(estimate, F.size(sketch))


def as_hex(sketch: Column | str) -> Column:
    """Encode a fingerprint as a string with 16 hexadecimal digits per hash."""
    hex_hashes = transform(
        _coalesce_to_empty(sketch), lambda value: lpad(F.hex(value), 16, "0")
    )
    return array_join(hex_hashes, "")


def _bottom_k_hashes(hashes: Column, size: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, size)


def _count_comparable_hashes(sketch: Column, other: Column, size: int) -> Column:
    """Count the hashes in `sketch` at or below the sampling threshold (k-th hash) of `other`.

    These are the hashes that `other` is guaranteed to include if they occur in its text.
    """
    threshold = coalesce(get(other, size - 1), lit(MAX_HASH))
    return _evaluate_once(
        threshold, lambda bound: F.size(F.filter(sketch, lambda hash_: hash_ <= bound))
    )


def _coalesce_to_empty(sketch: Column | str) -> Column:
    return coalesce(sketch, array().cast("array<long>"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once.

    Inside a lambda, Spark would otherwise recompute `value` for every array element.
    """
    return transform(array(value), func)[0]

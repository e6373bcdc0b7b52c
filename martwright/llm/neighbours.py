"""Exact Euclidean k-nearest-neighbour search, as a block matrix join on int8-quantized vectors.

Queries and corpus are hash-partitioned into blocks, and each block pair is a tile of bounded size.
Within a tile, one matrix product of int8 codes estimates every distance to within the two vectors'
quantization errors. Only pairs that could still be in a query's top k are recomputed in double
precision, so quantization does not reduce recall. The per-tile results are then merged with heaps.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions import quoted
from martwright.llm.tasks import Batches, iter_rows, map_to_rows
from martwright.llm.words import lengths_to_offsets, concat_ranges

BLOCK_COMPONENTS = 1 << 22
MAX_CELLS_PER_CHUNK = 1 << 20
TILES_PER_CORE = 2
MAX_QUANTIZED_VALUE = 127
# Allows for floating-point error in the distance bounds, as a fraction of a vector's norm.
ROUNDING_TOLERANCE = 1e-6


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Find up to `k` nearest corpus rows for each query, excluding rows with the query's own id.

    Returns `query_id`, a one-based `rank`, `vec_id` and the distance as `score`. Ties go to the
    smaller id. Rows are skipped if their id is null, or their vector is null, empty, all zeros or
    has a null or non-finite component. Only vectors of equal dimension are compared. Duplicate
    corpus rows are all candidates, and a duplicate query id gets one result set per distinct
    vector. Other columns are ignored.
    """
    queries, corpus = (
        _filter_valid_vectors(df, id_column, vector) for df in (queries, corpus)
    )
    query_blocks, corpus_blocks = (
        max(math.ceil((df.agg(F.sum("length")).first()[0] or 0) / block_components), 1)
        for df in (queries, corpus)
    )
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    corpus_blocks = max(corpus_blocks, math.ceil(TILES_PER_CORE * cores / query_blocks))

    tile_keys = "query_block", "corpus_block", "length"
    queries = queries.distinct().selectExpr(
        "*",
        "xxhash64(vector) AS variant",
        f"int(pmod(xxhash64(id, vector), {query_blocks})) AS query_block",
        f"explode(sequence(0, {corpus_blocks - 1})) AS corpus_block",
    )
    # Salt with the partition id to spread even exact duplicates. It is stable across task retries.
    corpus = corpus.selectExpr(
        "*",
        f"int(pmod(xxhash64(id, vector, spark_partition_id()), {corpus_blocks})) corpus_block",
    ).selectExpr("*", f"explode(sequence(0, {query_blocks - 1})) AS query_block")
    tile_results = (
        queries.groupBy(*tile_keys)
        .cogroup(corpus.groupBy(*tile_keys))
        .applyInArrow(
            lambda query_table, corpus_table: _search_tile(
                query_table, corpus_table, k
            ),
            "id long, variant long, distances array<double>, ids array<long>",
        )
    )
    return map_to_rows(
        tile_results.repartition("id", "variant").sortWithinPartitions("id", "variant"),
        partial(_merge_top_k, k),
        "query_id long, rank int, vec_id long, score double",
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return (
        df.selectExpr(
            f"bigint({quoted(id_column)}) AS id", f"{quoted(vector_column)} AS vector"
        )
        .filter("id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> abs(x) < double('infinity'))")
        .selectExpr("id", "vector", "size(vector) AS length")
    )


class Codes(NamedTuple):
    """Quantized vectors (`scales * codes`) with their squared norms and quantization errors."""

    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Codes":
        scales = np.abs(vectors).max(axis=1) / MAX_QUANTIZED_VALUE
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantized = codes * scales[:, None]
        squared_norms = np.square(dequantized).sum(axis=1)
        errors = np.linalg.norm(
            vectors - dequantized, axis=1
        ) + ROUNDING_TOLERANCE * np.sqrt(squared_norms)
        # BLAS has no integer matmul, so use a float type that holds these integer sums exactly.
        dtype = (
            np.float32
            if vectors.shape[1] * MAX_QUANTIZED_VALUE**2 < 2**24
            else np.float64
        )
        return cls(codes.astype(dtype), scales, squared_norms, errors)

    def distance_bounds(self, other: "Codes") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the distance between each pair of original vectors."""
        products = (self.codes @ other.codes.T) * self.scales[:, None] * other.scales
        distances = np.sqrt(
            np.maximum(self.squares[:, None] + other.squares - 2 * products, 0)
        )
        errors = self.errors[:, None] + other.errors
        return distances - errors, distances + errors


def _search_tile(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
    if queries.num_rows and corpus.num_rows:
        results += _find_top_k(*_unpack_vectors(queries), *_unpack_vectors(corpus), k)
    counts, distances, ids = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "id": queries["id"][: len(counts)],
            "variant": queries["variant"][: len(counts)],
            "distances": pa.ListArray.from_arrays(
                lengths_to_offsets(counts), distances
            ),
            "ids": pa.ListArray.from_arrays(lengths_to_offsets(counts), ids),
        }
    )


def _unpack_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = (
        table["vector"].combine_chunks().flatten().cast(pa.float64()).to_numpy()
    )
    return table["id"].to_numpy(), components.reshape(table.num_rows, -1)


def _find_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    corpus_ids: np.ndarray,
    corpus: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield per-query neighbour counts and ranked distances and ids for each chunk of queries."""
    corpus_codes = Codes.of(corpus)
    kth = min(k, len(corpus_ids)) - 1
    chunk_size = max(MAX_CELLS_PER_CHUNK // len(corpus_ids), 1)
    for start in range(0, len(queries), chunk_size):
        query_chunk = queries[start : start + chunk_size]
        lower_bounds, upper_bounds = Codes.of(query_chunk).distance_bounds(corpus_codes)
        is_self_match = query_ids[start : start + chunk_size, None] == corpus_ids
        upper_bounds[is_self_match] = np.inf
        is_pruned = lower_bounds > np.partition(upper_bounds, kth, axis=1)[:, [kth]]
        query_idx, corpus_idx = np.nonzero(~is_pruned & ~is_self_match)

        distances = np.empty(len(corpus_idx))
        max_pairs = max(MAX_CELLS_PER_CHUNK // corpus.shape[1], 1)
        for pairs in (
            slice(i, i + max_pairs) for i in range(0, len(corpus_idx), max_pairs)
        ):
            squared_diffs = np.square(
                query_chunk[query_idx[pairs]] - corpus[corpus_idx[pairs]]
            )
            # Sum left to right so a pair gets the same floating-point distance in every tile.
            distances[pairs] = np.sqrt(np.cumsum(squared_diffs, axis=1)[:, -1])
        candidate_counts = np.bincount(query_idx, minlength=len(query_chunk))
        counts = np.minimum(candidate_counts, k)
        top_k = np.lexsort((corpus_ids[corpus_idx], distances, query_idx))[
            concat_ranges(lengths_to_offsets(candidate_counts)[:-1], counts)
        ]
        yield counts, distances[top_k], corpus_ids[corpus_idx[top_k]]


def _merge_top_k(k: int, batches: Batches) -> Iterator[tuple]:
    for (query_id, _), tile_results in groupby(
        iter_rows(batches), itemgetter("id", "variant")
    ):
        candidates = (
            pair for row in tile_results for pair in zip(row["distances"], row["ids"])
        )
        for rank, (distance, neighbour_id) in enumerate(
            heapq.nsmallest(k, candidates), start=1
        ):
            yield query_id, rank, neighbour_id, distance

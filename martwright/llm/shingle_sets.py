"""Task-local operations on shingle sets: similarity sketching and exact comparison."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa

from martwright.llm.words import GOLDEN_GAMMA, Words, hash_pairs, mix64

ShingleSets = Sequence[np.ndarray]

BAND_ROWS = 6
_EMPTY_BIN = np.iinfo(np.uint64).max
_HASHES_PER_CHUNK = 1 << 15
# Shingles in at most this many texts are counted pairwise; the rest use a matrix product.
_RARE_SHINGLE_THRESHOLD = 8
_COLUMNS_PER_CHUNK = 2048


def build_hashed_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's shingles as 64-bit hashes that are consistent across tasks."""
    words = Words.of(texts)
    return words.shingle_sets(words.grams(words.hashes, width), width)


def build_exact_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's shingles as collision-free IDs, comparable only within this call."""

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(left << 32 | right).dictionary_encode()
        return pairs.indices.to_numpy().astype(np.int64)

    words = Words.of(texts)
    word_ids = words.encoded().indices.to_numpy().astype(np.int64) + 1
    return words.shingle_sets(words.grams(word_ids, width, encode_pairs), width)


def compute_similarity_sketches(sets: ShingleSets, num_bins: int) -> np.ndarray:
    """Compute fast similarity sketches (Dahlgaard, Knudsen and Thorup, FOCS 2017), one row per set.

    Each round hashes every element to a bin, which keeps the minimum hash of the earliest round.
    Round `num_bins + j` sends all elements to bin `j`, so a non-empty set always fills every bin,
    and stops early once it has. Two sketches match in a bin with probability equal to their sets'
    Jaccard similarity, and the number of matching bins satisfies Chernoff bounds.
    """
    sketches = np.full((len(sets), num_bins), _EMPTY_BIN)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    start_round = 0
    while len(elements):
        end_round = min(
            start_round + max(_HASHES_PER_CHUNK // len(elements), 1), 2 * num_bins
        )
        rounds = np.arange(start_round, end_round, dtype=np.uint64)[:, None]
        hashes = mix64(elements + rounds * GOLDEN_GAMMA)
        bin_idx = np.where(
            rounds < num_bins, (hashes >> 32) * num_bins >> 32, rounds % num_bins
        )
        flat_idx = set_ids * num_bins + bin_idx.view(np.int64)
        values = rounds << 32 | hashes & 0xFFFFFFFF
        np.minimum.at(sketches.reshape(-1), flat_idx.ravel(), values.ravel())
        is_active = (sketches.max(axis=1) == _EMPTY_BIN)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        start_round = end_round
    return sketches


def required_band_count(threshold: float, miss_rate: float) -> int:
    """Return the LSH band count that caps the false negative rate at `miss_rate` for `threshold`."""
    if threshold == 1:
        return 1
    return math.ceil(math.log(miss_rate) / math.log1p(-(threshold**BAND_ROWS)))


def compute_band_keys(sets: ShingleSets, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of each set's sketch."""
    band_rows = compute_similarity_sketches(sets, num_bands * BAND_ROWS).reshape(
        len(sets), BAND_ROWS, num_bands
    )
    return reduce(
        hash_pairs, band_rows.swapaxes(0, 1), np.arange(num_bands, dtype=np.uint64)
    )


def intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Return pairwise intersection sizes for sets of small integer IDs. Ignore the diagonal."""
    n = len(sets)
    set_ids = np.repeat(np.arange(n), [len(shingles) for shingles in sets])
    elements, set_ids = np.divmod(np.sort(np.concatenate(sets) * n + set_ids), n)
    counts = np.diff(np.flatnonzero(np.diff(elements, prepend=-1, append=-1)))
    doc_freqs = np.repeat(counts, counts)

    is_rare = (doc_freqs > 1) & (doc_freqs <= _RARE_SHINGLE_THRESHOLD)
    rare_elements, row_idx = elements[is_rare], set_ids[is_rare]
    pairs = [
        (row_idx[:-d] * n + row_idx[d:])[rare_elements[:-d] == rare_elements[d:]]
        for d in range(1, _RARE_SHINGLE_THRESHOLD)
    ]
    intersections = np.bincount(np.concatenate(pairs), minlength=n * n).reshape(n, n)
    intersections = intersections + intersections.T

    counts, row_idx = (
        counts[counts > _RARE_SHINGLE_THRESHOLD],
        set_ids[doc_freqs > _RARE_SHINGLE_THRESHOLD],
    )
    col_idx = np.repeat(np.arange(len(counts)), counts)
    for start in range(0, len(counts), _COLUMNS_PER_CHUNK):
        chunk = slice(*np.searchsorted(col_idx, [start, start + _COLUMNS_PER_CHUNK]))
        incidence = np.zeros(
            (n, min(_COLUMNS_PER_CHUNK, len(counts) - start)), np.float32
        )
        incidence[row_idx[chunk], col_idx[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def find_component_roots(sets: ShingleSets, threshold: Fraction) -> np.ndarray:
    """Return the lowest index in each set's connected component (edges: Jaccard >= `threshold`)."""
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = intersection_sizes(sets)
    unions = sizes[:, None] + sizes - intersections
    adjacency = intersections * threshold.denominator >= unions * threshold.numerator
    np.fill_diagonal(adjacency, False)
    roots = np.arange(len(sets))
    is_unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(is_unvisited):
        frontier = [root] if is_unvisited[root] else []
        while len(frontier):
            roots[frontier], is_unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & is_unvisited)
    return roots

"""A cache of per-word results that each worker reuses across tasks."""

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.words import Words, to_binary_column, get_bytes_and_offsets

# Enough for about two million words and their token IDs.
MAX_BYTES = 100 << 20


class WordCache:
    """Memoize `compute`, which maps a column of words to a binary column.

    Words are looked up by hash and then compared, so collisions affect speed but not correctness.
    The cache is cleared once it exceeds `max_bytes`.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = MAX_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._clear()

    def _clear(self) -> None:
        # Entry 0 is an empty sentinel with the maximum hash, so every search stays in bounds.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._entries = np.zeros(1, np.int32)
        self._words, self._values = _BinaryColumnBuffer(), _BinaryColumnBuffer()

    @property
    def nbytes(self) -> int:
        return sum(
            buffer.nbytes
            for buffer in (self._hashes, self._entries, self._words, self._values)
        )

    def values_of(self, words: pa.Array) -> pa.Array:
        """Return the value for each word. Words must be distinct and contain no whitespace."""
        if self.nbytes > self._max_bytes:
            self._clear()
        hashes = Words.of(words, lower=False).hashes
        order = np.argsort(hashes)
        positions = np.empty_like(order)
        positions[order] = np.searchsorted(self._hashes, hashes[order])
        entries = self._entries[positions]
        is_miss = pc.not_equal(self._words.take(entries), words).to_numpy(
            zero_copy_only=False
        )
        miss_idx = order[is_miss[order]]

        new_words = words.take(miss_idx)
        self._values.extend(self._compute(new_words))
        self._words.extend(new_words)
        entries[miss_idx] = len(self._entries) + np.arange(len(miss_idx))
        self._hashes = np.insert(self._hashes, positions[miss_idx], hashes[miss_idx])
        self._entries = np.insert(self._entries, positions[miss_idx], entries[miss_idx])
        return self._values.take(entries)


class _BinaryColumnBuffer:
    """Contiguous byte string storage that uses a sixth of a dict's memory. Entry 0 is empty."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("q", [0, 0])

    @property
    def nbytes(self) -> int:
        return len(self._data) + self._offsets.itemsize * len(self._offsets)

    def extend(self, values: pa.Array) -> None:
        data, offsets = get_bytes_and_offsets(values)
        self._offsets.frombytes((offsets[1:] + len(self._data)).tobytes())
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        return to_binary_column(self._data, self._offsets).take(indices)

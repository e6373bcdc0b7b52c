"""Vectorised tokenisation and word hashing for batches of texts, using NumPy."""

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

WHITE_SPACE = " \t\n\x0b\x0c\r"


def build_byte_class_table(*groups: str) -> bytes:
    """Build a lookup table from byte to group index. Ungrouped bytes map to `len(groups)`."""
    class_ids = {
        ord(char): class_id for class_id, group in enumerate(groups) for char in group
    }
    return bytes(class_ids.get(byte, len(groups)) for byte in range(256))


# A word is a maximal run of bytes of the same class. Class 0 bytes are delimiters.
SPLIT_ON_WHITESPACE = build_byte_class_table(WHITE_SPACE)
SPLIT_DROP_PUNCTUATION = build_byte_class_table(WHITE_SPACE + string.punctuation)
SPLIT_KEEP_PUNCTUATION = build_byte_class_table(WHITE_SPACE, string.punctuation)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * GOLDEN_GAMMA + second)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` and `offsets` without copying `data`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts.

    Word `w` is `data[starts[w]:ends[w]]`; text `t` contains words `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        class_table: bytes = SPLIT_ON_WHITESPACE,
        *,
        lower: bool = True
    ) -> "Words":
        """Tokenise texts into words. `lower` lowercases ASCII letters only."""
        data, offsets = get_bytes_and_offsets(texts)
        content = data.tobytes()
        byte_classes = np.frombuffer(content.translate(class_table), np.uint8)
        if class_table != SPLIT_ON_WHITESPACE:
            byte_classes = byte_classes.copy()
            byte_classes[_find_multibyte_punctuation(data)] = class_table[ord(".")]
        is_boundary = np.empty(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[offsets] = True
        in_word = byte_classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        # Pad the buffer: hashing reads eight bytes at a time and may read past the last word.
        padded = (content.lower() if lower else content) + bytes(8)
        return cls(
            np.frombuffer(padded, np.uint8),
            starts,
            ends,
            np.searchsorted(starts, offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, deterministic across processes."""
        lengths = self.ends - self.starts
        hashes = mix64(self._heads) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunks)
        chunk_idx = concat_ranges(1, extra_chunks)
        chunks = self._eight_bytes(
            self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx]
        )
        np.add.at(
            hashes, word_idx, hash_pairs(mix64(chunks), chunk_idx.view(np.uint64))
        )
        return mix64(hashes)

    def stems(self, prefix_length: int) -> np.ndarray:
        """Approximate stemming by hashing each word's first `prefix_length` bytes (at most 8)."""
        prefixes = self._heads & _LOW_BYTE_MASKS[prefix_length]
        return mix64(prefixes ^ mix64(np.array([prefix_length], np.uint64)))

    @cached_property
    def _heads(self) -> np.ndarray:
        return self._eight_bytes(self.starts, self.ends)

    def _eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]

    def encoded(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded binary array."""
        offsets = np.concatenate(
            ([0], np.column_stack((self.starts, self.ends)).ravel())
        )
        gaps_and_words = to_binary_column(self.data, offsets)
        return gaps_and_words.take(np.arange(1, len(offsets), 2)).dictionary_encode()

    def ahead(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value `offset` words ahead of each word, or 0 past the end of its text."""
        shifted = np.roll(values, -offset)
        pad_lengths = np.minimum(self.counts, offset)
        shifted[concat_ranges(self.bounds[1:] - pad_lengths, pad_lengths)] = 0
        return shifted

    def grams(
        self,
        values: np.ndarray,
        ngram_size: int,
        combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = hash_pairs,
    ) -> np.ndarray:
        """Reduce the values of the n-gram starting at each word to one value using `combine`."""
        ngrams = values
        for offset in range(1, ngram_size):
            ngrams = combine(ngrams, self.ahead(values, offset))
        return ngrams

    def shingle_sets(self, ngrams: np.ndarray, ngram_size: int) -> list[np.ndarray]:
        """Return the sorted, distinct shingles (word n-grams) of each text.

        A text shorter than `ngram_size` has one shingle covering all its words. A text with no
        words has none.
        """
        counts = np.minimum(self.counts, np.maximum(self.counts - ngram_size + 1, 1))
        return [
            _distinct(ngrams[start : start + n])
            for start, n in zip(self.bounds, counts)
        ]


def _find_multibyte_punctuation(data: np.ndarray) -> np.ndarray:
    """Return the byte indices of U+0080-U+00BF and U+2000-U+203F (quotes, dashes, spaces)."""
    latin = np.flatnonzero(data[:-1] == 0xC2)
    general = np.flatnonzero(data[:-2] == 0xE2)
    general = general[data[general + 1] == 0x80]
    return np.concatenate((latin, latin + 1, general, general + 1, general + 2))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]

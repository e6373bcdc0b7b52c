import random

import numpy as np
import pyarrow as pa

from martwright.llm.word_cache import WordCache
from martwright.llm.words import Words
from tests.llm.corpus import random_text

VOCABULARY = sorted(
    {*random_text(0, 400).encode().split(), b"x", b"\x00", b"\xff", b"long" * 500}
)


def without_first_byte(words: pa.Array) -> pa.Array:
    return pa.array([word[1:] for word in words.to_pylist()], words.type)


def assert_matches_uncached(cache: WordCache) -> None:
    rng = random.Random(0)
    for count in (0, 1, 50, 0, 200, len(VOCABULARY), 50, 50):
        words = pa.array(rng.sample(VOCABULARY, count), pa.large_binary())
        assert cache.values_of(words) == without_first_byte(words)


def test_each_word_is_computed_once():
    computed = []

    def compute(words):
        computed.extend(words.to_pylist())
        return without_first_byte(words)

    assert_matches_uncached(WordCache(compute))
    assert sorted(computed) == VOCABULARY


def test_cache_resets_when_full():
    large_cache = WordCache(without_first_byte)
    small_cache = WordCache(without_first_byte, max_bytes=1000)
    assert_matches_uncached(large_cache)
    assert_matches_uncached(small_cache)
    assert small_cache.nbytes < large_cache.nbytes / 3


def test_returns_correct_values_on_hash_collision(monkeypatch):
    length_hash = property(lambda words: (words.ends - words.starts).astype(np.uint64))
    monkeypatch.setattr(Words, "hashes", length_hash)
    assert_matches_uncached(WordCache(without_first_byte))

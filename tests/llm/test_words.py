import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.shingle_sets import (
    required_band_count,
    build_exact_shingle_sets,
    build_hashed_shingle_sets,
    intersection_sizes,
    compute_similarity_sketches,
)
from martwright.llm.tasks import slice_by_bytes, rebatch_by_group
from martwright.llm.words import (
    SPLIT_KEEP_PUNCTUATION,
    SPLIT_DROP_PUNCTUATION,
    Words,
    mix64,
)
from tests.llm.corpus import reference_shingles, reference_words

TEXTS = st.lists(
    st.none() | st.text("aAb É\x00\t\n 😀", max_size=40), min_size=1, max_size=14
)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(TEXTS)
def test_words_and_hashes_match_regex_reference(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:], lower=False)
    expected = [word.encode() for text in texts for word in reference_words(text)]
    assert words.encoded().to_pylist() == expected
    assert words.counts.tolist() == [len(reference_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@deterministic_settings
@given(TEXTS, st.integers(1, 5))
def test_set_and_intersection_sizes_match_python_sets(texts, width):
    column = pa.array(texts, pa.string())
    expected = [reference_shingles(text, width) for text in texts]
    assert list(map(len, build_hashed_shingle_sets(column, width))) == list(
        map(len, expected)
    )
    overlaps = intersection_sizes(build_exact_shingle_sets(column, width))
    for i, left in enumerate(expected):
        assert all(
            overlaps[i, j] == len(left & right)
            for j, right in enumerate(expected)
            if i != j
        )


def test_punctuation_is_dropped_or_split_into_separate_tokens():
    text = pa.array(["“Café”, no!!"])
    assert Words.of(text, SPLIT_DROP_PUNCTUATION).encoded().to_pylist() == [
        "café".encode(),
        b"no",
    ]
    tokens = Words.of(text, SPLIT_KEEP_PUNCTUATION).encoded().to_pylist()
    assert [token.decode() for token in tokens] == ["“", "café", "”,", "no", "!!"]


def test_sketches_fill_every_bin_and_approximate_jaccard_similarity():
    for size in (1, 9, 90, 9000):
        elements = mix64(np.arange(1, 2 * size, dtype=np.uint64))
        left = elements[:size]
        right = elements[size // 3 : size + size // 3]
        sketches = compute_similarity_sketches([left, right], 600)
        assert (sketches >> 32 < 1200).all()
        similarity = len(set(left) & set(right)) / len(set(left) | set(right))
        assert abs((sketches[0] == sketches[1]).mean() - similarity) < 0.07
        assert (compute_similarity_sketches([left], 600)[0] == sketches[0]).all()


def test_lsh_band_count_bounds_false_negative_rate():
    for threshold in (0.5, 0.8, 0.85, 1):
        assert (1 - threshold**6) ** required_band_count(threshold, 1e-6) <= 1e-6


def test_slices_by_bytes_and_rebatches_by_group():
    texts = pa.array(["a" * 6, None, "b" * 50, "c"])
    assert list(slice_by_bytes(texts, row_bytes=1, limit=10)) == [
        slice(0, 3),
        slice(3, 4),
    ]
    keys = pa.record_batch({"key": [None, None, 1, 1, 1, 1, 2]})
    batches = rebatch_by_group(
        [keys[:1], keys[1:3], keys[3:3], keys[3:5], keys[5:]], ["key"]
    )
    assert [batch["key"].to_pylist() for batch in batches] == [
        [None, None],
        [1] * 4,
        [2],
    ]

"""Text quality classifier based on relative word n-gram frequencies."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.ftrl import Classifier, FeatureExtractor, TrainingConfig, train
from martwright.llm.words import (
    SPLIT_KEEP_PUNCTUATION,
    Words,
    build_byte_class_table,
    mix64,
)

QUALITY_THRESHOLD = 0.3
TRAINING_CONFIG = TrainingConfig(max_examples=8_000, alpha=1.0, l1=0.05)

_BYTE_SHAPES = np.frombuffer(
    build_byte_class_table(string.ascii_uppercase, string.digits, string.punctuation),
    np.uint8,
)


class QualityFeatures(FeatureExtractor):
    """Extract word unigrams and bigrams and word-shape 1- to 3-grams, keeping punctuation tokens.

    A shape encodes a word's first and last character classes (uppercase, digit or punctuation) and
    whether the next word repeats it. This detects all-caps text, menus and repetition in any
    vocabulary. Values are the square root of relative frequency, which normalizes for text length.
    """

    def words(self, texts: pa.Array) -> Words:
        return Words.of(texts, SPLIT_KEEP_PUNCTUATION, lower=False)

    def grams(self, words: Words) -> Iterator[np.ndarray]:
        yield from (words.grams(words.hashes, n) for n in (1, 2))
        first_class, last_class = (
            _BYTE_SHAPES[words.data[idx]] for idx in (words.starts, words.ends - 1)
        )
        is_repeated = words.hashes == words.ahead(words.hashes, 1)
        shapes = mix64(
            (1 + first_class + 4 * last_class + 16 * is_repeated).astype(np.uint64)
        )
        yield from (words.grams(shapes, n) for n in (1, 2, 3))

    def values(self, occurrences: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        return np.sqrt(occurrences / word_counts)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: TrainingConfig = TRAINING_CONFIG,
    **columns: str,
) -> Classifier:
    """Train a classifier that predicts the probability that a text is suitable training data.

    See `ftrl.train` for the sample size limit, `columns`, and the handling of null and
    duplicate rows.
    """
    return train(docs, labels, label, QualityFeatures(), settings, **columns)

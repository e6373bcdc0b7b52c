"""Toxicity classifier based on word unigrams, bigrams and skip-grams."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.ftrl import Classifier, FeatureExtractor, TrainingConfig, train
from martwright.llm.words import SPLIT_DROP_PUNCTUATION, Words, hash_pairs

TOXICITY_THRESHOLD = 0.5
MAX_SKIPPED_WORDS = 2
STEM_SIZES = range(4, 9)
MAX_OCCURRENCES = 3
TRAINING_CONFIG = TrainingConfig(alpha=0.1, only_for_label=True, label_weight=4)


class ToxicityFeatures(FeatureExtractor):
    """Extract unigrams, bigrams and skip-grams with a one- or two-word gap, ignoring punctuation.

    Word stems are included so that weights generalize to unseen inflections. Feature values are
    counts with no length normalization, so an insult contributes as much in a long document as in
    a single line. Counts are capped at three so that common words do not dominate.

    A document gets the maximum score of its passages. Scored as a whole, a long document would
    accumulate enough low-weight n-grams to be classified as toxic from its length alone.
    """

    passage_words = 4096

    def words(self, texts: pa.Array) -> Words:
        return Words.of(texts, SPLIT_DROP_PUNCTUATION)

    def grams(self, words: Words) -> Iterator[np.ndarray]:
        yield words.hashes
        yield from map(words.stems, STEM_SIZES)
        yield words.grams(words.hashes, 2)
        for gap in range(1, MAX_SKIPPED_WORDS + 1):
            # Invert the first hash to distinguish a skip-gram from the bigram of the same words.
            yield hash_pairs(~words.hashes, words.ahead(words.hashes, 1 + gap))

    def values(self, occurrences: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        return np.minimum(occurrences, MAX_OCCURRENCES)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: TrainingConfig = TRAINING_CONFIG,
    **columns: str,
) -> Classifier:
    """Train a classifier that predicts the probability that a text is toxic.

    L1 regularization leaves a few hundred nonzero weights, which are broadcast for scoring. See
    `ftrl.train` for the sample size limit, `columns`, and the handling of null and duplicate rows.
    """
    return train(docs, labels, label, ToxicityFeatures(), settings, **columns)

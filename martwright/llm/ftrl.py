"""Logistic regression over hashed text features, trained with FTRL-Proximal.

The updates follow McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013).
Spark samples the examples and hashes their features, a single task fits the model, and only the
non-zero weights are collected. Scoring is a sparse dot product during the scan, with no shuffle.
"""

import sys
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    xxhash64,
)

from martwright.functions import quoted
from martwright.llm.tasks import (
    Batches,
    iter_rows,
    map_batches,
    prepare_workers,
    slice_by_bytes,
    split_batches,
    release_memory_after,
)
from martwright.llm.words import Words, lengths_to_offsets, concat_ranges

FEATURE_BITS = 22
FEATURE_COUNT = 1 << FEATURE_BITS

# A training example: (label in [0, 1], feature indices, feature values).
Example = tuple[float, np.ndarray, np.ndarray]


class FeatureExtractor(ABC):
    """Base class for converting texts into sparse vectors of hashed n-grams.

    A text longer than `passage_words` words is scored per passage and gets the maximum score.
    """

    passage_words = sys.maxsize

    @abstractmethod
    def words(self, texts: pa.Array) -> Words:
        """Tokenise the texts into words."""

    @abstractmethod
    def grams(self, words: Words) -> Iterator[np.ndarray]:
        """Yield one array per n-gram type, with the hash of the n-gram starting at each word."""

    @abstractmethod
    def values(self, occurrences: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Compute each feature's value from its occurrence count and its text's word count."""

    def vectors(
        self,
        words: Words,
        segment_ids: np.ndarray,
        feature_mask: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse vectors in COO format: (segment ids, feature indices, values).

        `segment_ids` maps each word to its text or passage. An n-gram belongs to the segment of its
        first word. If `feature_mask` is given, only the features it selects are returned.
        """
        flat_indices = []
        for hashes in self.grams(words):
            features = (hashes >> (64 - FEATURE_BITS)).view(np.int64)
            selected = (
                slice(None)
                if feature_mask is None
                else np.flatnonzero(feature_mask[features])
            )
            flat_indices.append(
                segment_ids[selected] * FEATURE_COUNT + features[selected]
            )
        flat_indices, occurrences = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        row_ids, features = np.divmod(flat_indices, FEATURE_COUNT)
        return (
            row_ids,
            features,
            self.values(occurrences, np.bincount(segment_ids)[row_ids]),
        )

    def passages(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's passage id and the offsets that delimit each text's passages."""
        offsets = lengths_to_offsets(
            np.maximum(words.counts - 1, 0) // self.passage_words + 1
        )
        return (
            offsets[words.owners]
            + concat_ranges(0, words.counts) // self.passage_words,
            offsets,
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters.

    Training uses the full text of the `max_examples` labelled documents with the lowest id hashes,
    stopping early once they total `max_entries` feature entries. This bounds time and memory
    regardless of corpus size.

    The per-feature learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. `l1` is the
    per-pass L1 penalty, which keeps the weights sparse. `only_for_label` constrains feature weights
    to be non-negative, so no amount of other text can outweigh evidence for label 1. `label_weight`
    is the positive class weight in the loss, which compensates for class imbalance.
    """

    max_examples: int = 16_000
    max_entries: int = 24_000_000
    passes: int = 5
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.1
    standard_errors: float = 2.0
    only_for_label: bool = False
    label_weight: float = 1.0


@dataclass(frozen=True)
class Classifier:
    """A fitted model. Stores only the features with non-zero weights, at most 48 MB."""

    features: FeatureExtractor
    numbers: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for each full text, or 0 for a text with no words."""
        spark = SparkSession.active()
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def probability(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return release_memory_after(broadcast_model.value.score_columns(columns))

        return probability(text)

    def score_columns(self, columns: Iterable[pa.Array]) -> Iterator[pa.Array]:
        has_weight = np.zeros(FEATURE_COUNT, bool)
        has_weight[self.numbers] = True
        for texts in columns:
            scores = np.zeros(len(texts))
            for chunk in slice_by_bytes(texts):
                words = self.features.words(texts[chunk])
                passage_ids, offsets = self.features.passages(words)
                row_ids, features, values = self.features.vectors(
                    words, passage_ids, has_weight
                )
                weights = self.weights[np.searchsorted(self.numbers, features)]
                dot_products = np.bincount(row_ids, weights * values, offsets[-1])
                max_products = np.maximum.reduceat(dot_products, offsets[:-1])
                scores[chunk] = np.where(
                    words.counts > 0, _sigmoid(self.bias + max_products), 0
                )
            yield pa.array(scores)

    def classify(
        self, docs: DataFrame, threshold: float, text: str = "text"
    ) -> DataFrame:
        """Add or replace the `score` and `predicted` (1 if `score >= threshold`) columns."""
        scored_df = docs.withColumn("score", self.score(quoted(text)))
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    features: FeatureExtractor,
    settings: TrainingConfig,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> Classifier:
    """Fit a classifier on the texts of `docs` and the 0/1 column `label` of `labels`.

    Rows with a null id or label are ignored. For duplicate ids, labels are averaged and the
    lexicographically greatest text is used. Identical examples are deduplicated. With no examples,
    any text containing words scores 0.5. The result is independent of input partitioning.
    """
    join_key = col(quoted(id_column)).alias("id")
    sampled_labels = (
        labels.select(join_key, col(quoted(label)).cast("double").alias("label"))
        .dropna()
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(settings.max_examples)
    )
    examples_df = (
        docs.select(join_key, coalesce(col(quoted(text)), lit("")).alias("text"))
        .join(broadcast(sampled_labels), "id")
        .groupBy("id")
        .agg(F.max("label").alias("label"), F.max("text").alias("text"))
        .select(xxhash64("text").alias("position"), "label", "text")
    )
    vectors_df = map_batches(
        examples_df,
        partial(_hash_examples, features),
        "position long, label double, features binary, values binary",
    )
    sorted_df = vectors_df.repartition(1).sortWithinPartitions("position", "label")
    schema = "numbers binary, weights binary, bias double"
    model_rows = map_batches(
        sorted_df, partial(_fit_partition, settings), schema
    ).collect()
    indices, weights, bias = model_rows[0] if model_rows else (b"", b"", 0.0)
    return Classifier(
        features, np.frombuffer(indices, np.int32), np.frombuffer(weights), bias
    )


def _hash_examples(features: FeatureExtractor, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        words = features.words(batch["text"])
        row_ids, indices, values = features.vectors(words, words.owners)
        splits = np.searchsorted(row_ids, np.arange(1, batch.num_rows))
        yield pa.record_batch(
            {
                "position": batch["position"],
                "label": batch["label"],
                "features": [
                    row.tobytes() for row in np.split(indices.astype(np.int32), splits)
                ],
                "values": [
                    row.tobytes() for row in np.split(values.astype(np.float16), splits)
                ],
            }
        )


def _fit_partition(settings: TrainingConfig, batches: Batches) -> Batches:
    weights, bias = fit(list(_read_examples(batches, settings.max_entries)), settings)
    indices = np.flatnonzero(weights).astype(np.int32)
    yield pa.record_batch(
        {
            "numbers": [indices.tobytes()],
            "weights": [weights[indices].tobytes()],
            "bias": [bias],
        }
    )


def _read_examples(batches: Batches, max_entries: int) -> Iterator[Example]:
    """Yield examples as views into two large buffers, which the OS fully reclaims after the fit."""
    features, values = (
        np.empty(max_entries + FEATURE_COUNT, t) for t in (np.int32, np.float16)
    )
    previous_row, end = None, 0
    for row in iter_rows(batches):
        if row != previous_row and end < max_entries:
            indices = np.frombuffer(row["features"], np.int32)
            span = slice(end, end := end + len(indices))
            features[span], values[span] = indices, np.frombuffer(
                row["values"], np.float16
            )
            yield row["label"], features[span], values[span]
        previous_row = row


def fit(examples: list[Example], settings: TrainingConfig) -> tuple[np.ndarray, float]:
    """Train for `settings.passes` epochs and return the dense weight vector and the bias."""
    scales = _compute_log_odds_scales(examples, settings)
    active_features = np.flatnonzero(scales)
    feature_to_slot = np.full(FEATURE_COUNT, -1, np.int32)
    feature_to_slot[active_features] = np.arange(len(active_features))
    # The bias uses the last slot. Its input is always 1 and it is exempt from the L1 penalty.
    encoded_examples = []
    for label, features, values in examples:
        is_active = feature_to_slot[features] >= 0
        slots = feature_to_slot[features[is_active]]
        scaled = values[is_active] * scales[features[is_active]]
        encoded_examples.append(
            (label, np.append(slots, len(active_features)), np.append(scaled, 1.0))
        )

    z = np.zeros(len(active_features) + 1)
    sqrt_n = np.zeros(len(active_features) + 1)
    for epoch in range(settings.passes):
        for step, (label, slots, values) in enumerate(encoded_examples):
            old_sqrt_n = sqrt_n[slots]
            weights = _compute_ftrl_weights(
                z[slots], old_sqrt_n, epoch + step / len(encoded_examples), settings
            )
            predicted = _sigmoid(np.sum(weights * values))
            error = (
                predicted * (1 - label)
                - (1 - predicted) * label * settings.label_weight
            )
            gradient = error * values
            sqrt_n[slots] = new_sqrt_n = np.sqrt(
                old_sqrt_n * old_sqrt_n + gradient * gradient
            )
            z[slots] += gradient - (new_sqrt_n - old_sqrt_n) / settings.alpha * weights

    fitted_weights = _compute_ftrl_weights(z, sqrt_n, settings.passes, settings)
    weights = np.zeros(FEATURE_COUNT)
    weights[active_features] = fitted_weights[:-1] * scales[active_features]
    return weights, float(fitted_weights[-1])


def _compute_ftrl_weights(
    z: np.ndarray, sqrt_n: np.ndarray, elapsed_epochs: float, settings: TrainingConfig
) -> np.ndarray:
    """Compute the weights that minimise the cumulative regularised loss. The last is the bias.

    As in the paper, `z` is the sum of adjusted gradients and `n` the sum of squared gradients.
    """
    l1_penalty = settings.l1 * elapsed_epochs
    numerator = np.maximum(-z - l1_penalty, 0)
    if not settings.only_for_label:
        numerator -= np.maximum(z - l1_penalty, 0)
    numerator[-1] = -z[-1]
    return numerator / ((settings.beta + sqrt_n) / settings.alpha + settings.l2)


def _compute_log_odds_scales(
    examples: list[Example], settings: TrainingConfig
) -> np.ndarray:
    """Compute each feature's scale: its log odds ratio between classes, minus a margin of error.

    This scaling (Wang and Manning, ACL 2012) stops the model from overfitting to a document's
    thousands of rare n-grams before it learns the few informative ones. A value above 1 counts as
    that many observations, so an n-gram repeated within a few examples reaches significance sooner.
    """
    pos_counts = np.zeros(FEATURE_COUNT, np.float32)
    neg_counts = np.zeros(FEATURE_COUNT, np.float32)
    for label, features, values in examples:
        (pos_counts if label >= 0.5 else neg_counts)[features] += np.maximum(values, 1)
    trials_per_example = max(
        (float(values.max(initial=1)) for _, _, values in examples), default=1
    )
    pos_trials = trials_per_example * sum(label >= 0.5 for label, _, _ in examples)
    neg_trials = trials_per_example * len(examples) - pos_trials
    scales = np.empty(FEATURE_COUNT, np.float32)
    for scale, pos, neg in zip(
        *(np.split(array, 64) for array in (scales, pos_counts, neg_counts))
    ):
        contingency = np.array([pos, neg_trials - neg, neg, pos_trials - pos]) + 0.5
        log_odds = np.log(
            contingency[0] * contingency[1] / (contingency[2] * contingency[3])
        )
        effect_size = log_odds if settings.only_for_label else np.abs(log_odds)
        margin_of_error = settings.standard_errors * np.sqrt(
            (1 / contingency).sum(axis=0)
        )
        scale[:] = np.maximum(effect_size - margin_of_error, 0) * (pos + neg > 0)
    return scales


def _sigmoid(margin):
    return np.exp(-np.logaddexp(0, -margin))

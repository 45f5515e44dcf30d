"""A toxicity classifier: logistic regression trained with FTRL-proximal (McMahan et al., 2013).

Features are binary indicators for hashed words, word bigrams and skip-grams. Hashes keep all 64
bits, because in a small hash space a long, non-toxic text would collide with toxic words by chance.
Only features correlated with the label are selected, and the L1 penalty zeroes most of those,
leaving a sparse model that fits in every task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    try_divide,
)

from tramita.llm import arrays
from tramita.llm.documents import LabelledSample, draw, probability

# Word offsets for each feature type: a unigram, a bigram, and two skip-grams.
FEATURE_SHAPES = ((0,), (0, 1), (0, 2), (0, 3))

# Feature selection thresholds: document frequency and chi-squared statistic against the label.
MIN_DOC_FREQUENCY = 3
MIN_CHI_SQUARED = 16.0

INTERCEPT_ALPHA = 0.5

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class ToxicityModel:
    """A model whose log odds are the intercept plus the ``weights`` of the active ``features``."""

    intercept: float
    features: np.ndarray
    weights: np.ndarray


class FtrlOptimizer:
    """An online optimiser with a per-coordinate learning rate of ``alpha / (beta + grad_norm)``.

    ``grad_norm`` is the L2 norm of the coordinate's past gradients. The last coordinate is the
    intercept, which is not regularised. Every example updates it, so it uses a lower learning rate
    than the sparse features need.
    """

    def __init__(
        self, n_features: int, alpha: float, beta: float, l1: float, l2: float
    ):
        self.alpha = np.append(np.full(n_features, alpha), INTERCEPT_ALPHA)
        self.beta = beta
        self.l1, self.l2 = (
            np.append(np.full(n_features, penalty), 0.0) for penalty in (l1, l2)
        )
        self.pull = np.zeros(n_features + 1)
        self.squared_gradients = np.zeros(n_features + 1)

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights, each exactly 0 unless ``abs(pull)`` (FTRL's |z|) exceeds ``l1``."""
        z = self.pull[indices]
        grad_norm = np.sqrt(self.squared_gradients[indices])
        denominator = (self.beta + grad_norm) / self.alpha[indices] + self.l2[indices]
        return -np.sign(z) * np.maximum(abs(z) - self.l1[indices], 0) / denominator

    def learn(self, feature_indices: np.ndarray, label: int) -> None:
        """Apply one update for an example, given the distinct indices of its active features."""
        indices = np.append(feature_indices, -1)
        weights = self.weights(indices)
        old_sum_sq = self.squared_gradients[indices]
        gradient = (1 + np.tanh(weights.sum() / 2)) / 2 - label
        new_sum_sq = old_sum_sq + gradient**2
        self.pull[indices] += (
            gradient
            - (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq))
            / self.alpha[indices]
            * weights
        )
        self.squared_gradients[indices] = new_sum_sq


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 5000,
    max_features: int = 1 << 18,
    epochs: int = 3,
    alpha: float = 4.0,
    beta: float = 1.0,
    l1: float = 2.0,
    l2: float = 0.0,
) -> ToxicityModel:
    """Fit a toxicity model on a ``LabelledSample`` of at most ``texts_per_label`` texts per class.

    The model has at most ``max_features`` weights. If either class is missing, it has no weights
    and predicts the toxic class prior.
    """
    sample = LabelledSample.of(docs, labels, texts_per_label)
    if not all(sample.known):
        return ToxicityModel(
            sample.prior_log_odds, np.zeros(0, dtype=np.int64), np.zeros(0)
        )
    selected_features = pd.Index(_select_features(sample.rows, max_features))

    def encode_features(texts: pa.StringArray) -> list:
        text_indices, feature_indices = _find_feature_indices(texts, selected_features)
        return [
            arrays.as_lists(
                feature_indices, np.bincount(text_indices, minlength=len(texts))
            )
        ]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = FtrlOptimizer(len(selected_features), alpha, beta, l1, l2)
        for batch in batches:
            for feature_indices, label in zip(
                batch["present"], batch["label"].to_pylist()
            ):
                optimizer.learn(feature_indices.values.to_numpy(), label)
        yield pa.record_batch({"weight": optimizer.weights()})

    # FTRL is sequential, so stream the bounded sample through one partition, reshuffled each epoch.
    training_df = (
        arrays.map_texts(sample.rows, encode_features, "present array<long>")
        .repartition(1)
        .withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
        .sortWithinPartitions("epoch", draw("epoch", "doc_id"), "doc_id")
    )
    weights = (
        training_df.mapInArrow(train, "weight double").toArrow()["weight"].to_numpy()
    )
    nonzero = np.flatnonzero(weights[:-1])
    intercept = float(weights[-1]) + sample.log_odds_correction
    return ToxicityModel(
        intercept, selected_features.to_numpy()[nonzero], weights[nonzero]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability (0 to 1) that its text is toxic.

    Texts are never truncated, and length doesn't dilute a toxic passage. Null and empty texts are
    scored from the intercept alone. Identical texts get identical scores. Null ids and duplicate
    rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    features = pd.Index(model.features)

    def compute_log_odds(texts: pa.StringArray) -> list:
        text_indices, feature_indices = _find_feature_indices(texts, features)
        return [
            model.intercept
            + np.bincount(text_indices, model.weights[feature_indices], len(texts))
        ]

    scored_df = arrays.map_texts(
        docs.select("doc_id", "text"), compute_log_odds, "log_odds double"
    )
    return scored_df.select("doc_id", probability(col("log_odds")).alias("score"))


def extract_hashed_features(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every feature occurrence."""
    word_hashes, word_counts = arrays.hash_words(pc.utf8_lower(texts), _SEPARATORS)
    word_to_text = arrays.counts_to_segment_ids(word_counts)
    text_indices, hashes = [], []
    for feature_type, offsets in enumerate(FEATURE_SHAPES):
        n_windows = max(len(word_hashes) - offsets[-1], 0)
        in_same_text = word_to_text[:n_windows] == word_to_text[offsets[-1] :]
        ngram_hashes = (
            arrays.combine_hashes(
                *(word_hashes[offset : offset + n_windows] for offset in offsets)
            )
            + feature_type
        )
        text_indices.append(word_to_text[:n_windows][in_same_text])
        hashes.append(ngram_hashes[in_same_text])
    return np.concatenate(text_indices), np.concatenate(hashes).view(np.int64)


def _find_feature_indices(
    texts: pa.StringArray, features: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature index) matches against ``features`` as two arrays."""
    text_indices, hashes = extract_hashed_features(texts)
    feature_indices = features.get_indexer(hashes)
    matched = np.flatnonzero(feature_indices >= 0)
    return np.divmod(
        np.unique(text_indices[matched] << 32 | feature_indices[matched]), 1 << 32
    )


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select up to ``max_features`` features with the highest chi-squared against the label."""

    def extract_distinct_features(texts: pa.StringArray) -> list:
        text_indices, hashes = extract_hashed_features(texts)
        hashes_by_text = hashes[np.argsort(text_indices, kind="stable")]
        counts = np.bincount(text_indices, minlength=len(texts))
        return [arrays.as_lists(*arrays.unique_per_segment(hashes_by_text, counts))]

    n_examples, toxic_rate = examples.agg(
        count("*"), coalesce(avg("label"), lit(0.0))
    ).first()
    doc_freq = col("texts")
    toxic_count = col("toxic")
    variance = doc_freq * toxic_rate * (1 - toxic_rate) * (1 - doc_freq / n_examples)
    top_features_df = (
        arrays.map_texts(
            examples.select("label", "text"),
            extract_distinct_features,
            "features array<long>",
        )
        .select("label", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(count("*").alias("texts"), F.sum("label").alias("toxic"))
        .withColumn(
            "chi_squared",
            try_divide((toxic_count - doc_freq * toxic_rate) ** 2, variance),
        )
        .where(
            (doc_freq >= MIN_DOC_FREQUENCY) & (col("chi_squared") >= MIN_CHI_SQUARED)
        )
        .orderBy(desc("chi_squared"), "feature")
        .limit(max_features)
    )
    return top_features_df.select("feature").toArrow()["feature"].to_numpy()

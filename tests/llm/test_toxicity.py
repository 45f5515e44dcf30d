"""Tests for the toxicity classifier. All insults and threats are synthetic test data."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import INSULTS, documents, prose, with_conflicting_columns
from tests.support import to_sorted_tuples
from tramita.llm.toxicity import (
    FtrlOptimizer,
    fit_toxicity,
    extract_hashed_features,
    score_toxicity,
)


def make_corpus(seed, size):
    """Generate texts and labels; toxic texts have an insult or benign words ordered as a threat."""
    rng, texts = random.Random(seed), []
    labels = [int(rng.random() < 0.3) for _ in range(size)]
    for label in labels:
        filler = f"x{rng.randrange(10**6)}"
        phrases = (
            [*INSULTS, f"squash {filler} you"]
            if label
            else ["", f"you {filler} squash"]
        )
        texts.append(
            f"{prose(rng, rng.randint(3, 80))} {rng.choice(phrases)}, {prose(rng, 9)}"
        )
    return texts, labels


def fit_test_model(spark, texts, labels, **options):
    labels_df = spark.createDataFrame(
        list(enumerate(labels)), "doc_id long, label int"
    ).coalesce(1)
    return fit_toxicity(
        with_conflicting_columns(documents(spark, texts)), labels_df, **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_test_model(spark, *make_corpus(0, 900), texts_per_label=300)


def test_sparse_model_detects_held_out_insults_and_threats(spark, model):
    assert len(model.weights) <= 12
    test_texts, test_labels = make_corpus(1, 500)
    scores = to_sorted_tuples(score_toxicity(documents(spark, test_texts), model))
    assert [int(score >= 0.5) for _, score in scores] == test_labels


def test_handles_edge_case_rows_and_insult_at_end_of_long_text(spark, model):
    long_text = prose(random.Random(2), 150_000)
    texts = [None, "", long_text, long_text + " ZORP!", "zorp", "zorp"]
    ids = [0, 1, 2, None, 4, 4]
    scores = to_sorted_tuples(
        score_toxicity(with_conflicting_columns(documents(spark, texts, ids)), model)
    )
    assert [score >= 0.5 for _, score in scores] == [
        True,
        False,
        False,
        False,
        True,
        True,
    ]
    assert (
        scores[1][1]
        == scores[2][1]
        == pytest.approx(1 / (1 + math.exp(-model.intercept)))
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("toxic", "score"), [([], 0.5), ([0, 0, 0], 0.2)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, toxic, score):
    model = fit_test_model(spark, ["same"] * len(toxic), toxic)
    assert score_toxicity(
        documents(spark, ["any"]), model
    ).first().score == pytest.approx(score)


def test_score_approximates_base_rate_without_informative_features(spark):
    model = fit_test_model(spark, ["same"] * 400, [1, 0, 0, 0] * 100)
    assert score_toxicity(
        documents(spark, ["same"]), model
    ).first().score == pytest.approx(0.25, abs=0.1)


def test_features_do_not_cross_document_boundaries():
    doc_indices, hashes = extract_hashed_features(pa.array(["a b c d", "", "A, b"]))
    assert np.bincount(doc_indices).tolist() == [4 + 3 + 2 + 1, 0, 2 + 1]
    assert (
        set(hashes[doc_indices == 2]) < set(hashes[doc_indices == 0])
        and len(set(hashes)) == 10
    )


def test_unregularized_ftrl_matches_sgd_with_per_coordinate_learning_rates():
    rng = np.random.default_rng(0)
    optimizer = FtrlOptimizer(6, alpha=0.5, beta=1.0, l1=0.0, l2=0.0)
    weights = np.zeros(7)
    squared_grad_sums = np.zeros(7)
    for _ in range(200):
        active_features = np.flatnonzero(rng.random(6) < 0.4)
        label = rng.integers(2)
        optimizer.learn(active_features, label)
        indices = [*active_features, 6]
        gradient = 1 / (1 + np.exp(-weights[indices].sum())) - label
        squared_grad_sums[indices] += gradient**2
        weights[indices] -= 0.5 / (1 + np.sqrt(squared_grad_sums[indices])) * gradient
    assert optimizer.weights() == pytest.approx(weights)

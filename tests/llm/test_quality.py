import math
import random

import numpy as np
import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, to_sorted_tuples
from tramita.llm.documents import LabelledSample
from tramita.llm.quality import (
    STATISTICS,
    fit_rules,
    filter_by_quality,
    score_quality,
    with_statistics,
)
from tramita.llm.rule_ensemble import Rule, RuleEnsemble, fit_ensemble

WORD_COUNT_MODEL = RuleEnsemble(-2.0, {Rule((("words", ">", 2.0),)): 4.0})


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int").coalesce(1)


def make_corpus(seed, size):
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.8) for _ in range(size)]
    return [
        (prose if label else junk)(rng, rng.randint(10, 200)) for label in labels
    ], labels


def test_sparse_model_fit_on_capped_sample_filters_held_out_junk(spark):
    texts, labels = make_corpus(0, 600)
    model = fit_rules(
        documents(spark, texts),
        make_labels_df(spark, enumerate(labels)),
        texts_per_label=150,
    )
    assert 0 < len(model.weights) <= 20
    repartitioned_df = documents(spark, texts).repartition(5)
    assert (
        fit_rules(
            repartitioned_df,
            make_labels_df(spark, enumerate(labels)),
            texts_per_label=150,
        )
        == model
    )

    test_texts, test_labels = make_corpus(1, 500)
    filtered_df = filter_by_quality(documents(spark, test_texts), model, 0.7)
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n, label in enumerate(test_labels) if label
    }
    plan = get_executed_plan(filtered_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_weights_satisfy_lasso_optimality_and_spark_scores_match_numpy(spark):
    rng = np.random.default_rng(0)
    statistics = {name: rng.random(800) for name in "xyz"}
    labels = (
        ((statistics["x"] > 0.4) & (statistics["y"] < 0.7)) ^ (rng.random(800) < 0.05)
    ) * 1
    model = fit_ensemble(statistics, labels, trees=10, depth=3, l1=3.0)
    log_odds = model.intercept + sum(
        w * rule.holds(statistics) for rule, w in model.weights.items()
    )
    scores = 1 / (1 + np.exp(-log_odds))
    for rule, weight in model.weights.items():
        residual_sum = (labels - scores)[rule.holds(statistics)].sum()
        assert residual_sum == pytest.approx(math.copysign(3.0, weight), abs=0.01)
    df = spark.createDataFrame(
        np.column_stack(list(statistics.values())).tolist(), list("xyz")
    )
    assert [row[0] for row in df.select(model.score()).collect()] == pytest.approx(
        scores
    )


def test_statistics_match_hand_computed_values(spark):
    stats_df = with_statistics(documents(spark, ["Él 12, #\n\nab ab\nab ab", None]))
    assert to_sorted_tuples(stats_df, *STATISTICS) == [
        (0.0,) * 9,
        (7.0, 2.0, 7 / 3, 4 / 7, 1 / 3, 1 / 14, 2 / 14, 1 / 7, 1 / 7),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [None, "", "a b", "a b c", "a b c", " " * 2_000_000 + "a b c"]
    ids = [
        0,
        1,
        2,
        3,
        3,
        None,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    scores = [
        round(score, 2)
        for _, score in to_sorted_tuples(
            score_quality(docs_df, WORD_COUNT_MODEL), "doc_id", "score"
        )
    ]
    assert scores == [0.88, 0.12, 0.12, 0.12, 0.88, 0.88]
    assert to_sorted_tuples(
        filter_by_quality(docs_df, WORD_COUNT_MODEL, 0.7).drop("text")
    ) == [(n, *CONFLICTING_COLUMNS) for n in (None, 3, 3)]


def test_sample_excludes_ambiguous_labels_and_respects_per_label_limit(spark):
    docs_df = documents(
        spark, [None, "a", "b", *"cdefghi"], [0, 1, 1, 2, 3, None, 10, 11, 12, 13]
    )
    pairs = [(0, 0), (1, 0), (1, 0), (2, 0), (2, 1), (3, None), (None, 0), (9, 0)]
    labels_df = make_labels_df(spark, pairs + [(n, 1) for n in range(10, 14)])
    sample = LabelledSample.of(
        with_conflicting_columns(docs_df), labels_df, per_label=2
    )
    assert to_sorted_tuples(sample.rows.filter("label = 0")) == [
        (0, 0, ""),
        (1, 0, "b"),
    ]
    assert sample.rows.filter("label = 1").count() == 2
    assert sample.log_odds_correction == math.log(2)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1, 1], 0.8), ([0, 1], 0.5)]
)
def test_score_falls_back_to_prior_without_informative_features(spark, labels, score):
    model = fit_rules(
        documents(spark, ["same"] * len(labels)),
        make_labels_df(spark, enumerate(labels)),
    )
    assert score_quality(
        documents(spark, ["any"]), model
    ).first().score == pytest.approx(score)
    assert score_quality(documents(spark, []), model).collect() == []

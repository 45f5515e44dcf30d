import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import CONFLICTING_COLUMNS, documents, with_conflicting_columns
from tests.support import to_sorted_tuples
from tramita.llm.curriculum import (
    allocate_capped_targets,
    plan_mix,
    with_training_order,
)
from tramita.llm.queries import plan_production_mix
from tramita.sources.scratch import materialize


def flat(sources):
    return [(1, 1)] * len(sources)


@pytest.fixture
def corpus(spark):
    rng = random.Random(0)
    texts = ["w " * rng.randint(1, 20) for _ in range(900)]
    return documents(spark, texts, source=["a", "b", "b"] * 300)


def test_excess_over_caps_is_redistributed_iteratively():
    weights = np.array([3.0, 1.0, 2.0])
    assert allocate_capped_targets(
        weights, np.array([10.0, 100.0, 30.0]), 60
    ).tolist() == [10, 20, 30]
    assert allocate_capped_targets(weights, np.array([1.0, 2.0, 3.0]), 60).tolist() == [
        1,
        2,
        3,
    ]


def test_source_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["Z"] * 10 + ["a"] * 50 + ["é"] * 60 + [None] * 80
    plan = (
        plan_production_mix(documents(spark, ["w"] * 200, source=sources))
        .by_document()
        .collect()
    )
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx({"Z": 20, "a": 280 / 6, "é": 560 / 6, None: 140})
    sample_counts = Counter(row.source for row in plan for _ in row.positions)
    assert sample_counts == {"Z": 20, "a": 47, "é": 93, None: 140}
    assert max(len(row.positions) for row in plan) == 2


def test_positions_match_inverse_cumulative_demand(corpus):
    schedules = {"a": (0, 1, 5, 0), "b": (4, 0, 0, 8)}
    plan = plan_mix(
        corpus, lambda sources: [schedules[s] for s in sources], 1.5, 3
    ).by_document()
    plan = plan.collect()
    time_grid = np.linspace(0, 3, 300_001)
    demand = {}
    for source, schedule in schedules.items():
        area = np.cumsum(np.interp(time_grid, range(4), schedule))
        demand[source] = (
            area / area[-1] * next(r.target for r in plan if r.source == source)
        )
    for source in schedules:
        samples = [
            (pos, row.size)
            for row in plan
            if row.source == source
            for pos in row.positions
        ]
        positions, sizes = np.array(sorted(samples)).T
        grid_indices = np.searchsorted(demand[source], np.cumsum(sizes) - sizes / 2)
        assert abs(sum(demand.values())[grid_indices] - positions).max() < 2
        assert abs(sizes.sum() - demand[source][-1]) <= 10


def test_training_order_follows_positions_and_schedule(corpus):
    mix = plan_mix(corpus, lambda _: [(1, 0), (0, 1)], 1.0, 2)
    samples = [
        (pos, r.source, r.doc_id)
        for r in mix.by_document().collect()
        for pos in r.positions
    ]
    ordered_rows = mix.in_training_order(shards=5).collect()
    assert [row.doc_id for row in ordered_rows] == [
        doc_id for *_, doc_id in sorted(samples)
    ]
    assert sum(row.source == "a" for row in ordered_rows[:100]) > 85
    assert sum(row.source == "a" for row in ordered_rows[-100:]) < 15
    for df in (mix.in_training_order(5), materialize(mix.in_training_order(5))):
        sorted_rows = to_sorted_tuples(
            with_training_order(df), "shard", "place", "doc_id"
        )
        assert [doc_id for *_, doc_id in sorted_rows] == [
            row.doc_id for row in ordered_rows
        ]


def test_mix_depends_on_seed_but_not_partitioning(corpus, configure):
    baseline = to_sorted_tuples(plan_mix(corpus, flat, 0.5).by_document())
    assert (
        to_sorted_tuples(plan_mix(corpus, flat, 0.5, seed=1).by_document()) != baseline
    )
    configure("spark.sql.shuffle.partitions", "3")
    assert (
        to_sorted_tuples(plan_mix(corpus.repartition(7), flat, 0.5).by_document())
        == baseline
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [None, "", " \t\n", "a b c", "same", "same", "w " * 300_000]
    docs = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, None, 4, 4, 6], source=[None] * 7)
    )
    mix = plan_mix(docs, flat, 2.0, 2)
    sample_counts = [
        (doc_id, size, len(positions))
        for doc_id, size, positions in to_sorted_tuples(
            mix.by_document(), "doc_id", "size", "positions"
        )
    ]
    assert sample_counts == [
        (None, 2, 2),
        (0, 0, 0),
        (1, 0, 0),
        (2, 0, 0),
        (4, 1, 2),
        (4, 1, 2),
        (6, 300_000, 2),
    ]
    ordered_df = mix.in_training_order()
    assert ordered_df.columns == docs.columns
    assert [tuple(row[3:]) for row in ordered_df.collect()] == [
        tuple(CONFLICTING_COLUMNS)
    ] * 8


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    mix = plan_mix(documents(spark, texts, source=["a"] * len(texts)), flat)
    assert (
        mix.by_document().count() == len(texts) and mix.in_training_order().count() == 0
    )


@pytest.mark.parametrize("schedules", [[(1, 1)], [(1,), (1,)], [(1, -1), (1, 1)]])
def test_rejects_invalid_schedules(corpus, schedules):
    with pytest.raises(ValueError):
        plan_mix(corpus, lambda _: schedules)

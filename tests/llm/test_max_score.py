import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import with_conflicting_columns
from tests.support import to_sorted_tuples
from tramita.llm import max_score
from tramita.llm.max_score import quantize, top_k


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)


@pytest.mark.parametrize("kind", ["dense", "ties", "sparse", "negative", "huge"])
def test_top_k_matches_brute_force_across_shards_and_blocks(spark, monkeypatch, kind):
    monkeypatch.setattr(max_score, "SHARD_COMPONENTS", 4000)
    monkeypatch.setattr(max_score, "BLOCK_COMPONENTS", 200)
    rng = np.random.default_rng(0)
    dense = rng.integers(-30, 30, (1000, 12))
    candidates = {
        "dense": dense,
        "ties": dense[rng.integers(5, size=1000)] // 15,
        "sparse": abs(dense) * (rng.random(dense.shape) < 0.1),
        "negative": abs(dense) + 1,
        "huge": dense * 10**7 + 1,
    }[kind]
    queries = {
        n: -candidates[n] if kind == "negative" else candidates[n]
        for n in range(0, 1000, 25)
    }
    expected = []
    for query_id, vector in queries.items():
        ranked = sorted(
            (-int(score), n)
            for n, score in enumerate(candidates @ vector)
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:7], 1)
        ]
    queries_df = make_vectors_df(
        spark, [(n, vector.tolist()) for n, vector in queries.items()]
    )
    assert (
        to_sorted_tuples(
            top_k(
                queries_df,
                make_vectors_df(spark, list(enumerate(candidates.tolist()))),
                7,
            )
        )
        == expected
    )


def test_top_k_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    candidates = [
        (1, [2, 3]),
        (2, [5]),
        (2, [5]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
    ]
    queries_df = make_vectors_df(
        spark, [(1, [2, 3]), (1, [2, 3]), (4, None), (6, [-1, 0, 7])]
    )
    result_df = top_k(
        with_conflicting_columns(queries_df),
        with_conflicting_columns(make_vectors_df(spark, candidates)),
        9,
    )
    assert to_sorted_tuples(result_df) == [
        (1, 1, 2, 10),
        (1, 2, 2, 10),
        (1, 3, 3, 0),
        (6, 1, 3, 0),
        (6, 2, 1, -2),
        (6, 3, 2, -5),
        (6, 4, 2, -5),
    ]


def test_top_k_handles_empty_inputs(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, [1])])
    assert [
        top_k(a, b, 3).count()
        for a, b in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    ] == [0, 0, 0]


def test_top_k_raises_on_score_overflow(spark):
    large_values_df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(Exception, match="too large for 64-bit scores"):
        top_k(large_values_df, large_values_df, 1).collect()


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, 0.03], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    actual = [row[0] for row in df.select(quantize(col("embedding"), 64)).collect()]
    assert actual == [[32, -1, 1], [], None, None, None, None]

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    edited,
    prose,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples
from tramita.llm import jaccard_join
from tramita.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tramita.llm.parity_sketch import ShingleSets, Similarity


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(texts, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.min_percent * len(a | b)
    ]


def brute_force_clusters(texts, similarity):
    component_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for pair in brute_force_similar_pairs(texts, similarity):
        min_id, max_id = sorted(component_ids[node] for node in pair)
        component_ids = [
            min_id if label == max_id else label for label in component_ids
        ]
        for node in pair:
            link_counts[node] += 1
    sizes = [len(shingles(text, similarity.shingle_words)) for text in texts]
    return list(zip(range(len(texts)), sizes, component_ids, link_counts))


def make_near_duplicate_corpus():
    """Generate texts covering several near-duplicate patterns.

    Includes variants across size bands, a chain of overlapping texts, a dense cluster, and texts
    dominated by shared boilerplate.
    """
    rng, texts = random.Random(0), []
    for num_words in (1, 3, 5, 9, 19, 35, 36, 66, 70, 130, 140, 600):
        base = prose(rng, num_words)
        texts += [
            base,
            base.upper(),
            edited(rng, base, num_words // 40),
            edited(rng, base, num_words // 20),
        ]
        texts += [
            f"{base} {prose(rng, 1 + num_words * percent // 100)}"
            for percent in (5, 15, 24, 60)
        ]
    chain_words = prose(rng, 400).split()
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 6)]
    cluster_base = prose(rng, 131)
    boilerplate = prose(rng, 80)
    texts += [
        edited(rng, cluster_base + " tail" * (n % 3), rng.choice([0, 1, 1, 2, 5]))
        for n in range(150)
    ]
    texts += [f"{boilerplate} {prose(rng, rng.randint(5, 40))}" for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("similarity", [Similarity(4, 85), Similarity(2, 40)], ids=str)
def test_clusters_and_link_counts_match_brute_force(spark, similarity):
    texts = make_near_duplicate_corpus()
    clusters_df = cluster_near_duplicates(documents(spark, texts), similarity)
    assert to_sorted_tuples(clusters_df) == brute_force_clusters(texts, similarity)


def test_matches_brute_force_with_split_clusters_and_hot_blocks(spark, monkeypatch):
    for name, value in dict(CELL_SETS=16, PROBE_SHARE=0.3, HOT_IN_PROBE=3).items():
        monkeypatch.setattr(jaccard_join, name, value)
    texts = make_near_duplicate_corpus()
    assert to_sorted_tuples(
        cluster_near_duplicates(documents(spark, texts))
    ) == brute_force_clusters(texts, Similarity())


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_SETS", 50)
    plan_tiles = jaccard_join._tiles
    captured_tiles = []
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda c: captured_tiles.append(plan_tiles(c)) or captured_tiles[0],
    )
    base = prose(random.Random(1), 180)
    clusters_df = cluster_near_duplicates(
        documents(spark, [f"{base} visit {n}" for n in range(600)])
    )
    assert set(to_sorted_tuples(clusters_df, "component_id", "n_links")) == {(0, 599)}
    assert captured_tiles[0].isEmpty()


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    words = [f"w{n}" for n in range(200_000)]
    texts = [" ".join(words[:n]) for n in (20, 17, 14, 200_000, 199_000)]
    texts += [None, "", " \n", "", "É", "é", "twice", "twice", "TWICE", "alone"]
    ids = [*range(11), 11, 11, None, None]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    assert to_sorted_tuples(cluster_near_duplicates(docs, Similarity(1, 85))) == [
        (None, 1, None, 0),
        (None, 1, 11, 2),
        (0, 20, 0, 1),
        (1, 17, 0, 1),
        (2, 14, 2, 0),
        (3, 200_000, 3, 1),
        (4, 199_000, 3, 1),
        *[(n, 0, n, 0) for n in (5, 6, 7, 8)],
        (9, 1, 9, 0),
        (10, 1, 10, 0),
        (11, 1, 11, 2),
        (11, 1, 11, 2),
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    base = prose(random.Random(2), 100)
    texts = [base + " end", base, base, None, "", "other"]
    ids = [7, 3, 3, 4, 5, 3]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, texts, ids))
    )
    expected = [(3, base), (3, "other"), (4, None), (5, "")]
    assert to_sorted_tuples(deduped_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


word_lists = st.lists(
    st.sampled_from(["a", "B", "b", "é", "x" * 8, "x" * 9, "x\0", *"cdefg"])
)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(word_lists.map(" ".join), min_size=2, max_size=6),
    st.integers(1, 3),
    st.integers(20, 100),
)
def test_similar_sets_share_a_block_after_dropping_spare_signatures(
    texts, width, percent
):
    similarity = Similarity(width, percent)
    shingle_sets = ShingleSets.of_texts(pa.array(texts), width)
    assert np.array_equal(
        shingle_sets.sizes, [len(shingles(text, width)) for text in texts]
    )
    blocking_keys = [
        {
            block
            for entry in entries
            for block in sorted(entry["signatures"])[entry["spare"] :]
        }
        for entries in similarity.signatures(shingle_sets).to_pylist()
    ]
    assert all(
        blocking_keys[i] & blocking_keys[j]
        for i, j in brute_force_similar_pairs(texts, similarity)
    )

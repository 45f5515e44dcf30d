import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    edited,
    junk,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tramita.llm.queries import read
from tramita.sources.scratch import materialize


@pytest.fixture
def corpus(tmp_path):
    """Write clean documents (IDs 0-199), junk or empty ones (200-299) and clean duplicates."""
    rng = random.Random(0)
    clean = [
        prose(rng, 30_000 if n % 50 == 0 else rng.randint(100, 300)) for n in range(200)
    ]
    low_quality = [junk(rng, 150) for _ in range(80)] + [None, ""] * 10
    duplicates = [clean[1].replace(" ", "  ", 1), clean[2], edited(rng, clean[3], 1)]
    docs = [
        {"doc_id": n, "text": text, "source": ["a", "b", "c", None][n % 4]}
        for n, text in enumerate(clean + low_quality + duplicates)
    ]
    docs += [docs[4], {"text": prose(rng, 150)}]
    return write_corpus(
        tmp_path, docs, [{"doc_id": n, "quality": int(n < 200)} for n in range(300)]
    )


def test_each_stage_transforms_previous_stage_output(spark, corpus):
    docs_df = with_conflicting_columns(read(spark, corpus, "documents"))
    columns, id_counts = docs_df.columns, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, corpus))
        id_counts[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )
    assert id_counts["quality"] == Counter([*range(200), 300, 301, 302, 4, None])
    assert id_counts["quality"] - id_counts["exact_dedup"] == Counter([1, 301, 4])
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter([302])
    assert (
        set(id_counts["mix"]) <= set(id_counts["near_dedup"])
        and max(id_counts["mix"].values()) == 2
    )
    assert id_counts["tokenize"] == id_counts["mix"]
    assert (
        docs_df.filter("round_trip AND n_tokens > 0").count()
        == id_counts["mix"].total()
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    tokens_df = corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, [], []))
    assert "token_ids" in tokens_df.columns and tokens_df.collect() == []


def test_pipeline_handles_edge_case_rows_without_labels(spark, tmp_path):
    texts = [None, "", " ", "a b", "a b", "c"]
    docs = [
        {"doc_id": n, "text": text} for n, text in zip([0, 1, 2, 3, 3, None], texts)
    ]
    tokens_df = corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, docs, []))
    assert {row.doc_id for row in tokens_df.collect()} == {3, None}

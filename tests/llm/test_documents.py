from tests.llm.corpora import documents
from tests.support import get_executed_plan, to_sorted_tuples
from tramita.llm.documents import (
    ROW_KEY,
    join_on_row_key,
    prefilter_by_text_hash,
    row_key,
)
from tramita.sources.scratch import materialize


def keyed(spark):
    """Return 1,000 distinct documents with their row keys, and the keys of every tenth one."""
    docs = documents(spark, [None, *(f"text {n}" for n in range(1, 1000))])
    keyed_df = materialize(docs.select(*row_key(), "text"))
    return keyed_df, materialize(keyed_df.filter("doc_id % 10 = 0").select(*ROW_KEY))


def test_prefilter_selects_matching_rows_with_broadcast_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    filtered_df = prefilter_by_text_hash(*keyed(spark))
    assert to_sorted_tuples(filtered_df, "doc_id") == [(n,) for n in range(0, 1000, 10)]
    assert "BroadcastHashJoin" in get_executed_plan(filtered_df)


def test_large_table_join_is_exact_when_bitmap_is_saturated(spark, monkeypatch):
    monkeypatch.setattr("tramita.operators.joins.SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr("tramita.llm.documents.BITMAP_WORDS", 1)
    docs, keys_df = keyed(spark)
    assert prefilter_by_text_hash(docs, keys_df).count() > 500
    assert to_sorted_tuples(join_on_row_key(docs, keys_df), "doc_id") == [
        (n,) for n in range(0, 1000, 10)
    ]

from tests.llm.corpora import CONFLICTING_COLUMNS, documents, with_conflicting_columns
from tests.support import get_executed_plan, to_sorted_tuples
from tramita.llm.exact_dedup import drop_duplicates, mark_duplicates

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    texts = [
        "ab c",
        "a b\tc",
        "a\nb c",
        "abd",
        "a bc",
        None,
        "",
        " \r\n",
        "😀 x",
        "😀x",
    ]
    assert to_sorted_tuples(
        mark_duplicates(documents(spark, texts)), *RESULT_COLUMNS
    ) == [
        (0, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 7, 3, False),
        (6, 7, 3, False),
        (7, 7, 3, True),
        (8, 8, 2, True),
        (9, 8, 2, False),
    ]


def test_distinguishes_long_texts_by_suffix_without_python_udfs(spark):
    prefix = "word " * 400_000
    marked_df = mark_duplicates(
        documents(spark, [prefix + "a", prefix + "b", prefix + " a"])
    ).drop("text")
    assert to_sorted_tuples(marked_df) == [
        (0, 2, 2, False),
        (1, 1, 1, True),
        (2, 2, 2, True),
    ]
    assert not any(
        node in get_executed_plan(marked_df)
        for node in ("Python", "Pandas", "MapInArrow")
    )


def test_handles_duplicate_rows_and_null_or_non_unique_ids(spark):
    docs = documents(
        spark,
        ["x", "x", "x", "y", "y", "z", "z", "w"],
        [5, 5, 6, None, 9, None, None, 5],
    )
    assert to_sorted_tuples(mark_duplicates(docs), "text", *RESULT_COLUMNS) == [
        ("w", 5, 5, 1, True),
        ("x", 5, 5, 3, False),
        ("x", 5, 5, 3, True),
        ("x", 6, 5, 3, False),
        ("y", None, 9, 2, False),
        ("y", 9, 9, 2, True),
        ("z", None, None, 2, False),
        ("z", None, None, 2, True),
    ]


def test_deduplicates_skewed_group_with_broadcast_disabled(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    overrides = dict(
        SMALL_TABLE_BYTES=0, ONE_TASK_BYTES=0, ROWS_PER_SLICE=100, PROBE_SHARE=1.0
    )
    for name, value in overrides.items():
        monkeypatch.setattr(f"tramita.operators.joins.{name}", value)
    texts = ["copy" if n % 3 == 0 else f"{n:04}" for n in range(900)]
    deduped_df = drop_duplicates(documents(spark, texts))
    assert to_sorted_tuples(deduped_df, "doc_id") == [
        (n,) for n in range(900) if n % 3 or n == 0
    ]


def test_bitmap_false_positives_are_not_marked_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr("tramita.llm.documents.BITMAP_WORDS", 1)
    texts = [f"pair {n // 2}" for n in range(600)] + ["x" * n for n in range(20, 60)]
    assert to_sorted_tuples(
        mark_duplicates(documents(spark, texts)), *RESULT_COLUMNS
    ) == [
        *((n, n - n % 2, 2, n % 2 == 0) for n in range(600)),
        *((n, n, 1, True) for n in range(600, 640)),
    ]


def test_preserves_extra_columns_unless_overwritten_by_result_columns(spark):
    docs = with_conflicting_columns(documents(spark, ["a", "a"]))
    assert to_sorted_tuples(drop_duplicates(docs)) == [(0, "a", *CONFLICTING_COLUMNS)]
    assert to_sorted_tuples(mark_duplicates(docs), *RESULT_COLUMNS, "digest") == [
        (0, 0, 2, True, "digest"),
        (1, 0, 2, False, "digest"),
    ]


def test_handles_empty_input(spark):
    assert (
        to_sorted_tuples(mark_duplicates(documents(spark, [])), *RESULT_COLUMNS) == []
    )

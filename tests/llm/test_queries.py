import zlib

import duckdb
import pytest
from pyspark.sql.functions import col, expr, isnotnull

from tests.support import to_sorted_tuples
from tramita.llm import queries, sql


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicate_classes", "top_inner_products"]
)
def test_query_matches_reference_sql(spark, sample, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{sample}/{table}.parquet'"
            )
        cursor = conn.execute(getattr(sql, name.upper()))
        columns = [column[0] for column in cursor.description]
        rows = cursor.fetchall()
    result_df = getattr(queries, name)(spark, sample)
    assert result_df.columns == columns and to_sorted_tuples(result_df) == sorted(rows)


@pytest.mark.parametrize(
    ("name", "table", "is_right", "fold", "accuracy"),
    [
        ("document_languages", "documents", "lang_pred = lang", (0, 5), 0.98),
        ("document_quality", "labels", "predicted = quality", (2, 4), 0.95),
        ("document_toxicity", "labels", "predicted = toxic", (0, 5), 0.95),
    ],
)
def test_held_out_accuracy_on_sample_tables(
    spark, sample, name, table, is_right, fold, accuracy
):
    result_df = getattr(queries, name)(spark, sample)
    rows = result_df.join(queries.read(spark, sample, table), "doc_id", "left")
    rows = rows.select(
        "doc_id", "held_out", "score", expr(is_right).alias("is_right")
    ).collect()
    assert len(rows) == queries.read(spark, sample, "documents").count()
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % fold[1] == fold[0]
        )
        assert 0 <= row.score <= 1
    correct_flags = [
        row.is_right for row in rows if row.held_out and row.is_right is not None
    ]
    assert sum(correct_flags) / len(correct_flags) >= accuracy


def test_mix_is_within_half_a_document_of_each_source_target(spark, sample):
    mix = queries.curriculum_mix(spark, sample).toPandas()
    source_stats = mix.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert source_stats["target"].sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        abs(source_stats["taken"] - source_stats["target"]) <= source_stats["size"] / 2
    ).all()
    assert (mix["taken"] <= 2 * mix["size"]).all()


def test_detects_licenses_in_exactly_the_documents_with_a_notice(spark, sample):
    docs_df = queries.read(spark, sample, "documents")
    with_notice_df = docs_df.where(
        col("text").rlike("(?i)(licensed|released) under|rights reserved")
    )
    licensed_df = queries.document_licenses(spark, sample).where(isnotnull("license"))
    assert (
        to_sorted_tuples(licensed_df, "doc_id")
        == to_sorted_tuples(with_notice_df, "doc_id")
        != []
    )

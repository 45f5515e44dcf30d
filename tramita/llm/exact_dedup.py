"""Exact deduplication by progressive refinement, using only built-in expressions.

Candidates are narrowed down by content length, then by prefix hash. Only rows that collide on both
are read again to compute a SHA-256 of their full content. Every grouping is a count with map-side
partial aggregation, so very large groups of duplicates do not cause shuffle skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tramita.llm.documents import (
    ROW_KEY,
    WHITESPACE_CHAR_CLASS,
    prefilter_by_text_hash,
    restore_input_columns,
    row_key,
    text_or_empty,
    with_keep_decisions,
)
from tramita.operators.joins import lookup_join
from tramita.sources.scratch import materialize


def content() -> Column:
    """Normalize the text for comparison by removing all ASCII whitespace."""
    return regexp_replace(text_or_empty(), f"[{WHITESPACE_CHAR_CLASS}]+", "")


def mark_duplicates(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """Annotate each row with its duplicate group's ``keep_id`` and ``group_size``, and ``kept``.

    Texts are duplicates if their ``content`` matches. The text with the most characters is kept,
    with ties broken by smallest id, nulls last. ``prefix_chars`` only affects performance.

    Null, empty and blank texts form one group. Long texts are not truncated. Identical rows are
    counted individually, and only one is kept. Empty input produces empty output. Input columns
    that share a name with the three result columns are overwritten; all others are preserved.
    """
    return _join_duplicate_flags(docs, prefix_chars).select(
        restore_input_columns(
            docs,
            keep_id=when(isnull("group_size"), col("doc_id")).otherwise(col("keep_id")),
            group_size=coalesce("group_size", lit(1)),
            kept=col("kept"),
        )
    )


def drop_duplicates(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """Return the rows that ``mark_duplicates`` keeps, with only the input columns."""
    return (
        _join_duplicate_flags(docs, prefix_chars)
        .filter("kept")
        .select(restore_input_columns(docs))
    )


def _join_duplicate_flags(docs: DataFrame, prefix_chars: int) -> DataFrame:
    texts_df = docs.select(*row_key(), "text")
    return with_keep_decisions(
        docs,
        _resolve_duplicates(texts_df, _find_candidate_hashes(texts_df, prefix_chars)),
    )


def _find_candidate_hashes(texts_df: DataFrame, prefix_chars: int) -> DataFrame:
    """Return the ``text_hash`` of rows whose content length and prefix hash match another row's."""
    candidates_df = materialize(
        texts_df.select("text_hash", content().alias("content")).select(
            "text_hash",
            octet_length("content").alias("length"),
            xxhash64(substring("content", 1, prefix_chars)).alias("prefix_hash"),
        )
    )
    for keys in (["length"], ["length", "prefix_hash"]):
        collisions_df = (
            candidates_df.groupBy(*keys).count().filter(col("count") > 1).drop("count")
        )
        candidates_df = lookup_join(candidates_df, materialize(collisions_df), keys)
    return candidates_df.select("text_hash")


def _resolve_duplicates(texts_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return one keep/drop decision per row key whose content occurs more than once.

    Texts are hashed map-side, so only digests are shuffled. False positives from the prefilter
    have unique digests and are dropped by the group size filter.
    """
    digests_df = materialize(
        prefilter_by_text_hash(texts_df, candidates_df)
        .select(
            *ROW_KEY,
            length(text_or_empty()).alias("chars"),
            unhex(sha2(content(), 256)).alias("digest"),
        )
        .groupBy(*ROW_KEY, "chars", "digest")
        .agg(count("*").alias("repeats"))
    )
    sort_key = struct(-col("chars"), isnull("doc_id"), *ROW_KEY)
    groups_df = materialize(
        digests_df.groupBy("digest")
        .agg(F.sum("repeats").alias("group_size"), F.min(sort_key).alias("best"))
        .filter(col("group_size") > 1)
    )
    return lookup_join(digests_df, groups_df, ["digest"]).select(
        *ROW_KEY,
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("best") == sort_key).alias("kept"),
        "repeats",
    )

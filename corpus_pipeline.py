"""Pipeline that turns raw documents into token ids in training order.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage
except the last preserves its input columns. See the underlying operators for how nulls, empty and
long texts, ties and duplicate rows are handled. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramita.llm import queries
from tramita.llm.curriculum import with_training_order
from tramita.llm.exact_dedup import drop_duplicates
from tramita.llm.jaccard_join import drop_near_duplicates
from tramita.llm.parity_sketch import Similarity
from tramita.llm.quality import filter_by_quality
from tramita.llm.tokenization import load_default_model, encode_documents
from tramita.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model fitted on the labelled documents in ``sf_dir``.

    If no rules are learned from the labels, all documents are kept.
    """
    training_dfs = (
        queries.read(spark, sf_dir, table) for table in ("documents", "labels")
    )
    model = queries.fit_quality_model(*training_dfs)
    return (
        filter_by_quality(docs, model, queries.MIN_QUALITY) if model.weights else docs
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component of near-duplicates.

    Two documents are linked if their five-word shingles have at least 80% Jaccard similarity.
    """
    return drop_near_duplicates(docs, Similarity(shingle_words=5, min_percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row for each time the curriculum samples a document, in training order."""
    return queries.plan_production_mix(docs).in_training_order()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, with ``shard`` and ``place`` as the sort keys."""
    ordered_df = with_training_order(docs)
    return encode_documents(
        ordered_df, load_default_model(), keep=["doc_id", "shard", "place"]
    )


PIPELINE_STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mix", mix_sources),
    ("tokenize", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return PIPELINE_STAGES[-1][1](spark, docs, sf_dir)

"""Queries that run the operators with production parameters on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, size

from tramita.llm.curriculum import MixPlan, plan_mix
from tramita.llm.exact_dedup import content, mark_duplicates
from tramita.llm.jaccard_join import cluster_near_duplicates
from tramita.llm.language import fit_profiles, identify_language
from tramita.llm.licenses import scan_licenses
from tramita.llm.max_score import quantize, top_k
from tramita.llm.parity_sketch import Similarity
from tramita.llm.quality import fit_rules, score_quality
from tramita.llm.rule_ensemble import RuleEnsemble
from tramita.llm.tokenization import load_default_model, encode_documents
from tramita.llm.toxicity import fit_toxicity, score_toxicity
from tramita.operators.joins import estimate_input_bytes
from tramita.sources.files import Folder, escape_glob
from tramita.sources.tables import table_path

# Typical Parquet row group size. A row group cannot be split across tasks.
ROW_GROUP_BYTES = 128 << 20

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5

# The fold held out from training, as (fold index, number of folds).
QUALITY_FOLD = (2, 4)
LANGUAGE_FOLD = TOXICITY_FOLD = (0, 5)

# Mixing weights at the start, middle and end of training, assigned to sources round-robin. They
# average 3, 1 and 2: the first decays, the second ramps up, and the third peaks at the midpoint.
SCHEDULES = ((4.5, 3.0, 1.5), (0.25, 1.0, 1.75), (1.0, 3.0, 1.0))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a table in ``data_dir``."""
    return spark.read.parquet(escape_glob(table_path(data_dir, table)))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file so it doesn't run as one task."""
    docs = read(spark, data_dir, "documents")
    is_single_file = Folder(spark, table_path(data_dir, "documents")).is_file()
    if is_single_file and estimate_input_bytes(docs) <= ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus word count, with at most two epochs per source."""
    return plan_mix(
        docs, lambda sources: list(islice(cycle(SCHEDULES), len(sources))), 1.5, 2
    )


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Fit the rule ensemble on the quality labels, excluding the held-out fold."""
    return fit_rules(docs, _select_training_labels(labels, "quality", QUALITY_FOLD))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its positions in the mix."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    sampled_words = (col("size") * size("positions")).alias("taken")
    plan_df = plan_production_mix(docs).by_document()
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    similarity = Similarity(shingle_words=4, min_percent=85)
    return cluster_near_duplicates(read_documents(spark, data_dir), similarity)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches by inner product for each vector whose id is divisible by 20."""
    vector = quantize(col("embedding"), scale=64).alias("vector")
    vectors = read(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score and held-out flag."""
    docs = read_documents(spark, data_dir)
    profiles = fit_profiles(docs.filter(~_is_in_fold(LANGUAGE_FOLD)))
    predictions_df = identify_language(docs, profiles)
    return predictions_df.select(
        "doc_id", _held_out_flag(LANGUAGE_FOLD), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect standard licences and notices in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored_df = score_quality(
        docs, fit_quality_model(docs, read(spark, data_dir, "labels"))
    )
    return _select_predictions(scored_df, QUALITY_FOLD, MIN_QUALITY)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 of its normalised text."""
    digest = sha2(content(), 256).alias("text_sha256")
    marked_df = mark_duplicates(
        read_documents(spark, data_dir).select("doc_id", "text", digest)
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    return encode_documents(read_documents(spark, data_dir), load_default_model())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read_documents(spark, data_dir)
    labels = _select_training_labels(
        read(spark, data_dir, "labels"), "toxic", TOXICITY_FOLD
    )
    return _select_predictions(
        score_toxicity(docs, fit_toxicity(docs, labels)), TOXICITY_FOLD, MIN_TOXICITY
    )


def _is_in_fold(fold: tuple[int, int]) -> Column:
    """Test fold membership. A null id yields null, so the row is neither trained on nor held out."""
    fold_index, n_folds = fold
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold_index


def _held_out_flag(fold: tuple[int, int]) -> Column:
    return coalesce(_is_in_fold(fold), lit(False)).alias("held_out")


def _select_training_labels(
    labels: DataFrame, column: str, fold: tuple[int, int]
) -> DataFrame:
    return labels.filter(~_is_in_fold(fold)).select(
        "doc_id", col(column).alias("label")
    )


def _select_predictions(
    scored_df: DataFrame, fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", _held_out_flag(fold), "score", predicted)

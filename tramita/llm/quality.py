"""An interpretable quality classifier built from a few weighted rules over text statistics.

The rules compile to one column expression, and scoring is a single scan without a shuffle.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tramita.llm import arrays
from tramita.llm.documents import (
    WHITESPACE_BYTES,
    LabelledSample,
    alias_input_columns,
    restore_input_columns,
    text_or_empty,
)
from tramita.llm.rule_ensemble import RuleEnsemble, fit_ensemble
from tramita.operators.shaping import with_computed_columns

STATISTICS = (
    "words",
    "chars_per_word",
    "words_per_line",
    "distinct_word_share",
    "repeated_line_share",
    "capital_share",
    "digit_share",
    "stops_per_word",
    "symbols_per_word",
)

# Punctuation expected in normal prose. All other punctuation is classified as a symbol.
_PUNCTUATION_CHARS = ".,;:'\"()-‘’“”、。，"

_KINDS = _SPACE, _SMALL, _CAPITAL, _DIGIT, _STOP, _SYMBOL = range(6)


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 10_000,
    trees: int = 40,
    depth: int = 4,
    l1: float = 1.0,
) -> RuleEnsemble:
    """Fit a rule ensemble on a ``LabelledSample`` of at most ``texts_per_label`` texts per class.

    If either class is missing, the model has no rules and predicts the positive class prior.
    """
    sample = LabelledSample.of(docs, labels, texts_per_label)
    if not all(sample.known):
        return RuleEnsemble(sample.prior_log_odds, {})
    examples = with_statistics(sample.rows).drop("text").toArrow().sort_by("doc_id")
    features = {name: examples[name].to_numpy() for name in STATISTICS}
    model = fit_ensemble(features, examples["label"].to_numpy(), trees, depth, l1)
    return replace(model, intercept=model.intercept + sample.log_odds_correction)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a ``score`` column with the probability (0 to 1) that each text is high quality.

    Texts are never truncated. Null text is treated as empty, and all statistics of an empty text
    are 0. Identical texts get identical scores, duplicate rows are preserved, and empty input
    returns no rows. An existing ``score`` column is replaced, and all other columns pass through.
    """
    stats_df = with_statistics(docs.select(*alias_input_columns(docs), "text"))
    return stats_df.select(restore_input_columns(docs, score=model.score()))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float
) -> DataFrame:
    """Keep rows that ``score_quality`` scores at least ``min_score``, preserving the schema."""
    stats_df = with_statistics(docs.select(*alias_input_columns(docs), "text"))
    return stats_df.filter(model.score() >= min_score).select(
        restore_input_columns(docs)
    )


def with_statistics(df: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns computed from ``text``. Character ratios exclude whitespace."""
    char_classes = _build_char_class_table()

    @arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics_udf(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        byte_lengths = pc.binary_length(texts).to_numpy()
        chunks = arrays.iter_chunk_slices(
            byte_lengths, arrays.CHUNK_BYTES, arrays.CHUNK_ROWS
        )
        return pa.concat_arrays(
            [_compute_statistics(texts[chunk], char_classes) for chunk in chunks]
        )

    arrays.limit_arrow_batch_size(df.sparkSession)
    stats_df = with_computed_columns(df, _measured=statistics_udf(text_or_empty()))
    return stats_df.select("*", "_measured.*").drop("_measured")


def _build_char_class_table() -> np.ndarray:
    categories = arrays.unicode_categories()
    major_categories = categories.astype("U1")
    conditions = [
        categories == "Lu",
        (major_categories == "L") | (major_categories == "M"),
        major_categories == "N",
        major_categories == "Z",
    ]
    char_classes = np.select(
        conditions, [_CAPITAL, _SMALL, _DIGIT, _SPACE], _SYMBOL
    ).astype(np.uint8)
    char_classes[list(WHITESPACE_BYTES)] = _SPACE
    char_classes[[ord(char) for char in _PUNCTUATION_CHARS]] = _STOP
    return char_classes


def _compute_statistics(
    texts: pa.StringArray, char_classes: np.ndarray
) -> pa.StructArray:
    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def count_total_and_distinct(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = arrays.hash_words(texts, separators)
        return counts, arrays.unique_per_segment(hashes, counts)[1]

    code_points, lengths = arrays.to_code_points(texts)
    bin_ids = arrays.counts_to_segment_ids(lengths) * len(_KINDS) + char_classes.take(
        code_points, mode="clip"
    )
    class_counts = (
        np.bincount(bin_ids, minlength=len(texts) * len(_KINDS))
        .reshape(len(texts), -1)
        .T
    )
    n_chars = lengths - class_counts[_SPACE]
    n_words, n_distinct_words = count_total_and_distinct(WHITESPACE_BYTES)
    n_lines, n_distinct_lines = count_total_and_distinct(b"\n\r")
    stats = {
        "words": n_words.astype(float),
        "chars_per_word": safe_divide(n_chars, n_words),
        "words_per_line": safe_divide(n_words, n_lines),
        "distinct_word_share": safe_divide(n_distinct_words, n_words),
        "repeated_line_share": safe_divide(n_lines - n_distinct_lines, n_lines),
        "capital_share": safe_divide(class_counts[_CAPITAL], n_chars),
        "digit_share": safe_divide(class_counts[_DIGIT], n_chars),
        "stops_per_word": safe_divide(class_counts[_STOP], n_words),
        "symbols_per_word": safe_divide(class_counts[_SYMBOL], n_words),
    }
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)

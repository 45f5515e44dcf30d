"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the top n-grams of one to three characters in descending order of frequency. They
are extracted from lowercased words padded with a space at each end. The distance between a document
and a language is the out-of-place measure: the sum of the rank differences between the two profiles
over the document's n-grams. The nearest language is predicted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, inline, isnotnull, row_number

from tramita.llm import arrays
from tramita.llm.documents import draw
from tramita.sources.scratch import materialize

UNDETERMINED = "und"

# Cap the number of languages, because all profiles are sent to every executor.
MAX_LANGUAGES = 2000

# A letter's code point fits in 18 bits, so an n-gram and its text's index in the chunk fit in 64.
_CHAR_BITS = 18
_GRAM_BITS = 3 * _CHAR_BITS
_TEXTS_PER_CHUNK = 1 << (64 - _GRAM_BITS)
_SHIFTS = (2 * _CHAR_BITS, _CHAR_BITS, 0)
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """N-grams per language, most frequent first. A missing n-gram has distance ``penalty``."""

    grams: Mapping[str, Sequence[str]]
    penalty: int


def fit_profiles(
    docs: DataFrame, profile_size: int = 1000, texts_per_language: int = 10_000
) -> LanguageProfiles:
    """Fit a profile for each value of ``lang``, using untruncated texts.

    Languages with more than ``texts_per_language`` rows are downsampled by hash to about that many.
    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by code point. Empty input returns no profiles.
    """
    labelled = docs.where(isnotnull("lang")).select("doc_id", "lang", "text")
    language_counts = materialize(labelled.groupBy("lang").count())
    if language_counts.count() > MAX_LANGUAGES:
        raise ValueError(
            f"profiles can't be learned for more than {MAX_LANGUAGES} languages"
        )
    sample = labelled.join(broadcast(language_counts), "lang").where(
        draw("doc_id", "text") * col("count") < texts_per_language
    )
    lowercase_table, _ = _build_char_tables()

    def count_chunk_ngrams(texts: pa.StringArray) -> list:
        text_idx, ngrams, counts = _count_ngrams(texts, lowercase_table)
        entries = pa.StructArray.from_arrays([ngrams, counts], ["gram", "uses"])
        return [arrays.as_lists(entries, np.bincount(text_idx, minlength=len(texts)))]

    ngram_counts = arrays.map_texts(
        sample.select("lang", "text"),
        count_chunk_ngrams,
        "grams array<struct<gram: long, uses: long>>",
        chunk_rows=_TEXTS_PER_CHUNK,
    )
    rank_window = Window.partitionBy("lang").orderBy(desc("uses"), "gram")
    ranked = (
        ngram_counts.select("lang", inline("grams"))
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
        .select("lang", row_number().over(rank_window).alias("rank"), "gram")
        .where(col("rank") <= profile_size)
    )
    profiles: dict[str, list[str]] = {}
    for language, _, ngram in sorted(ranked.collect()):
        profiles.setdefault(language, []).append(_unpack_ngram(ngram))
    return LanguageProfiles(profiles, profile_size)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, document_grams: int = 300
) -> DataFrame:
    """Return ``doc_id``, the nearest language as ``lang_pred``, and a ``score`` for each row.

    The score ranges from 0 to 1 and equals 1 - distance / maximum possible distance. N-grams are
    counted over the full text, and the ``document_grams`` most frequent ones are compared.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if there are no
    profiles. Ties go to the first language in code point order. Null ids and duplicate rows are
    preserved, empty input returns no rows, and other columns are ignored.
    """
    lowercase_table, is_letter = _build_char_tables()
    languages = sorted(profiles.grams)
    packed_profiles = [
        np.array([_pack_ngram(ngram) for ngram in profiles.grams[lang]])
        for lang in languages
    ]
    vocabulary = pd.Index(np.unique(np.concatenate([[0], *packed_profiles])))
    profile_ngram_ids = [vocabulary.get_indexer(ngrams) for ngrams in packed_profiles]
    penalty = max(profiles.penalty, document_grams)

    def predict_chunk(texts: pa.StringArray) -> list:
        text_idx, ngrams, counts = _count_ngrams(texts, lowercase_table)
        frequency_order = np.argsort((text_idx << 40) - counts, kind="stable")
        doc_ranks = arrays.counts_to_segment_positions(
            np.bincount(text_idx, minlength=len(texts))
        )
        is_top = doc_ranks < document_grams
        doc_ngram_ids = vocabulary.get_indexer(ngrams[frequency_order[is_top]])
        text_idx = text_idx[is_top]
        doc_ranks = doc_ranks[is_top]

        nearest = np.full(len(texts), len(languages))
        min_distance = np.full(len(texts), np.inf)
        has_letter = _has_letter(texts, is_letter)
        for lang_idx, ngram_ids in enumerate(profile_ngram_ids):
            lang_ranks = np.full(len(vocabulary) + 1, 2 * penalty)
            lang_ranks[ngram_ids] = np.arange(len(ngram_ids))
            out_of_place = np.minimum(
                abs(lang_ranks[doc_ngram_ids] - doc_ranks), penalty
            )
            distance = np.bincount(text_idx, out_of_place, len(texts))
            is_nearer = has_letter & (distance < min_distance)
            nearest[is_nearer], min_distance[is_nearer] = lang_idx, distance[is_nearer]
        max_distance = penalty * np.maximum(
            np.bincount(text_idx, minlength=len(texts)), 1
        )
        labels = pa.array([*languages, UNDETERMINED])
        return [labels.take(nearest), np.maximum(1 - min_distance / max_distance, 0)]

    texts = docs.select("doc_id", "text")
    prediction_schema = "lang_pred string, score double"
    return arrays.map_texts(
        texts, predict_chunk, prediction_schema, chunk_rows=_TEXTS_PER_CHUNK
    )


def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the lowercase and is-letter lookup tables, indexed by code point.

    The lowercase table maps everything except letters and marks to a space.
    """
    categories = arrays.unicode_categories().astype("U1")
    word_code_points = np.flatnonzero((categories == "L") | (categories == "M"))
    lowercase_table = np.full(len(categories), _SPACE, dtype=np.uint32)
    lowercase_table[word_code_points] = [
        ord(chr(cp).lower()[0]) for cp in word_code_points.tolist()
    ]
    return lowercase_table, categories == "L"


def _has_letter(texts: pa.StringArray, is_letter: np.ndarray) -> np.ndarray:
    code_points, lengths = arrays.to_code_points(
        pc.binary_join_element_wise(texts, " ", "")
    )
    letter_mask = is_letter.take(code_points, mode="clip")
    return np.logical_or.reduceat(letter_mask, arrays.counts_to_offsets(lengths)[:-1])


def _count_ngrams(
    texts: pa.StringArray, lowercase_table: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return arrays of text indices, packed n-grams and counts, sorted by text and n-gram."""
    code_points, lengths = arrays.to_code_points(
        pc.binary_join_element_wise(" ", texts, " ", "")
    )
    chars = lowercase_table.take(code_points, mode="clip").astype(np.uint64)
    in_word = chars != _SPACE
    key_prefixes = np.arange(len(texts), dtype=np.uint64) << _GRAM_BITS
    unigrams = np.repeat(key_prefixes, lengths) | chars << _SHIFTS[0]
    bigrams = unigrams[:-1] | chars[1:] << _SHIFTS[1]
    trigrams = bigrams[:-1] | chars[2:]
    keys = np.concatenate(
        [
            unigrams[in_word],
            bigrams[in_word[:-1] | in_word[1:]],
            trigrams[in_word[1:-1]],
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    return (
        (keys >> _GRAM_BITS).view(np.int64),
        (keys % (1 << _GRAM_BITS)).view(np.int64),
        counts,
    )


def _pack_ngram(ngram: str) -> int:
    return sum(ord(char) << shift for char, shift in zip(ngram, _SHIFTS))


def _unpack_ngram(packed: int) -> str:
    return "".join(
        chr((packed >> shift) % (1 << _CHAR_BITS)) for shift in _SHIFTS
    ).rstrip("\0")

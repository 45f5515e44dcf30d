"""Shared operator helpers for row keys, passthrough columns and training data sampling."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tramita.operators.joins import (
    broadcast_if_small,
    equi_join,
    is_broadcastable,
    lookup_join,
)
from tramita.operators.shaping import union_by_name
from tramita.sources.scratch import materialize

# ASCII whitespace, as bytes and as the body of a regex character class.
WHITESPACE_BYTES = b" \t\n\v\f\r"
WHITESPACE_CHAR_CLASS = r"\x20\x09-\x0D"

# Key for joining results back to input rows. The hash allows for null and non-unique ids.
ROW_KEY = ["doc_id", "text_hash"]

# Maximum size of the broadcast bitmap of text hashes, in 64-bit words.
BITMAP_WORDS = 1 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_key() -> list[Column]:
    """Return the column expressions for ``ROW_KEY``."""
    return [col("doc_id"), xxhash64(text_or_empty()).alias("text_hash")]


def draw(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def alias_input_columns(docs: DataFrame) -> list[Column]:
    """Alias the input columns to temporary names that can't collide with intermediate columns."""
    quoted_names = ("`" + name.replace("`", "``") + "`" for name in docs.columns)
    return [
        col(name).alias(f"_carried_{index}") for index, name in enumerate(quoted_names)
    ]


def restore_input_columns(docs: DataFrame, **new_columns: Column) -> list[Column]:
    """Undo ``alias_input_columns`` and append ``new_columns``, replacing any with the same name."""
    input_columns = [
        col(f"_carried_{index}").alias(name)
        for index, name in enumerate(docs.columns)
        if name.lower() not in new_columns
    ]
    return [
        *input_columns,
        *(column.alias(name) for name, column in new_columns.items()),
    ]


def prefilter_by_text_hash(df: DataFrame, hashes_df: DataFrame) -> DataFrame:
    """Keep rows whose ``text_hash`` may be in ``hashes_df``, without shuffling ``df``.

    Uses a bounded broadcast bitmap: no false negatives, but more false positives as it fills.
    """
    word_index = pmod(shiftright("text_hash", 6), lit(BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, int(text_hash & 63))")
    bitmap_df = hashes_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap_df), is_set, "left_semi")


def join_on_row_key(
    df: DataFrame, materialized_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join to a materialized DataFrame on ``ROW_KEY``, broadcasting it if it is small.

    Only exact duplicates share this key. Adaptive query execution handles that skew, which avoids
    an extra scan of all texts to detect hot keys.
    """
    if how == "inner" and not is_broadcastable(materialized_df):
        df = prefilter_by_text_hash(df, materialized_df)
    return equi_join(
        df, broadcast_if_small(materialized_df), ROW_KEY, how, null_safe=True
    )


def with_keep_decisions(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Join keep/drop decisions to the aliased input rows, defaulting ``kept`` to true.

    ``decisions_df`` has at most one row per ``ROW_KEY``, with a ``kept`` flag and the key's row
    count in ``repeats``. If several rows share a kept key, only one of them is marked as kept.
    """
    decisions_df = materialize(decisions_df)
    keyed_df = docs.select(*alias_input_columns(docs), *row_key())
    flagged_df = join_on_row_key(keyed_df, decisions_df, "left").fillna(
        {"kept": True, "repeats": 1}
    )
    is_tied = col("kept") & (col("repeats") > 1)
    if decisions_df.filter(is_tied).isEmpty():
        return flagged_df
    # Materialize so that the aggregation and the join see the same generated ids.
    tied_df = materialize(
        flagged_df.filter(is_tied).withColumn("number", monotonically_increasing_id())
    )
    min_ids_df = tied_df.groupBy(*ROW_KEY).agg(F.min("number").alias("lowest"))
    resolved_df = lookup_join(tied_df, min_ids_df, ROW_KEY, null_safe=True).withColumn(
        "kept", col("number") == col("lowest")
    )
    return flagged_df.filter(~is_tied).unionByName(resolved_df.drop("number", "lowest"))


@dataclass(frozen=True)
class LabelledSample:
    """Sampled ``rows`` (``doc_id``, ``label``, ``text``) and pre-sampling id counts per label."""

    rows: DataFrame
    known: tuple[int, int]
    per_label: int

    @classmethod
    def of(
        cls, docs: DataFrame, labels_df: DataFrame, per_label: int
    ) -> LabelledSample:
        """Build a hash-based stratified sample of up to ``per_label`` full texts per label.

        ``labels_df`` has ``doc_id`` and a ``label`` of 0 or 1. Null ids and labels, ids with
        conflicting labels and ids without a document are excluded. If an id has several texts, the
        lexicographically greatest is used.
        """
        label = col("label").cast("int")
        valid_labels_df = materialize(
            labels_df.filter(label.isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
            .filter(col("label") == col("highest"))
            .join(docs.select("doc_id").distinct(), "doc_id")
            .select("doc_id", "label", draw("doc_id").alias("draw"))
        )
        counts = tuple(
            valid_labels_df.agg(count_if(label == 0), count_if(label == 1)).first()
        )
        # Downsample before the limit, or every task would emit its own ``per_label`` rows.
        sampled_ids_df = union_by_name(
            valid_labels_df.filter(
                (label == value) & (col("draw") * count < 2 * per_label)
            )
            .orderBy("draw", "doc_id")
            .limit(per_label)
            for value, count in enumerate(counts)
        )
        texts_df = docs.select("doc_id", "text").join(
            broadcast(sampled_ids_df), "doc_id"
        )
        sample_df = texts_df.groupBy("doc_id", "label").agg(
            F.max(text_or_empty()).alias("text")
        )
        return cls(materialize(sample_df), counts, per_label)

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds of label 1, with add-one smoothing."""
        return math.log((self.known[1] + 1) / (self.known[0] + 1))

    @property
    def log_odds_correction(self) -> float:
        """The offset to add to a model's intercept to correct for per-label sampling rates."""
        downsampling_factors = [max(count / self.per_label, 1) for count in self.known]
        return math.log(downsampling_factors[1] / downsampling_factors[0])


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability with the logistic function."""
    return 1 / (1 + exp(-log_odds))

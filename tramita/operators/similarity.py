"""Fuzzy matching of strings within edit distance two, without comparing all pairs.

Each string is split into segments. Two edits affect at most two segments, so the others appear
unchanged in any match, at positions that can shift only slightly. Strings are joined on a signature
(a hash of the unchanged segments), and only the resulting candidate pairs are compared in full,
with no false negatives (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012). Large blocks use more
segments, which takes more signatures per string but prevents two names from becoming candidates
just because they share a common first name.

Hot signatures, those shared by many strings, are split using the two excluded segments: for
matching strings, these become equal after deleting at most two characters from each (Bocek, Hunt
and Stiller, "Fast similarity search in large dictionaries", 2007). For very long strings, the
deletion variants outnumber the strings that share the signature. Those are compared directly, using
a salted join.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode_outer,
    expr,
    floor,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    log2,
    octet_length,
    overlay,
    reverse,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)

from tramita.operators.joins import balanced_join, equi_join, lookup_join
from tramita.sources.scratch import materialize

MAX_EDITS = 2

# Segments per string. Blocks with more than LARGE_BLOCK reference strings use FINE_SEGMENTS.
SEGMENTS, FINE_SEGMENTS = 3, 5
LARGE_BLOCK = 5000

# A signature is hot if more than this many reference strings share it.
CROWD = 100

# Always split a hot signature with up to this many deletion variants per string. Above that, split
# only if the variants don't outnumber the strings that share the signature.
FEW_DELETIONS = 1000

# Strings longer than this many bytes are compared with their common prefix and suffix stripped.
LONG_TEXT = 100


class _EditLayout(NamedTuple):
    """One placement of two edits, in segments ``first`` and ``second`` out of ``segments``.

    ``growth`` is the change in string length, and ``shift`` is the offset of the substring between
    the two edited segments.
    """

    segments: int
    first: int
    second: int
    growth: int
    shift: int


def find_fuzzy_matches(
    df: DataFrame, reference_df: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Match each ``text`` to the reference strings in its block within edit distance two.

    Both DataFrames hold distinct rows of the blocking keys and ``text``. The result adds the match,
    ``other``, and ``distance``, the Levenshtein distance in code points.
    """
    return _filter_by_edit_distance(
        generate_candidate_pairs(
            df, reference_df, block_keys, range(-MAX_EDITS, MAX_EDITS + 1)
        )
    )


def find_fuzzy_pairs(df: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Find the pairs of different strings in the same block within edit distance two.

    Each pair appears once, with the same schema as ``find_fuzzy_matches``.
    """
    is_canonical_order = (length("text") > length("other")) | (
        col("text") < col("other")
    )
    return _filter_by_edit_distance(
        generate_candidate_pairs(df, df, block_keys, range(MAX_EDITS + 1)).filter(
            is_canonical_order
        )
    )


def generate_candidate_pairs(
    df: DataFrame,
    reference_df: DataFrame,
    block_keys: Sequence[str],
    length_deltas: range,
) -> DataFrame:
    """Generate candidate pairs where ``length(text) - length(other)`` is in ``length_deltas``."""
    blocks = reference_df.groupBy(*block_keys).agg(
        (F.count("*") > LARGE_BLOCK).alias("is_large")
    )
    large_blocks = materialize(blocks.filter("is_large"))
    probes = _with_signatures(
        lookup_join(df, large_blocks, block_keys, "left"),
        block_keys,
        length_deltas,
        (-1, 0, 1),
    )
    index = _with_signatures(
        lookup_join(reference_df, large_blocks, block_keys, "left"),
        block_keys,
        [0],
        [0],
    )
    hot_signatures = materialize(
        index.groupBy("signature")
        .agg(
            F.count("*").alias("count"),
            (F.max(length("rest")) ** 2 / 2).alias("deletions"),
        )
        .filter(col("count") > CROWD)
    )
    should_split = col("deletions") <= greatest("count", lit(FEW_DELETIONS))
    num_to_split, num_to_salt = hot_signatures.agg(
        count_if(should_split), count_if(~should_split)
    ).first()
    if num_to_split:
        probes, index = (
            _split_hot_signatures(side, hot_signatures.filter(should_split))
            for side in (probes, index)
        )
    # Force a sort-merge join: size estimates ignore the signature fan-out, so broadcast is unsafe.
    reference_signatures = index.select("signature", col("text").alias("other")).hint(
        "merge"
    )
    join_fn = balanced_join if num_to_salt else equi_join
    pairs = join_fn(
        probes.select(*block_keys, "text", "signature"),
        reference_signatures,
        ["signature"],
        "inner",
    )
    return pairs.drop("signature")


def _filter_by_edit_distance(pairs: DataFrame) -> DataFrame:
    text_pair = array("text", "other")
    # Spark's levenshtein is quadratic even over shared text, so strip long strings' common affixes.
    stripped = transform(
        transform(array(text_pair), _reverse_after_common_prefix),
        _reverse_after_common_prefix,
    )
    stripped_distance = transform(
        stripped, lambda two: levenshtein(two[0], two[1], MAX_EDITS)
    )[0]
    distance = when(octet_length("text") > LONG_TEXT, stripped_distance).otherwise(
        levenshtein("text", "other", MAX_EDITS)
    )
    return (
        pairs.withColumn("distance", distance).filter(col("distance") >= 0).distinct()
    )


def _reverse_after_common_prefix(two: Column) -> Column:
    """Strip the common prefix of two strings by binary search and reverse the remainders."""

    def strip_prefix(suffixes: Column, exponent: Column) -> Column:
        step = F.pow(2, exponent).cast("int")
        has_common_prefix = left(suffixes[0], step) == left(suffixes[1], step)
        stripped = transform(suffixes, lambda suffix: substr(suffix, step + 1))
        return when(has_common_prefix, stripped).otherwise(suffixes)

    exponents = sequence(floor(log2(octet_length(two[0]) + 1)), lit(0))
    return transform(
        aggregate(exponents, two, strip_prefix), lambda suffix: reverse(suffix)
    )


def _build_edit_layouts(
    num_segments: int, length_deltas: Sequence[int], shifts: Sequence[int]
) -> Column:
    """Build an array of all edit layouts for the given length deltas and shifts.

    Adjacent segments have nothing between them, so their shift is always 0.
    """
    layouts = []
    for first, second in combinations(range(num_segments), 2):
        for length_delta in length_deltas:
            valid_shifts = (
                [0]
                if second == first + 1
                else [s for s in shifts if abs(length_delta - s) <= 1]
            )
            layouts += [
                _EditLayout(num_segments, first, second, length_delta, shift)
                for shift in valid_shifts
            ]
    return expr(f"array({', '.join(f'struct{tuple(layout)}' for layout in layouts)})")


def _with_signatures(
    df: DataFrame,
    block_keys: Sequence[str],
    length_deltas: Sequence[int],
    shifts: Sequence[int],
) -> DataFrame:
    """Return one row per string and edit layout.

    ``signature`` hashes the unedited segments, and ``rest`` concatenates the edited ones.
    """
    coarse, fine = (
        _build_edit_layouts(count, length_deltas, shifts)
        for count in (SEGMENTS, FINE_SEGMENTS)
    )
    layout = inline(when(col("is_large"), fine).otherwise(coarse)).alias(
        *_EditLayout._fields
    )
    exploded = df.withColumn("length", length("text")).select(
        *block_keys, "text", "length", layout
    )
    text, (num_segments, first, second, length_delta, shift) = col("text"), map(
        col, _EditLayout._fields
    )
    unedited_length = col("length") - length_delta

    def segment_start(segment: Column) -> Column:
        return floor(segment * unedited_length / num_segments).cast("int")

    def substring(start: Column, end: Column) -> Column:
        return text.substr(start + 1, end - start)

    edit_start = segment_start(first)
    edit_end = segment_start(second + 1) + length_delta
    middle_start = segment_start(first + 1) + shift
    middle_end = segment_start(second) + shift
    prefix = substring(lit(0), edit_start)
    suffix = substring(edit_end, col("length"))
    middle = substring(middle_start, middle_end)
    signature = xxhash64(
        *block_keys, unedited_length, first, second, prefix, middle, suffix
    )
    edited_segments = concat(
        substring(edit_start, least(middle_start, edit_end)),
        substring(middle_end, edit_end),
    )
    return exploded.select(
        *block_keys, "text", signature.alias("signature"), edited_segments.alias("rest")
    )


def _split_hot_signatures(df: DataFrame, hot_signatures: DataFrame) -> DataFrame:
    """Split each hot signature into one per variant of ``rest`` with up to two characters deleted."""

    def delete_char(text: Column, position: Column) -> Column:
        return overlay(text, lit(""), position, lit(1))

    def explode_positions(start: Column) -> Column:
        # Deleting at a position past the end leaves the string unchanged.
        positions = sequence(start, greatest(start, length("rest") + 1))
        return explode_outer(when(col("count").isNotNull(), positions))

    variant = coalesce(delete_char(col("rest"), col("place")), lit(""))
    return (
        lookup_join(df, hot_signatures, ["signature"], "left")
        .withColumn("place", explode_positions(lit(1)))
        .withColumn("rest", variant)
        .withColumn("place", explode_positions(col("place")))
        .withColumn("signature", xxhash64("signature", variant))
        .select(df.drop("rest").columns)
        .distinct()
    )

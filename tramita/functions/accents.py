"""Accent removal for any Unicode script, using built-in expressions that allow predicate pushdown.

Spark SQL has no Unicode normalization, and Java library calls are treated as non-deterministic,
so the lookup tables are built from Python's Unicode database. Most characters map to a single base
letter via ``translate``. Only strings containing the exceptions are processed per character.
"""

from __future__ import annotations

import unicodedata
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

# No character beyond the first three Unicode planes decomposes or combines.
_CODE_POINTS = range(0x30000)

# Hangul syllables and the jamo they decompose into: leading consonant, vowel, trailing consonant.
_FIRST_SYLLABLE, _LAST_SYLLABLE = "가", "힣"
_LEADS, _VOWELS, _TAILS = (
    "".join(map(chr, range(first, last + 1)))
    for first, last in [(0x1100, 0x1112), (0x1161, 0x1175), (0x11A8, 0x11C2)]
)


def strip_accents(text: Column) -> Column:
    """Apply canonical decomposition (NFD) and remove nonspacing marks."""
    single_char_map, multichar_map = _build_decomposition_maps()
    _, spacing_marks = _get_combining_marks()
    needs_slow_path = text.rlike(
        f"[{_FIRST_SYLLABLE}-{_LAST_SYLLABLE}{''.join(multichar_map)}{spacing_marks}]"
    )
    expanded = when(
        needs_slow_path,
        _reorder_combining_marks(_expand_multichar_decompositions(text)),
    ).otherwise(text)
    translated = translate(
        expanded, "".join(single_char_map), "".join(single_char_map.values())
    )
    return regexp_replace(translated, r"\p{Mn}+", "")


def _expand_multichar_decompositions(text: Column) -> Column:
    """Expand characters that decompose into multiple base characters, including Hangul."""
    serialized_map = ",".join(
        f"{char}:{base}" for char, base in _build_decomposition_maps()[1].items()
    )
    syllable_index = f"(ascii(part) - {ord(_FIRST_SYLLABLE)})"
    tail_count = len(_TAILS) + 1
    decomposition_sql = f"""
        CASE WHEN part >= '{_FIRST_SYLLABLE}' AND part <= '{_LAST_SYLLABLE}' THEN concat(
            substr('{_LEADS}', int({syllable_index} / {tail_count * len(_VOWELS)}) + 1, 1),
            substr('{_VOWELS}', int({syllable_index} / {tail_count}) % {len(_VOWELS)} + 1, 1),
            trim(substr(' {_TAILS}', {syllable_index} % {tail_count} + 1, 1))
        ) ELSE coalesce(str_to_map('{serialized_map}')[part], part) END
    """
    return _transform_parts(text, "(?s).", decomposition_sql)


def _reorder_combining_marks(text: Column) -> Column:
    """Sort the spacing marks in each run of combining marks by canonical combining class."""
    marks, spacing_marks = _get_combining_marks()
    marks_by_class = [
        "".join(members) for _, members in groupby(spacing_marks, unicodedata.combining)
    ]
    removal_patterns = [
        f"[{spacing_marks}]",
        *(f"[^{members}]" for members in marks_by_class),
    ]
    concat_args = ", ".join(
        f"regexp_replace(part, '{pattern}', '')" for pattern in removal_patterns
    )
    return _transform_parts(text, f"(?s)[{marks}]+|.", f"concat({concat_args})")


def _transform_parts(text: Column, pattern: str, sql: str) -> Column:
    parts = regexp_extract_all(text, lit(pattern), 0)
    return array_join(call_function("transform", parts, expr(f"part -> {sql}")), "")


@cache
def _build_decomposition_maps() -> tuple[dict[str, str], dict[str, str]]:
    """Build maps of single- and multi-character accent-free decompositions, excluding Hangul."""
    single_char_map, multichar_map = {}, {}
    for char in filter(unicodedata.decomposition, map(chr, _CODE_POINTS)):
        decomposed = unicodedata.normalize("NFD", char)
        base = "".join(
            part for part in decomposed if unicodedata.category(part) != "Mn"
        )
        if base not in ("", char):
            (single_char_map if len(base) == 1 else multichar_map)[char] = base
    return single_char_map, multichar_map


@cache
def _get_combining_marks() -> tuple[str, str]:
    """Return all marks that NFD reorders, and the spacing subset sorted by combining class."""
    chars = map(chr, _CODE_POINTS)
    marks = [
        char
        for char in chars
        if unicodedata.combining(unicodedata.normalize("NFD", char)[0])
    ]
    spacing_marks = (mark for mark in marks if unicodedata.category(mark) != "Mn")
    return "".join(marks), "".join(sorted(spacing_marks, key=unicodedata.combining))

"""Text normalization: trimming, accent removal and header normalization."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    substring_index,
    translate,
    upper,
    when,
)

from tramita.functions.accents import strip_accents

# The characters that have the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Characters to replace or drop when converting a lowercased report header to a column name.
HEADER_REPLACEMENTS = {
    " ": "_",
    "-": "_",
    "á": "a",
    "é": "e",
    "í": "i",
    "ó": "o",
    "ú": "u",
    "ñ": "n",
}
HEADER_DROPPED_CHARS = ".%()°"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only strips spaces."""
    return btrim(text, lit(WHITESPACE))


def fold(text: Column | str) -> Column:
    """Trim and remove accents (decompose to NFD, drop nonspacing marks), preserving case."""
    trimmed = trim(text)
    has_non_ascii = octet_length(text) > length(text)
    return when(has_non_ascii, strip_accents(trimmed)).otherwise(trimmed)


def site_key(site: Column | str) -> Column:
    """Normalize a site name for matching: trim, remove accents and uppercase."""
    return upper(fold(site))


def message_pattern(message: Column | str) -> Column:
    """Normalize a message's first line and mask its numbers, dropping the trace that follows."""
    first_line = lower(fold(substring_index(message, "\n", 1)))
    return regexp_replace(
        regexp_replace(first_line, "[0-9]+", "#"), f"[{WHITESPACE}]+", " "
    )


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Return whether the lowercased text contains any of the keywords, or false if it is null."""
    lowered = lower(text)
    return coalesce(
        reduce(or_, [lowered.contains(word) for word in keywords]), lit(False)
    )


def normal_header(header: Column) -> Column:
    """Normalize raw report headers stored as column values into column names."""
    source_chars = "".join(HEADER_REPLACEMENTS) + HEADER_DROPPED_CHARS
    return translate(lower(header), source_chars, "".join(HEADER_REPLACEMENTS.values()))


def normalize_column_name(header: str) -> str:
    """Normalize a raw report header from a schema into a column name."""
    return header.lower().translate(
        str.maketrans(HEADER_REPLACEMENTS | dict.fromkeys(HEADER_DROPPED_CHARS))
    )

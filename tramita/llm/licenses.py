"""License detection by the Dice coefficient of word bigrams, using only built-in Spark expressions.

A license can span a whole document, a single line or a block of lines, so all three span types are
compared. For sets of a and b bigrams, the coefficient is at most 2 min(a, b) / (a + b). This bound
prunes templates by size and skips spans with too few bigrams in the template vocabulary. Templates
are embedded in the query plan as literals, so the scan needs no join or shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    concat,
    expr,
    flatten,
    from_json,
    get,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tramita.llm.documents import text_or_empty
from tramita.llm.license_templates import standard_templates
from tramita.operators.shaping import listed, with_computed_columns

# The copyright holder and year vary between uses of a license, so they are stripped.
_COPYRIGHT_HOLDER_PATTERN = (
    r"^\W*(copyright\W+(c\W+)?|\(c\)\W*|©\W*)\d{4}.*?(?=all rights reserved|$)"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_percent: int = 80,
) -> DataFrame:
    """Return each row's ``doc_id``, best-matching ``license``, ``dice`` score and all ``findings``.

    ``templates`` holds (license, text) pairs and defaults to ``standard_templates``. Matching
    ignores case, punctuation, comment markers, copyright holders and the "licence"/"license"
    spelling. A finding is a span from ``first_line`` to ``last_line`` with its most similar
    template, reported if their Dice coefficient reaches ``min_percent``. A block is a maximal run
    of lines made up mostly of template bigrams. The best finding has the most ``shared`` bigrams,
    then the highest coefficient; remaining ties go to the license name that sorts last.

    Null texts, empty texts and texts without findings get a null license and a coefficient of 0.
    Texts are never truncated. Null ids and duplicate rows are preserved, empty input returns no
    rows, and other columns are ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    compiled = _compile_templates(
        docs.sparkSession, standard_templates() if templates is None else templates
    )
    template_array = _typed_literal(
        compiled, "array<struct<license: string, bigrams: array<long>>>"
    )
    vocabulary = sorted(
        {bigram for template in compiled for bigram in template["bigrams"]}
    )
    in_vocabulary = f"bigram IN ({', '.join(map(str, vocabulary)) or 'NULL'})"

    def can_reach_threshold(
        overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        return (
            overlap.cast("long") * 200
            >= (left_size.cast("long") + right_size) * min_percent
        )

    def find_best_match(span: Column, bigrams: Column) -> Column:
        span_size = size(bigrams)

        def passes_size_filter(template: Column) -> Column:
            template_size = size(template["bigrams"])
            return can_reach_threshold(
                least(span_size, template_size), span_size, template_size
            )

        def score_template(template: Column) -> Column:
            total_size = span_size + size(template["bigrams"])
            return _evaluate_once(
                size(array_intersect(bigrams, template["bigrams"])),
                lambda overlap: struct(
                    (2 * overlap / total_size).alias("dice"),
                    template["license"].alias("license"),
                    overlap.alias("shared"),
                    span[0].alias("first_line"),
                    span[1].alias("last_line"),
                ),
            )

        return array_max(
            transform(F.filter(template_array, passes_size_filter), score_template)
        )

    def match_span(span: Column) -> Column:
        words = flatten(F.slice("lines", span[0], span[1] - span[0] + 1))
        return _evaluate_once(
            _evaluate_once(words, _hash_bigrams),
            lambda bigrams: find_best_match(span, bigrams),
        )

    df = docs.select("doc_id", "text")
    df = with_computed_columns(df, lines=_tokenize_lines(text_or_empty()))
    df = with_computed_columns(df, by_line=transform("lines", _hash_bigrams))
    vocabulary_hits = expr(
        f"transform(by_line, own -> size(filter(own, bigram -> {in_vocabulary})))"
    )
    df = with_computed_columns(df, listed=vocabulary_hits)
    candidate_flags = zip_with(
        "listed", "by_line", lambda n, bigrams: can_reach_threshold(n, n, size(bigrams))
    )
    df = with_computed_columns(df, is_legal=candidate_flags)

    # The whole text's overlap is at most each line's in-vocabulary bigrams plus one per line break.
    max_overlap = aggregate("listed", size("lines"), lambda acc, n: acc + n)
    min_size = array_max(transform("by_line", size))
    spans = _candidate_spans(
        whole_may_match=can_reach_threshold(max_overlap, max_overlap, min_size)
    )
    findings = F.filter(
        transform(spans, match_span),
        lambda finding: finding["dice"] >= min_percent / 100,
    )
    df = with_computed_columns(df, findings=findings)
    ranked = transform(
        "findings", lambda finding: struct(finding["shared"], finding.alias("finding"))
    )
    best = array_max(ranked)["finding"]
    return df.select(
        "doc_id",
        best["license"].alias("license"),
        coalesce(best["dice"], lit(0.0)).alias("dice"),
        "findings",
    )


def _candidate_spans(whole_may_match: Column) -> Column:
    """Return the [first, last] line range of each line, block or whole text that could match."""
    num_lines = size("lines")

    def is_candidate(line: Column) -> Column:
        return coalesce(get("is_legal", line - 1), lit(False))

    candidate_lines = F.filter(sequence(lit(1), num_lines), is_candidate)
    blocks = zip_with(
        F.filter(candidate_lines, lambda line: ~is_candidate(line - 1)),
        F.filter(candidate_lines, lambda line: ~is_candidate(line + 1)),
        lambda first, last: array(first, last),
    )
    document_span = F.filter(array(array(lit(1), num_lines)), lambda _: whole_may_match)
    return concat(
        transform(candidate_lines, lambda line: array(line, line)),
        F.filter(
            blocks,
            lambda span: (span[0] < span[1]) & (span[1] - span[0] + 1 < num_lines),
        ),
        F.filter(document_span, lambda span: span[0] < span[1]),
    )


def _tokenize_lines(text: Column) -> Column:
    def tokenize_line(line: Column) -> Column:
        stripped = regexp_replace(line, _COPYRIGHT_HOLDER_PATTERN, "")
        return regexp_extract_all(stripped, lit(r"[a-z\p{L}\p{N}]+"), 0)

    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return transform(split(normalized, "\n"), tokenize_line)


def _hash_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return array_distinct(
        transform(next_words, lambda word, i: xxhash64(words[i], word))
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _typed_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute each template's bigram hashes with the same expressions used for documents."""
    records = [{"license": name, "text": text} for name, text in templates]
    df = listed(
        spark,
        inline(_typed_literal(records, "array<struct<license: string, text: string>>")),
    )
    bigrams = _evaluate_once(flatten(_tokenize_lines(text_or_empty())), _hash_bigrams)
    compiled = df.select("license", bigrams.alias("bigrams")).collect()
    return [template.asDict() for template in compiled if template.bigrams]

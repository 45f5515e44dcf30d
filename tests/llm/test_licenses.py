import random
import re

import pytest

from tests.llm.corpora import documents, prose, with_conflicting_columns
from tests.support import get_executed_plan, to_sorted_tuples
from tramita.llm.license_templates import standard_templates
from tramita.llm.licenses import scan_licenses

TEMPLATE_BY_LICENSE = dict(reversed(standard_templates()))


def dice(left, right):
    a, b = (
        {*zip(words, words[1:])}
        for words in (re.findall(r"\w+", t) for t in (left, right))
    )
    return 2 * len(a & b) / (len(a) + len(b))


def test_detects_all_standard_templates_without_shuffle_or_python_udf(spark):
    names, texts = zip(*standard_templates())
    result_df = scan_licenses(documents(spark, texts))
    assert to_sorted_tuples(result_df, "doc_id", "license", "dice") == [
        (*pair, 1.0) for pair in enumerate(names)
    ]
    assert not re.search(
        "Exchange|Join|Python|MapInArrow", get_executed_plan(result_df)
    )


def test_detects_licenses_in_full_files_comment_blocks_and_single_lines(spark):
    filler = prose(random.Random(0), 900)
    # The copyright holder is fictional.
    copyright_notice = "Copyright (c) 2021 Example Makers."
    comment_block = "\n".join(
        f"# {line}" for line in TEMPLATE_BY_LICENSE["Apache-2.0"].strip().split("\n")
    )
    modified_bsd = TEMPLATE_BY_LICENSE["BSD-3-Clause"].replace(
        "the copyright holder", "Example Makers"
    )
    texts = [
        f"{copyright_notice}\n{TEMPLATE_BY_LICENSE['MIT'].upper()}",
        f"{copyright_notice} All rights reserved.\n{modified_bsd}",
        f"{filler}\n{comment_block}\n{filler}",
        f"{filler}\r\nreleased under the  MIT Licence!\r\n{filler}\nLicensed under CC BY-NC 4.0",
        f"{filler}\nThe license for fishing is under the seat.",
    ]
    rows = sorted(scan_licenses(documents(spark, texts)).collect())
    assert [row.license for row in rows] == [
        "MIT",
        "BSD-3-Clause",
        "Apache-2.0",
        "CC-BY-NC-4.0",
        None,
    ]
    assert rows[0].dice == rows[2].dice == 1 and 0.9 < rows[1].dice < 1
    spans = [
        [(f.license, f.first_line, f.last_line) for f in row.findings]
        for row in rows[2:]
    ]
    assert spans == [
        [("Apache-2.0", 2, 10)],
        [("MIT", 2, 2), ("CC-BY-NC-4.0", 4, 4)],
        [],
    ]


@pytest.mark.parametrize("min_percent", [40, 80])
def test_pruning_preserves_single_line_and_full_text_matches(spark, min_percent):
    rng = random.Random(min_percent)
    templates = [
        (f"t{n}", " ".join(rng.choices("abcdefgh", k=n))) for n in range(2, 30, 3)
    ]
    separators = [" "] * 12 + ["\n", "\n\n", " z "]
    texts = [
        "".join(w + rng.choice(separators) for w in t.split())
        for _, t in templates
        for _ in range(30)
    ]
    for row in scan_licenses(documents(spark, texts), templates, min_percent).collect():
        lines = texts[row.doc_id].split("\n")
        dice_by_span = {(f.first_line, f.last_line): f.dice for f in row.findings}
        for first, last in {
            (1, len(lines)),
            *((n, n) for n in range(1, len(lines) + 1)),
            *dice_by_span,
        }:
            max_dice = max(
                dice(" ".join(lines[first - 1 : last]), text) for _, text in templates
            )
            assert dice_by_span.get((first, last)) == (
                max_dice if max_dice >= min_percent / 100 else None
            )


def test_handles_threshold_boundary_ties_and_edge_case_rows(spark):
    templates = [
        ("A", "a b c d e f"),
        ("B", "a b c d e f"),
        ("empty", ""),
        ("word", "a"),
    ]
    long_text = "filler words\n" * 50_000 + "x " * 100_000 + "\na b c d e f"
    texts = ["a b c d e x", "a b c d x y", None, "", long_text, long_text]
    ids = [0, 1, 2, None, 4, 4]
    result_df = scan_licenses(
        with_conflicting_columns(documents(spark, texts, ids)), templates
    )
    assert to_sorted_tuples(result_df, "doc_id", "license", "dice") == [
        (None, None, 0.0),
        (0, "B", 0.8),
        (1, None, 0.0),
        (2, None, 0.0),
        (4, "B", 1.0),
        (4, "B", 1.0),
    ]


def test_handles_no_documents_or_no_templates(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    assert to_sorted_tuples(scan_licenses(documents(spark, ["a b"]), [])) == [
        (0, None, 0.0, [])
    ]

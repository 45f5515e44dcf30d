"""Fuzz the parsers against Python reference implementations using thousands of mutated strings.

All values are synthetic test data.
"""

import math
import random
import re
import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tramita.functions import dates, identifiers, text, values

NOISE_CHARS = "0123456789012903-/:. .TZ+eEkKzd_,\t\n\xa0　ñ́٣😀"


def mutated_strings(seed_values):
    """Return variants of the seed values with up to three insertions, deletions or substitutions."""
    rng, variants = random.Random(5), set()
    while len(variants) < 4000:
        value = rng.choice(seed_values)
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.choice([0, len(value), rng.randrange(len(value) + 1)])
            value = (
                value[:pos]
                + rng.choice(["", *NOISE_CHARS])
                + value[pos + rng.randrange(2) :]
            )
        variants.add(value)
    return sorted(variants)


def parse_numeric_groups(result_type, pattern, value, step=1):
    match = re.fullmatch(pattern, value, re.ASCII)
    try:
        return (
            result_type(*[int(part or 0) for part in match.groups()[::step]])
            if match
            else None
        )
    except ValueError:
        return None


DAY = r"(\d{4})-(\d\d)-(\d\d)"
TIME = r"(\d\d):(\d\d):(\d\d)"


def stamp(value):
    return parse_numeric_groups(datetime, f"{DAY} {TIME}", value)


def strict_date(value):
    return parse_numeric_groups(date, DAY, value)


def date_or_time(value):
    timestamp = parse_numeric_groups(
        datetime, rf"{DAY}(?:[T ]{TIME}(?:\.\d{{1,6}})?)?", value
    )
    return timestamp and timestamp.replace(microsecond=int(value[20:].ljust(6, "0")))


def loose_date(value):
    date_part = value.strip().replace("/", "-")[:10]
    return strict_date(date_part) or parse_numeric_groups(
        date, r"(\d\d)-(\d\d)-(\d{4})", date_part, step=-1
    )


def amount(value):
    try:
        number = (
            float(value) if set(value.strip()) <= set("0123456789+-.eE") else math.nan
        )
    except ValueError:
        return None
    return number if math.isfinite(number) else None


def worker_key(value):
    return value.replace(".", "").strip() or None


def check_digit(value):
    if not re.fullmatch(r"[1-9][0-9]{0,8}-[0-9K]", value):
        return None
    total = sum(int(digit) * (2 + pos % 6) for pos, digit in enumerate(value[-3::-1]))
    return {11: "0", 10: "K"}.get(11 - total % 11, str(11 - total % 11))


def fold(value):
    decomposed = unicodedata.normalize("NFD", value.strip())
    return decomposed.translate(
        {ord(c): None for c in decomposed if unicodedata.combining(c)}
    )


TIMESTAMPS = ["2024-02-29 23:59:59", "0001-01-01 00:00:00", "1900-02-28 10:30:00"]
RUTS = ["12.345.678-5", "300015149-0", "6-K", "."]
CASES = [
    (dates.stamp, stamp, TIMESTAMPS),
    (dates.strict_date, strict_date, ["2024-02-29", "1582-10-10", "0001-12-31"]),
    (
        dates.date_or_time,
        date_or_time,
        [*TIMESTAMPS, "2025-09-30", "2025-09-30T01:02:03.45678"],
    ),
    (dates.loose_date, loose_date, [*TIMESTAMPS, "29/02/2024", " 31-12-0001 x"]),
    (values.amount, amount, ["546000", "-.5", "7.e30", "1e308"]),
    (identifiers.worker_key, worker_key, RUTS),
    (identifiers.expected_check_digit, check_digit, RUTS),
    (text.fold, fold, ["Peñalolén", " Agüé "]),
]


@pytest.mark.parametrize(
    "parser, plain, originals", CASES, ids=[c[1].__name__ for c in CASES]
)
def test_parser_matches_python_reference(spark, parser, plain, originals):
    df = spark.createDataFrame(
        [(value,) for value in mutated_strings(originals)], "value string"
    )
    parsed = dict(df.select("value", parser(col("value"))).collect())
    assert {
        value: actual for value, actual in parsed.items() if actual != plain(value)
    } == {}
    assert sum(actual is not None for actual in parsed.values()) > 20

import random
import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tramita.functions import dates, identifiers, text, values


@pytest.fixture
def check(spark):
    """Assert that a function of one string column maps each input to its expected value."""

    def assert_mapping(column_fn, expected):
        df = spark.createDataFrame([(value,) for value in expected], "value string")
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected

    return assert_mapping


def test_trim_strips_only_leading_and_trailing_unicode_whitespace(check):
    check(text.trim, {"\t\xa0a b　\n": "a b", " ": "", "​a": "​a", None: None})


def folded(value):
    decomposed = unicodedata.normalize("NFD", value.strip())
    return "".join(c for c in decomposed if unicodedata.category(c) != "Mn")


def test_fold_handles_all_composed_characters_and_combining_marks_in_any_order(check):
    composed = [
        c for c in map(chr, range(0x110000)) if not unicodedata.is_normalized("NFD", c)
    ]
    samples = ["".join(composed[i : i + 20]) for i in range(0, len(composed), 20)]
    marks = "\u0301\u034f\u0f73\u1b44\u1baa\u302e\U0001d160\U0001d165\U0001d16d"
    rng = random.Random(0)
    samples += ["".join(rng.choices(f"aé한:,\n{marks}", k=8)) for _ in range(500)]
    check(text.fold, {value: folded(value) for value in samples})


def test_fold_matches_unicode_decomposition(check):
    letters = [chr(code) for code in [*range(0xA1, 0x530), *range(0x1E00, 0x1FFF)]]
    samples = [" Ñuñoa\xa0", "é", "한글", "কো", "ﬁ º ß Ł", "😀é", "".join(letters)]
    check(text.fold, {value: folded(value) for value in samples} | {None: None})


def test_header_normalization_is_consistent_for_values_and_column_names(check):
    expected = {
        "R.U.T.": "rut",
        "Año (Vig.)": "ano_vig",
        "% Avance": "_avance",
        "N° Folio": "n_folio",
        "Nº Folio": "nº_folio",
        "ANTIGÜEDAD": "antigüedad",
        "INSTALACIÓN-2": "instalacion_2",
    }
    check(text.normal_header, expected)
    assert {
        header: text.normalize_column_name(header) for header in expected
    } == expected


def test_message_pattern_keeps_first_line_and_masks_numbers(check):
    check(
        text.message_pattern,
        {" Código 12 \t FALLÓ 3\ntraza": "codigo # fallo #", "\nx": ""},
    )


def test_timestamp_parsing_requires_valid_time_and_exact_format(check):
    invalid_values = [
        "2025-09-31 10:00:00",
        "2025-09-07 24:00:00",
        "2025-09-07 23:59:60",
        "2025-9-07 10:00:00",
        "2025-09-07 10:00:00\n",
        "2025-09-07T10:00:00",
        "0000-01-01 00:00:00",
        "2025-09-07",
        None,
    ]
    dst_gap_case = {"2025-09-07 00:30:00": datetime(2025, 9, 7, 0, 30)}
    check(dates.stamp, dict.fromkeys(invalid_values) | dst_gap_case)


def test_lenient_date_parsing_detects_format_per_row(check):
    april_3rd = [
        "2025-04-03",
        "03-04-2025",
        " 03/04/2025 9:00",
        "2025/04-03T00",
        "2025-04-0399",
    ]
    unparseable = [
        "3-4-2025",
        "04-25-2025",
        "2025-02-29",
        "01-01-0000",
        "45712",
        "",
        None,
    ]
    check(
        dates.loose_date,
        dict.fromkeys(april_3rd, date(2025, 4, 3)) | dict.fromkeys(unparseable),
    )


def test_posted_dates_are_parsed_strictly(check):
    check(
        dates.strict_date,
        {"2024-02-29": date(2024, 2, 29), "2025-1-5": None, "2025-01": None},
    )
    check(
        dates.date_or_time,
        {
            "2025-01-05": datetime(2025, 1, 5),
            "2025-01-05T01:02:03.000004": datetime(2025, 1, 5, 1, 2, 3, 4),
            "2025-01-05 01:02:03.1234567": None,
            "2025-01-05 01:02": None,
            "2025-01-05T01:02:03Z": None,
        },
    )


@pytest.mark.parametrize(
    "run_date, bounds, label",
    [
        (
            date(2025, 1, 1),
            ("2024-12-01T00:00:00", "2024-12-31T23:59:59"),
            "December 2024",
        ),
        (
            date(2024, 3, 31),
            ("2024-02-01T00:00:00", "2024-02-29T23:59:59"),
            "February 2024",
        ),
    ],
)
def test_period_is_previous_calendar_month(run_date, bounds, label):
    period = dates.Period.month_before(run_date)
    assert (period.bounds(), period.english_label()) == (bounds, label)


def test_months_are_formatted_in_spanish(check):
    expected = {"2024-01-31": "Enero 2024", "2025-12-01": "Diciembre 2025", None: None}
    check(lambda col: dates.format_spanish_month(col.cast("date")), expected)


def test_amount_parses_only_finite_decimals(check):
    invalid = [
        "25,000",
        "$546.000",
        "5d",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        ".",
        "",
        None,
    ]
    check(
        values.amount,
        {"\xa0-7.": -7.0, "+.5e3": 500.0, "546.000": 546.0} | dict.fromkeys(invalid),
    )


def test_yes_no_maps_flags_to_labels_and_preserves_other_values(check):
    check(values.yes_no, {"0": "No", "1": "Si", " 1": " 1", None: None})


def test_already_registered_counts_as_success_only_with_exact_error_status(check):
    detail = lit(f"Aviso: {values.ALREADY_REGISTERED} con esta persona")
    expected = {
        " OK\n": True,
        "Error": True,
        "error": False,
        "Error ": False,
        None: False,
    }
    check(lambda status: values.is_success(status, detail), expected)


def test_worker_key_removes_dots_before_trimming(check):
    expected = {
        "12.345.678-5 ": "12345678-5",
        ". 1-9": "1-9",
        "6-k": "6-k",
        " . ": None,
        None: None,
    }
    check(identifiers.worker_key, expected)


def test_ledger_key_trims_before_removing_dots_and_rebuilds_missing_ids(check):
    def build_key(row_id):
        return identifiers.ledger_key(row_id, lit(" 1.000-6 "), lit(date(2025, 1, 5)))

    check(build_key, {" 1.0-8_x ": "10-8_x", ". a": " a", None: "1000-6_2025-01-05"})


def test_check_digit(check):
    expected = {
        "12345678-0": "5",
        "6-1": "K",
        "300015149-0": "0",
        "6-k": None,
        "06-K": None,
    }
    check(identifiers.expected_check_digit, expected)

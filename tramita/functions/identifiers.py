"""Expressions for tax IDs (RUTs) and the join keys that match filings to their results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    left,
    length,
    lit,
    ltrim,
    nullif,
    regexp_replace,
    replace,
    substring,
    upper,
    when,
)

from tramita.functions.text import trim

# RUT modulo 11 checksum: weights from the rightmost digit, and check digits indexed by remainder.
RUT_WEIGHTS = (2, 3, 4, 5, 6, 7, 2, 3, 4)
CHECK_DIGITS = "0K987654321"


def worker_key(rut: Column | str) -> Column:
    """Build a worker's join key across reports: the trimmed RUT without dots; null if empty."""
    rut = col(rut) if isinstance(rut, str) else rut
    without_dots = replace(rut, lit("."))
    # Fast path: trimming costs more than reading the column, and almost no RUTs need it.
    is_trimmed = rut.between("0", "z") & rut.substr(-1, 1).between("0", "z")
    return when(is_trimmed, without_dots).otherwise(nullif(trim(without_dots), lit("")))


def filing_id(worker: Column, event_date: Column) -> Column:
    """Build a filing ID from the worker key, ``_`` and the event date if known; null if no key."""
    return concat(worker, lit("_"), coalesce(event_date.cast("string"), lit("")))


def extract_worker_key(dated_filing_id: Column) -> Column:
    """Extract the worker key from a filing ID that includes an event date."""
    return left(dated_filing_id, length(dated_filing_id) - len("_yyyy-MM-dd"))


def build_ledger_id(rut: Column, event_date: Column) -> Column:
    """Build the ledger ID for a result, keeping the RUT exactly as posted."""
    return concat(rut, lit("_"), event_date.cast("string"))


def ledger_key(row_id: Column, rut: Column, event_date: Column) -> Column:
    """Normalize a ledger ID to the filing ID format, rebuilding it for legacy rows with no ID."""
    return replace(
        trim(coalesce(row_id, build_ledger_id(trim(rut), event_date))), lit(".")
    )


def build_upload_id(
    tenant: Column, endpoint: Column, rut: Column, timestamp: Column
) -> Column:
    """Build a portal upload ID. Site-level uploads have no RUT, so that segment is empty."""
    date_str = timestamp.cast("date").cast("string")
    return concat_ws("_", tenant, endpoint, coalesce(rut, lit("")), date_str)


def normalize_rut(rut: Column | str) -> Column:
    """Normalize a RUT to its digits and uppercase K, without leading zeros; null if empty."""
    cleaned = regexp_replace(upper(rut), "[^0-9K]+", "")
    return nullif(ltrim(cleaned, lit("0")), lit(""))


def expected_check_digit(worker: Column) -> Column:
    """Compute the expected check digit for a worker key; null if it is not in RUT format."""
    weighted_sum = sum(
        greatest(F.ascii(substring(worker, -3 - position, 1)) - ord("0"), lit(0))
        * weight
        for position, weight in enumerate(RUT_WEIGHTS)
    )
    check_digit = lit(CHECK_DIGITS).substr(weighted_sum % 11 + 1, lit(1))
    return when(worker.rlike(r"^[1-9]\d{0,8}-[\dK]\z"), check_digit)


def classify_rut_error(worker: Column, expected_digit: Column) -> Column:
    """Classify a worker key's error as ``shape`` (bad format) or ``check_digit``; null if valid."""
    return when(expected_digit.isNull(), "shape").when(
        ~worker.endswith(expected_digit), "check_digit"
    )

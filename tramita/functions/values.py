"""Column expressions for amounts, flags and filing outcomes."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lower, when

from tramita.functions.text import WHITESPACE, trim

# Success states reported by the filing bots. The authority's "already registered" error also
# counts as a success, because there is nothing left to file for that worker.
SUCCESS_STATES = ("exitoso", "terminado", "ok")
ERROR_STATE = "Error"
ALREADY_REGISTERED = "Ya tienes una relación laboral vigente"

_DECIMAL_PATTERN = r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?"


def amount(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast accepts ``5d`` and ``NaN``."""
    number = trim(text).try_cast("double")
    is_decimal = text.rlike(rf"^[{WHITESPACE}]*+{_DECIMAL_PATTERN}[{WHITESPACE}]*+\z")
    return when(is_decimal & (F.abs(number) <= sys.float_info.max), number)


def sum_amounts(*columns: Column) -> Column:
    """Sum amounts from string columns, treating null and unparseable values as 0."""
    return sum(coalesce(amount(column), lit(0.0)) for column in columns)


def yes_no(flag: Column) -> Column:
    """Map ``0`` and ``1`` to the authority's ``No`` and ``Si``, leaving other values unchanged."""
    return when(flag == "0", "No").when(flag == "1", "Si").otherwise(flag)


def is_success(state: Column, detail: Column) -> Column:
    """Return whether the filing succeeded or the worker was already registered. Never null."""
    succeeded = lower(trim(state)).isin(*SUCCESS_STATES)
    already_registered = (state == ERROR_STATE) & detail.contains(ALREADY_REGISTERED)
    return coalesce(succeeded | already_registered, lit(False))


def map_value(value: Column, mapping: Mapping[str, object]) -> Column:
    """Return the column or literal that ``mapping`` assigns to a value, or null if unmapped."""
    if not mapping:
        return lit(None)
    (key, result), *remaining = mapping.items()
    case_expr = when(value == key, result)
    for key, result in remaining:
        case_expr = case_expr.when(value == key, result)
    return case_expr

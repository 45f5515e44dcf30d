"""DuckDB SQL equivalents of this package's column expressions.

Each job package has an ``sql`` module with simple, unoptimized reference queries for its jobs under
default arguments. The tests compare job output against these queries. No job runs this SQL.
"""

from tramita.functions.text import WHITESPACE

_WHITESPACE_PATTERN = (
    "[" + "".join(rf"\x{{{ord(character):x}}}" for character in WHITESPACE) + "]"
)
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def fold(text: str) -> str:
    """Trim whitespace and strip accents."""
    return f"strip_accents({trim(text)})"


def message_pattern(message: str) -> str:
    """Normalize the first line: trim, unaccent, lowercase, mask numbers and collapse whitespace."""
    first_line = f"lower({fold(f'split_part({message}, chr(10), 1)')})"
    return f"regexp_replace(regexp_replace({first_line}, '[0-9]+', '#', 'g'), '{_WHITESPACE_PATTERN}+', ' ', 'g')"


def worker_key(rut: str) -> str:
    """Build a worker's join key: the trimmed RUT without dots; null if empty."""
    without_dots = f"replace({rut}, '.', '')"
    return f"nullif({trim(without_dots)}, '')"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    matches_pattern = (
        f"regexp_full_match({text}, '{pattern}') AND NOT starts_with({text}, '0000')"
    )
    return f"CASE WHEN {matches_pattern} THEN try_cast({text} AS {data_type}) END"


def stamp(flog: str) -> str:
    """Parse a log timestamp in exactly ``yyyy-MM-dd HH:mm:ss`` format."""
    return _cast_if_matches(flog, f"{_DATE_PATTERN} {_TIME_PATTERN}", "TIMESTAMP")


def parse_strict_date(text: str) -> str:
    """Parse a date in exactly ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, _DATE_PATTERN, "DATE")


def parse_date_or_timestamp(text: str) -> str:
    """Parse an ISO date with an optional time component."""
    return _cast_if_matches(
        text, rf"{_DATE_PATTERN}([T ]{_TIME_PATTERN}(\.\d{{1,6}})?)?", "TIMESTAMP"
    )


def parse_lenient_date(text: str) -> str:
    """Parse a date in year-first or day-first format."""
    date_prefix = f"left(replace({trim(text)}, '/', '-'), 10)"
    return parse_strict_date(
        rf"regexp_replace({date_prefix}, '^(\d\d)-(\d\d)-(\d{{4}})$', '\3-\2-\1')"
    )


def truncate_to_month(timestamp: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"date_trunc('month', {timestamp})::DATE"


def parse_amount(text: str) -> str:
    """Parse a finite decimal number; null if invalid."""
    number = f"try_cast({trim(text)} AS DOUBLE)"
    matches_pattern = (
        rf"regexp_full_match({trim(text)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"CASE WHEN {matches_pattern} AND isfinite({number}) THEN {number} END"


def label(dictionary: str, value: str) -> str:
    """Look up a code's label in the ``code_labels`` table; null if there is no match."""
    return f"""(SELECT min(label) FROM code_labels
        WHERE dictionary = '{dictionary}' AND {fold("code")} = {fold(value)})"""


def lookup_label(dictionary: str, value: str) -> str:
    """Look up a code's label, falling back to the code itself if there is no match."""
    return f"coalesce({label(dictionary, value)}, {value})"


IS_SUCCESS = f"""(lower({trim("estado")}) IN ('exitoso', 'terminado', 'ok')
    OR (estado = 'Error' AND contains(detalle, 'Ya tienes una relación laboral vigente')))"""

_ROW_ID = f"coalesce(id, {trim('rut')} || '_' || fecha_contrato)"
LEDGER_KEY = f"replace({trim(_ROW_ID)}, '.', '')"

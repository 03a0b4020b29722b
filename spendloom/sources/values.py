"""Regular expressions that validate the string representation of each data type.

Spark's casts accept padding, partial dates and ``NaN``, which ingestion must reject. The patterns
are exact, including leap days and the 64-bit integer range, so a single match can validate an
entire line without parsing it.
"""

from collections.abc import Mapping

from pyspark.sql.types import DataType

from spendloom.sources.schemas import DATE, TIMESTAMP, INTEGER, NUMBER, TIMESTAMP_NTZ

Patterns = Mapping[DataType, str]


def any_of(*patterns: str) -> str:
    return f"(?:{'|'.join(patterns)})"


def whole(pattern: str) -> str:
    """Anchor the pattern so that it must match the entire string."""
    return rf"\A(?:{pattern})\z"


def _digits_at_most_pattern(limit: int) -> str:
    """Build a regex for the integers from 0 to ``limit``, allowing leading zeros.

    A match has fewer digits than the limit, is smaller at the first differing digit, or equals it.
    """
    digits = str(limit)
    smaller = (
        rf"{digits[:index]}[0-{int(digit) - 1}]\d{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    )
    return r"(?:0(?=\d))*+" + any_of(rf"\d{{1,{len(digits) - 1}}}+", *smaller, digits)


_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = any_of(rf"\d\d{_MULTIPLE_OF_FOUR}", f"{_MULTIPLE_OF_FOUR}00")
_NON_LEAP_MONTH_DAY = any_of(
    r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])",
    "(?:0[13-9]|1[0-2])-(?:29|30)",
    "(?:0[13578]|1[02])-31",
)
_ISO_DATE = any_of(rf"(?!0000)\d{{4}}-{_NON_LEAP_MONTH_DAY}", f"{_LEAP_YEAR}-02-29")
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_INTEGER = any_of(
    _digits_at_most_pattern(2**63 - 1), f"-{_digits_at_most_pattern(2**63)}"
)
_DECIMAL = r"-?\d++(?:\.\d++)?"
_FRACTION = r"(?:\.\d{1,6})?"

# Lookahead for a finite double: a bounded number of digits with a small exponent, or a single
# integer digit with any exponent that cannot overflow.
FINITE_NUMBER_PATTERN = r"(?=-?{})".format(
    any_of(
        r"\d{1,200}+(?:\.\d++)?+(?:[eE](?:-\d++|\+?\d{1,2}+))?+(?![\deE])",
        r"\d(?:\.\d++)?[eE]\+?(?:[012]\d\d|30[0-7])(?!\d)",
    )
)

CSV_PATTERNS: Patterns = {
    DATE: _ISO_DATE,
    TIMESTAMP_NTZ: f"{_ISO_DATE} {_TIME}",
    INTEGER: _INTEGER,
    NUMBER: _DECIMAL,
}

JSON_PATTERNS: Patterns = {
    DATE: _ISO_DATE,
    TIMESTAMP: f"{_ISO_DATE}T{_TIME}Z",
    INTEGER: _INTEGER,
    NUMBER: rf"{_DECIMAL}(?:[eE][-+]?\d++)?",
}

# Full extract files may also contain exponents, fractional seconds and other time zone formats.
CSV_EXTRACT_PATTERNS: Patterns = {
    **CSV_PATTERNS,
    TIMESTAMP_NTZ: CSV_PATTERNS[TIMESTAMP_NTZ] + _FRACTION,
    NUMBER: FINITE_NUMBER_PATTERN + JSON_PATTERNS[NUMBER],
}

JSON_EXTRACT_PATTERNS: Patterns = {
    **JSON_PATTERNS,
    TIMESTAMP: rf"{_ISO_DATE}[T ]{_TIME}{_FRACTION}(?:Z| UTC|[-+](?:0\d|1[0-4]):[0-5]\d)",
}

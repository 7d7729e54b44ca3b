"""Parse amounts, dates and timestamps from raw strings. Invalid input returns null.

Each function takes and returns a SQL expression string, so DataFrame jobs and the functions
published to SQL users share one definition. The full input is validated with a regex before
casting, because Spark's casts would accept ``2025``, ``2025-08-14 approx`` or non-ASCII digits.
"""

from __future__ import annotations

from policylake.schemas import MONEY

_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?\d++"

_YEAR = r"(?!0000)\d{4}"
_ISO_DAY = rf"{_YEAR}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME = rf"[T ]{_HOUR_MINUTE}(?::[0-5]\d(?:\.\d++)?)?"
_OFFSET = rf"(?:Z|[+-]{_HOUR_MINUTE})"
_ISO_TIMESTAMP = rf"{_ISO_DAY}(?:{_TIME}{_OFFSET}?)?"

# Supported non-ISO date formats, mapping each Spark datetime pattern to its validation regex.
DATE_FORMATS = {
    "M/d/yyyy": rf"\d\d?/\d\d?/{_YEAR}",
    "d-MMM-yyyy": rf"\d\d?-[A-Za-z]{{3}}-{_YEAR}",
}


def full_match_sql(text: str, pattern: str) -> str:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def amount_sql(text: str) -> str:
    """Parse a decimal amount with optional commas, rounding half away from zero to two places.

    Amounts with more than ten integer digits return null. Tiny values in scientific notation
    short-circuit to zero, since rescaling ``1e-999999999`` exactly would stall the task.
    """
    number = f"replace(trim({text}), ',', '')"
    money_type = MONEY.simpleString()
    return f"""CASE
        WHEN {full_match_sql(number, _DECIMAL)} THEN try_cast({number} AS {money_type})
        WHEN {full_match_sql(number, _DECIMAL + _EXPONENT)}
            THEN try_cast(if(abs(double({number})) < 0.001, '0', {number}) AS {money_type})
    END"""


def date_sql(text: str) -> str:
    """Parse a valid date in ISO format or one of ``DATE_FORMATS``.

    For ISO timestamps, the date part is used without time zone conversion.
    """
    text = f"trim({text})"
    format_branches = " ".join(
        f"WHEN {full_match_sql(text, pattern)} THEN try_to_date({text}, '{date_format}')"
        for date_format, pattern in DATE_FORMATS.items()
    )
    return f"""CASE
        WHEN {full_match_sql(text, _ISO_TIMESTAMP)} THEN try_cast(left({text}, 10) AS date)
        {format_branches}
    END"""


def timestamp_sql(text: str) -> str:
    """Parse an ISO timestamp, truncating to microseconds and ignoring any UTC offset.

    An ISO date without a time is parsed as midnight.
    """
    text = f"trim({text})"
    local_time = rf"regexp_extract({text}, r'\A{_ISO_DAY}(?:{_TIME})?', 0)"
    return f"""CASE
        WHEN {full_match_sql(text, _ISO_TIMESTAMP)} THEN try_cast({local_time} AS timestamp_ntz)
    END"""

"""String normalization helpers. Trimming removes only spaces (U+0020)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    upper,
)


def code(text: Column | str) -> Column:
    """Trim and uppercase a status, type, state or region code for comparison."""
    return upper(trim(text))


def codes(*columns: str) -> list[Column]:
    """Normalize each column with ``code``, preserving its name."""
    return [code(name).alias(name) for name in columns]


def email_address(text: Column | str) -> Column:
    """Trim and lowercase an email address for comparison."""
    return lower(trim(text))


def digits(text: Column | str) -> Column:
    """Remove all characters except 0-9. A string with no digits becomes empty, not null."""
    return regexp_replace(text, "[^0-9]+", "")


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces. Never returns null."""
    return coalesce(trim(text), lit("")) == ""


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))

"""Parse a CSV line into an array of fields.

Spark's CSV reader applies one column order to all files and silently repairs records with missing
fields, extra fields or unclosed quotes. Delivered files each have their own header, and malformed
lines must be reported, so lines are read as text and split here. These functions take and return
SQL expression strings, which keeps wide projections concise.
"""

from __future__ import annotations

# Tokens parsed as null, whether quoted or unquoted.
NULL_TOKENS = ("", "NULL", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_PADDING = r"[ \t]*+"
_QUOTED = r'"(?:[^"]++|"")*+"?'
_UNQUOTED = rf"(?:{_PADDING}[^, \t]++)*+"
_FIELD_PATTERN = rf"\G(?!\z){_PADDING}((?:{_QUOTED})?+{_UNQUOTED}){_PADDING},?"


def split_fields_sql(line: str) -> str:
    """Split a line into fields, trimming surrounding spaces and tabs but preserving quotes."""
    return f"regexp_extract_all({line} || ',', r'{_FIELD_PATTERN}')"


def has_unclosed_quote_sql(fields: str) -> str:
    """Detect an unclosed quote by checking whether the last field includes the appended comma."""
    return f"endswith(element_at({fields}, -1), ',')"


def unquote_sql(field: str) -> str:
    """Strip a field's enclosing quotes and unescape doubled quotes inside them."""
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"') AND endswith({field}, '"'), {unescaped}, {field})"""


def parse_field_sql(field: str) -> str:
    """Unquote a field, mapping any of ``NULL_TOKENS`` to null."""
    null_literals = ", ".join(f"""'{token}', '"{token}"'""" for token in NULL_TOKENS)
    return f"if({field} IN ({null_literals}), NULL, {unquote_sql(field)})"

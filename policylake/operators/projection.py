"""Projections that evaluate expensive expressions only once per row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent downstream filters from recomputing them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so a string
    referenced by seven rules would be parsed eight times. Predicate pushdown stops at a generator,
    so the values are produced by exploding a single-element array.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return (
        df.withColumn("_values", explode(array(values)))
        .withColumns({name: col(f"_values.{name}") for name in columns})
        .drop("_values")
    )


def with_json_document(df: DataFrame, text_col: str) -> DataFrame:
    """Parse ``text_col`` into ``document`` for ``get_json_value`` or ``extract_json_strings``.

    ``document`` is null unless the text is exactly one strict JSON value with no duplicate object
    keys. Spark's VARIANT parser stops after the first value and ignores trailing text. To detect
    that, the text is wrapped in an array with its own hash as a sentinel, and is accepted only if
    the sentinel is parsed as the second element.
    """
    sentinel = xxhash64(text_col).cast("string")
    parsed = try_parse_json(concat(lit("["), text_col, lit(',"'), sentinel, lit('"]')))
    validated = when(
        try_variant_get("document", "$[1]", "string") == sentinel, col("document")
    )
    return with_columns_no_inline(
        df.withColumn("document", parsed), {"document": validated}
    )


def get_json_value(data_type: str = "variant") -> Column:
    """Return the value in ``document`` cast to ``data_type``, or null if the cast fails."""
    return try_variant_get("document", "$[0]", data_type)


def extract_json_strings(paths: Sequence[str]) -> Column:
    """Extract the values at the given dotted paths of ``document`` into a struct in one pass.

    Keys are case-sensitive. Strings are returned unchanged, other values are serialized as JSON,
    and a missing key or JSON null yields null.
    """
    return get_json_value(_build_struct_ddl(paths))


def _build_struct_ddl(paths: Sequence[str]) -> str:
    subpaths_by_key: dict[str, list[str]] = {}
    for path in paths:
        key, _, subpath = path.partition(".")
        subpaths_by_key.setdefault(key, []).append(subpath)
    types = {
        key: _build_struct_ddl(subpaths) if all(subpaths) else "string"
        for key, subpaths in subpaths_by_key.items()
    }
    return (
        "struct<"
        + ",".join(f"{key}:{data_type}" for key, data_type in types.items())
        + ">"
    )

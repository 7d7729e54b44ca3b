"""Parse the lines of a delivery into policy or claim records.

Both parsers skip blank lines. For each remaining data line, they return the input columns, a
rejection ``reason`` (null for valid lines), and the raw table's fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    size,
    sort_array,
    split,
    transform,
    when,
)

from policylake.functions.delimited import (
    split_fields_sql,
    has_unclosed_quote_sql,
    unquote_sql,
    parse_field_sql,
)
from policylake.functions.text import is_blank
from policylake.operators.joins import skew_safe_join
from policylake.operators.projection import with_columns_no_inline, with_json_document
from policylake.schemas import POLICY_FIELDS
from policylake.sources.deliveries import Delivery

LINE_COLUMNS = ("file_name", "line_no", "line_text")


def claim_records(delivery: Delivery) -> DataFrame:
    """Parse claims from JSON Lines, preserving the raw text so that no source data is lost."""
    lines = with_json_document(
        delivery.lines.filter(~is_blank("line_text")), "line_text"
    )
    reason = when(isnull("document"), "BAD_JSON")
    return lines.withColumns({"reason": reason, "raw_data": col("line_text")}).drop(
        "document"
    )


def policy_records(delivery: Delivery) -> DataFrame:
    """Parse one CSV record per line, mapping columns to policy fields using each file's header.

    Missing columns are null, unknown columns are ignored, and duplicate column names resolve to
    the first occurrence. All header layouts are handled in a single pass.
    """
    positions = transform(
        _expected_header(), lambda name: array_position("names", name).cast("int")
    )
    layouts = _parse_header_names(delivery).select(
        "source", size("names").alias("width"), positions.alias("positions")
    )
    reason = (
        when(isnull("width"), "NO_HEADER")
        .when(expr(has_unclosed_quote_sql("fields")), "UNCLOSED_QUOTE")
        .when(size("fields") != col("width"), "FIELD_COUNT")
    )
    lines = skew_safe_join(delivery.lines.filter(_is_data_line()), layouts, ["source"])
    # Loop with transform: 22 separate expressions make the generated code too large to compile.
    ordered_fields = "transform(positions, position -> get(fields, position - 1))"
    values = expr(f"transform({ordered_fields}, field -> {parse_field_sql('field')})")
    field_exprs = (f"texts[{i}] AS {field}" for i, field in enumerate(POLICY_FIELDS))
    return (
        with_columns_no_inline(lines, {"fields": expr(split_fields_sql("line_text"))})
        .withColumns({"reason": reason, "texts": values})
        .selectExpr(*delivery.lines.columns, "reason", *field_exprs)
    )


def detect_header_drift(delivery: Delivery) -> DataFrame:
    """Report missing and unexpected header columns for each policy file or file part."""
    data_line_count = count_if(_is_data_line()).alias("data_lines")
    files = delivery.lines.groupBy("source", "file_name").agg(data_line_count)
    actual_header = array_remove(coalesce("names", array()), "")

    def format_names(names: Column) -> Column:
        return array_join(sort_array(names), ",")

    return skew_safe_join(files, _parse_header_names(delivery), ["source"]).select(
        "file_name",
        format_names(array_except(_expected_header(), actual_header)).alias(
            "missing_columns"
        ),
        format_names(array_except(actual_header, _expected_header())).alias(
            "extra_columns"
        ),
        "data_lines",
    )


def _expected_header() -> Column:
    return split(lit(",".join(POLICY_FIELDS)), ",")


def _parse_header_names(delivery: Delivery) -> DataFrame:
    names_expr = f"transform({split_fields_sql('lower(line_text)')}, name -> {unquote_sql('name')}) AS names"
    return delivery.first_lines.filter(~is_blank("line_text")).selectExpr(
        "source", names_expr
    )


def _is_data_line() -> Column:
    return ~col("is_first") & ~is_blank("line_text")

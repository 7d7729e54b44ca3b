"""Row validation against named rules, recording the reasons for each rejection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, when


def with_failed_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``failed_rules``: the names of the SQL predicates that are false or null, in order."""
    failures = [
        when(expr(predicate), None).otherwise(name) for name, predicate in rules.items()
    ]
    return df.withColumn("failed_rules", concat_ws(",", *failures))


def is_valid() -> Column:
    """Return a predicate that is true for rows that passed every rule."""
    return col("failed_rules") == ""

"""Aggregation helpers shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from policylake.schemas import MONEY_TOTAL


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, preserving its name."""
    return [F.sum(name).alias(name) for name in columns]


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over rows matching ``condition``, returning 0 if none match."""
    return zeroifnull(F.sum(when(condition, col(column))))


def sum_money(column: str) -> Column:
    """Sum a monetary column as ``MONEY_TOTAL``, returning 0 if there are no non-null values."""
    return zeroifnull(F.sum(column)).cast(MONEY_TOTAL)

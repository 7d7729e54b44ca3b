"""Compute averages and percentages to two decimal places without floating-point error."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, nullifzero, when
from pyspark.sql.types import DecimalType

from policylake.schemas import MONEY, PERCENT


def _to_decimal(column: Column | str) -> Column:
    return (col(column) if isinstance(column, str) else column).cast(DecimalType(38, 2))


def ratio(
    numerator: Column | str, denominator: Column | str, dtype: DecimalType = MONEY
) -> Column:
    """Divide and round half away from zero to two places. Return null if the denominator is 0.

    Uses integer division to avoid double rounding. Decimal division rounds to a limited scale
    first, which can push a value just below the midpoint up to it.
    """
    num = _to_decimal(numerator)
    denom = _to_decimal(denominator)
    rounding_offset = when(num < 0, -F.abs(denom)).otherwise(F.abs(denom))
    hundredths = call_function(
        "div", num * 200 + rounding_offset, nullifzero(denom * 2)
    )
    return (hundredths * lit(Decimal("0.01"))).cast(dtype)


def ratio_sql(numerator: str, denominator: str, dtype: DecimalType = MONEY) -> str:
    """Build the SQL equivalent of ``ratio``. The denominator must be non-negative."""
    num, denom = (
        f"CAST({operand} AS DECIMAL(38, 2))" for operand in (numerator, denominator)
    )
    hundredths = (
        f"({num} * 200 + if({num} < 0, -{denom}, {denom})) div nullif({denom} * 2, 0)"
    )
    return f"CAST(({hundredths}) * 0.01 AS {dtype.simpleString()})"


def percentage(
    part: Column | str, total: Column | str, dtype: DecimalType = PERCENT
) -> Column:
    """Return ``part`` as a percentage of ``total`` to two places, or null if ``total`` is 0."""
    return ratio(_to_decimal(part) * 100, total, dtype)

"""Operators on half-open date ranges, ``start <= day < end``. Empty or reversed ones cover no days.

Ranges are pre-aggregated to one row per group and day. This bounds each window partition by the
number of calendar days, regardless of how many ranges a group contains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    trunc,
    when,
)


def merge_ranges(
    df: DataFrame, group_cols: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge overlapping or adjacent ranges per group; ``ranges`` counts how many were merged."""
    window = Window.partitionBy(*group_cols).orderBy(start)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.filter(col(start) < col(end))
        .groupBy(*group_cols, start)
        .agg(F.max(end).alias(end), count("*").alias("ranges"))
        .withColumn("_after_gap", col(start) > max_previous_end)
        .withColumn("_run", count_if("_after_gap").over(window))
        .groupBy(*group_cols, "_run")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            F.sum("ranges").alias("ranges"),
        )
        .drop("_run")
    )


def flag_range_overlap(
    df: DataFrame,
    group_cols: Sequence[str],
    start: str,
    end: str,
    kinds: Sequence[Column],
    name: str,
) -> DataFrame:
    """Return one row per group, flagging whether ranges of all ``kinds`` overlap on any one day.

    Avoids pairwise comparisons by checking each start date against the running maximum end date
    of each kind.
    """
    ends_by_kind = {f"_reach_{i}": when(kind, col(end)) for i, kind in enumerate(kinds)}
    window = Window.partitionBy(*group_cols).orderBy(start)
    has_overlap = lit(True)
    for kind_end in ends_by_kind:
        has_overlap &= F.max(kind_end).over(window) > col(start)
    return (
        df.groupBy(*group_cols, start)
        .agg(
            *(F.max(kind_end).alias(alias) for alias, kind_end in ends_by_kind.items())
        )
        .withColumn(name, has_overlap)
        .groupBy(*group_cols)
        .agg((count_if(name) > 0).alias(name))
    )


def split_by_month(df: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each range into one row per calendar month, adding ``month_start`` and ``days``."""
    months = sequence(trunc(start, "month"), date_sub(end, 1), expr("INTERVAL 1 MONTH"))
    month_end = add_months("month_start", 1)
    days = datediff(least(end, month_end), greatest(start, "month_start"))
    return (
        df.filter(col(start) < col(end))
        .withColumn("month_start", explode(months))
        .withColumn("days", days)
    )

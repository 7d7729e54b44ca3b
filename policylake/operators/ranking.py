"""Skew-tolerant ranking and order statistics within groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, when

from policylake.operators.joins import skew_safe_join


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans this as a group limit on both sides of the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``). Each input task emits at most
    ``limit`` rows per group, so a hot group is never shuffled in full to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row by ``order_by`` descending, nulls last."""
    descending = [desc(name) for name in order_by if name not in key]
    return top_per_group(df, key, descending, 1, "_position").drop("_position")


def value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str, band_width: int
) -> DataFrame:
    """Count the rows for each distinct value of an integer or decimal column, per group.

    ``rows_at`` counts the rows with that value, ``rows_below`` those with a smaller one, and
    ``group_rows`` all rows in the group. No task sorts a whole group: values are counted before
    the shuffle, running totals are computed within bands of ``band_width``, and only the band
    totals go through a per-group window.
    """
    band_cols = [*group_cols, "_band"]
    counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("rows_at"))
    counts = counts.withColumn("_band", floor(col(value_col) / band_width))
    cumulative_window = Window.partitionBy(*group_cols).orderBy("_band")
    band_totals = (
        counts.groupBy(*band_cols)
        .agg(F.sum("rows_at").alias("_rows"))
        .select(
            *band_cols,
            (F.sum("_rows").over(cumulative_window) - col("_rows")).alias(
                "_below_band"
            ),
            F.sum("_rows").over(Window.partitionBy(*group_cols)).alias("group_rows"),
        )
    )
    running_count = F.sum("rows_at").over(
        Window.partitionBy(*band_cols).orderBy(value_col)
    )
    return skew_safe_join(
        counts.withColumn("_in_band", running_count), band_totals, band_cols, "inner"
    ).select(
        *group_cols,
        value_col,
        "rows_at",
        (col("_below_band") + col("_in_band") - col("rows_at")).alias("rows_below"),
        "group_rows",
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    band_width: int,
) -> DataFrame:
    """Return ``group_rows`` and the exact nearest-rank percentiles for each group."""
    scaled_cumulative_count = (col("rows_below") + col("rows_at")) * 100
    percentiles = [
        F.min(
            when(scaled_cumulative_count >= col("group_rows") * percent, col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    ]
    return (
        value_counts(df, group_cols, value_col, band_width)
        .groupBy(*group_cols, "group_rows")
        .agg(*percentiles)
    )


def with_descending_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_col: str,
    band_width: int,
) -> DataFrame:
    """Add each row's descending rank within its group. Ties share a rank, as in SQL ``RANK``."""
    rank = (col("group_rows") - col("rows_below") - col("rows_at") + 1).cast("int")
    ranks = value_counts(df, group_cols, value_col, band_width).select(
        *group_cols, value_col, rank.alias(rank_col)
    )
    return skew_safe_join(df, ranks, [*group_cols, value_col])

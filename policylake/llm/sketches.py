"""Mergeable quantile sketches stored as DataFrames (DDSketch: Masson, Rim and Lee, 2019).

A sketch counts values in buckets of geometrically increasing width. Sketches are merged by summing
their counts, so the result is independent of partitioning and merge order. Sketches from previous
runs can be stored and merged incrementally with new ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, log, when

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count the non-negative values per group and ``bucket``. Zeros go in the null bucket."""
    bucket = ceil(log(_BUCKET_GROWTH_FACTOR, value_col)).cast("int").alias("bucket")
    return df.filter(col(value_col) >= 0).groupBy(*group_cols, bucket).count()


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge finer-grained or previously computed sketches into one sketch per group."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's value ``count`` and named quantiles, accurate to ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*group_cols)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = coalesce(
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    quantile_cols = [
        F.min(when(col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    cumulative_df = sketches.withColumn("reached", cdf)
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("count").alias("count"), *quantile_cols
    )

"""Generalized linear models as actuarial rating tables: an intercept plus one effect per factor.

Rows are first aggregated into rating cells, one per combination of factors, and the MLlib model is
fitted to the weighted cells. This is equivalent to fitting the individual rows, but scans them only
once regardless of the number of iterations.

Every category level gets an effect, regardless of cardinality. Feature hashing into ``BUCKETS``
buckets bounds the model size, and a ridge penalty shrinks the effects of rare levels towards zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from policylake.functions.text import code
from policylake.operators.joins import skew_safe_join
from policylake.scratch import materialize, scratch_scope

BUCKETS = 1 << 20

# The ridge penalty acts like roughly this many pseudo-observations in which a level has no effect.
PRIOR_ROWS = 2


@dataclass(frozen=True)
class RatingTable:
    """A fitted intercept, an effect per hashed category level, and a slope per numeric feature."""

    base: float = 0.0
    categories: Sequence[str] = ()
    effects: Mapping[str, float] = field(default_factory=dict)
    slopes: Mapping[str, float] = field(default_factory=dict)

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add the linear predictor as ``score``. Numeric features must not be null."""
        numeric_terms = (col(name) * slope for name, slope in self.slopes.items())
        df = df.withColumn("score", sum(numeric_terms, lit(self.base)))
        if not self.effects:
            return df
        effects = pa.table(
            {"_bucket": list(self.effects), "_effect": list(self.effects.values())}
        )
        effects = broadcast(df.sparkSession.createDataFrame(effects))
        for category in self.categories:
            df = skew_safe_join(
                df.withColumn("_bucket", _bucket(category)), effects, ["_bucket"]
            )
            df = df.withColumn("score", col("score") + zeroifnull("_effect"))
            df = df.drop("_bucket", "_effect")
        return df


def fit_mean(
    df: DataFrame,
    label: Column,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> RatingTable:
    """Fit a rating table whose score is the least-squares estimate of ``label``."""
    cells = df.groupBy(*_feature_columns(categorical_cols, numeric_cols)).agg(
        avg(label).alias("label"), count("*").alias("rows")
    )
    estimator = LinearRegression(weightCol="rows")
    return _fit_rating_table(estimator, cells, categorical_cols, numeric_cols)


def fit_log_odds(
    df: DataFrame,
    label: Column,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> RatingTable:
    """Fit a rating table whose score is the log-odds that the binary ``label`` is 1."""
    cells = df.groupBy(
        *_feature_columns(categorical_cols, numeric_cols), label.alias("label")
    ).agg(count("*").alias("rows"))
    estimator = LogisticRegression(weightCol="rows", family="binomial", tol=1e-4)
    return _fit_rating_table(estimator, cells, categorical_cols, numeric_cols)


def _bucket(category: str) -> Column:
    """Hash a categorical column's normalized value into a bucket. Null is its own level."""
    return pmod(xxhash64(lit(category), code(category)), lit(BUCKETS)).cast("string")


def _feature_columns(
    categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> list[Column]:
    return [
        *(_bucket(name).alias(name) for name in categorical_cols),
        *map(col, numeric_cols),
    ]


def _fit_rating_table(
    estimator: LinearRegression | LogisticRegression,
    cells: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> RatingTable:
    with scratch_scope(cells.sparkSession):
        cells = materialize(cells).withColumn("buckets", array(*categorical_cols))
        by_bucket = cells.select(explode("buckets").alias("bucket"), "rows").groupBy(
            "bucket"
        )
        bucket_counts = dict(by_bucket.sum("rows").collect())
        if not bucket_counts:
            return RatingTable()
        buckets = sorted(bucket_counts)
        cells = CountVectorizerModel.from_vocabulary(
            buckets, "buckets", "present"
        ).transform(cells)
        assembler = VectorAssembler(
            inputCols=["present", *numeric_cols], outputCol="features"
        )
        reg_param = PRIOR_ROWS * len(categorical_cols) / sum(bucket_counts.values())
        estimator = estimator.setRegParam(reg_param).setStandardization(False)
        model = estimator.fit(assembler.transform(cells))

    coefficients = model.coefficients.toArray().tolist()
    slopes = dict(zip(numeric_cols, coefficients[len(buckets) :], strict=True))
    return RatingTable(
        model.intercept, categorical_cols, dict(zip(buckets, coefficients)), slopes
    )

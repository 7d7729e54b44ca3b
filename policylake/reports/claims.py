"""Claim operations reports: reporting lag, severity and audit sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    least,
    lit,
    percentile_approx,
    sha2,
    when,
)

from policylake.functions.flags import is_closed_claim
from policylake.functions.ratios import ratio
from policylake.functions.text import codes
from policylake.operators.joins import skew_safe_join
from policylake.operators.ranking import top_per_group


def compute_reporting_lags(claims: DataFrame) -> DataFrame:
    """Compute the mean, exact median and p90 days from loss to first notice by channel and type.

    A negative lag is a data error. It is counted but excluded from the lag statistics.
    """
    group_keys = ["report_channel", "claim_type"]
    lag, count = col("lag"), col("count")
    claims_by_lag = claims.groupBy(
        *codes(*group_keys), datediff("fnol_datetime", "incident_date").alias("lag")
    )
    valid_count = when(lag >= 0, count)
    group_window = Window.partitionBy(*group_keys)
    # Pre-aggregate by lag so that each window partition has only one row per distinct lag in days.
    cumulative_counts = claims_by_lag.count().withColumns(
        {
            "reached": F.sum(valid_count).over(group_window.orderBy(lag)),
            "sound": F.sum(valid_count).over(group_window),
        }
    )

    def lag_percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("sound") * percent, lag))

    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum(count).alias("claim_count"),
        F.sum(when(lag < 0, count).otherwise(0)).alias("negative_lags"),
        ratio(F.sum(lag * valid_count), F.sum(valid_count)).alias("avg_lag_days"),
        lag_percentile(50).alias("median_lag_days"),
        lag_percentile(90).alias("p90_lag_days"),
    )


def _select_closed_claims(claims: DataFrame) -> DataFrame:
    return claims.filter(is_closed_claim()).select(
        "claim_id", *codes("state"), "total_incurred"
    )


def estimate_severity_quantiles(
    claims: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 closed-claim cost per state using mergeable quantile sketches."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    approx_quantiles = percentile_approx(
        "total_incurred", list(quantiles.values()), int(1 / rank_error)
    )
    return (
        _select_closed_claims(claims)
        .groupBy("state")
        .agg(
            F.count("*").alias("closed_claims"),
            *(approx_quantiles[i].alias(name) for i, name in enumerate(quantiles)),
            F.max("total_incurred").alias("max_severity"),
        )
    )


def draw_audit_sample(claims: DataFrame, samples_per_state: int = 20) -> DataFrame:
    """Draw a deterministic sample of closed claims, stratified by state, with sampling weights.

    Claims are ranked by a hash of their id, so the selection is verifiable and not hand-picked.
    """
    closed_claims = _select_closed_claims(claims)
    sample = top_per_group(
        closed_claims, ["state"], [sha2("claim_id", 256)], samples_per_state, "draw_no"
    )
    strata = closed_claims.groupBy("state").agg(F.count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(samples_per_state))
    return skew_safe_join(sample, strata, ["state"]).withColumn("weight", weight)

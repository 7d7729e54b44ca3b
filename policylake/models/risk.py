"""Models for claim severity, cancellation risk and expected premium.

All three are generalized linear models, as is standard in insurance pricing: their effects are
multiplicative and individually interpretable.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    exp,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    trunc,
    unix_date,
)

from policylake.functions.flags import is_closed_claim
from policylake.functions.text import code
from policylake.models.rating import fit_log_odds, fit_mean
from policylake.operators.salting import salted_lookup_join

SEVERITY_CATEGORIES = ("claim_type", "state", "policy_type", "premium_band")
CANCELLATION_CATEGORIES = (
    "policy_type",
    "payment_frequency",
    "renewal_flag",
    "marital_status",
    "agency_region",
)
PREMIUM_CATEGORIES = ("policy_type", "payment_frequency", "state")

# Amounts have at most ten integer digits, so predictions are clipped to the same limit.
_LOG_LIMIT = math.log(1e10)


def predict_severity(claims: DataFrame, policies: DataFrame, cutoff: date) -> DataFrame:
    """Train on closed claims that occurred before ``cutoff`` and predict severity for later ones.

    Uses only features known at first notice of loss. The premium is binned on a log scale and
    treated as categorical, so a data entry error cannot dominate the prediction.
    """
    premium_band = floor(log("annual_premium") * 2).cast("string").alias("premium_band")
    policy_features = policies.select("policy_number", "policy_type", premium_band)
    report_lag = greatest(datediff("fnol_datetime", "incident_date"), lit(0))
    closed_claims = claims.filter(is_closed_claim() & (col("total_incurred") >= 0))
    closed_claims = closed_claims.withColumn("log_lag", F.round(log1p(report_lag), 1))
    closed_claims = salted_lookup_join(
        closed_claims, policy_features, ["policy_number"], salt_by=["claim_id"]
    )

    is_train = col("incident_date") < cutoff
    log_cost = log1p("total_incurred")
    model = fit_mean(
        closed_claims.filter(is_train), log_cost, SEVERITY_CATEGORIES, ["log_lag"]
    )
    return model.with_score(closed_claims.filter(~is_train)).select(
        "claim_id",
        col("total_incurred").alias("actual_severity"),
        greatest(expm1(_clipped_log_amount()), lit(0.0)).alias("predicted_severity"),
    )


def predict_cancellation_risk(
    policies: DataFrame, cutoff: date, as_of: date
) -> DataFrame:
    """Train on ended policies effective before ``cutoff`` and score those effective on or after it.

    Uses only policy terms that ended by ``as_of``. Among unexpired terms, only cancellations have a
    known outcome, so including them would overstate the risk.
    """
    status = code("policy_status")
    has_ended = (col("expiration_date") <= as_of) & status.isin("CANCELLED", "EXPIRED")
    ended_policies = policies.filter(has_ended).withColumns(
        {
            "cancelled": (status == "CANCELLED").cast("int"),
            "term_years": datediff("expiration_date", "effective_date") / 365,
        }
    )
    is_train = col("effective_date") < cutoff
    train_df = ended_policies.filter(is_train)
    model = fit_log_odds(
        train_df, col("cancelled"), CANCELLATION_CATEGORIES, ["term_years"]
    )
    probability = (1 / (1 + exp(-col("score")))).alias("cancel_probability")
    return model.with_score(ended_policies.filter(~is_train)).select(
        "policy_number", "cancelled", probability
    )


def premium_anomaly_scores(policies: DataFrame, max_ratio: float = 5.0) -> DataFrame:
    """Score premiums against the expected value by policy type, payment plan, state and quarter.

    The model is fitted twice. The second fit excludes premiums that differ from the first estimate
    by more than a factor of ``max_ratio``, so data entry errors do not inflate the expected value.
    """
    start_year = unix_date(trunc("effective_date", "quarter")) / 365.25
    priced_policies = policies.filter("annual_premium > 0").withColumn(
        "start_year", start_year
    )
    log_premium = log("annual_premium")
    abs_residual = F.abs(log_premium - col("log_expected"))
    is_anomaly = abs_residual > math.log(max_ratio)

    def fit_and_score(train_df: DataFrame) -> DataFrame:
        model = fit_mean(train_df, log_premium, PREMIUM_CATEGORIES, ["start_year"])
        return model.with_score(priced_policies).withColumn(
            "log_expected", _clipped_log_amount()
        )

    inliers = fit_and_score(priced_policies).filter(~is_anomaly)
    return fit_and_score(inliers).select(
        "policy_number",
        "annual_premium",
        exp("log_expected").alias("expected_premium"),
        abs_residual.alias("anomaly_score"),
        is_anomaly.alias("is_anomaly"),
    )


def _clipped_log_amount() -> Column:
    return greatest(least("score", lit(_LOG_LIMIT)), lit(-_LOG_LIMIT))

"""Queries that train and score each model on the policy and claim books in a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from policylake.models import risk, segments
from policylake.sources.dataset import BOOK_DATE, read_table

# Rows on or after these dates are held out of training, so scores reflect out-of-sample accuracy.
SEVERITY_CUTOFF = date(2024, 10, 1)
CANCELLATION_CUTOFF = date(2024, 1, 1)


def predict_claim_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual severity for closed claims in the holdout set."""
    claims = read_table(spark, data_dir, "claim_book")
    policies = read_table(spark, data_dir, "policy_book")
    return risk.predict_severity(claims, policies, SEVERITY_CUTOFF)


def predict_policy_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellation probability and actual outcome for ended policies in the holdout set."""
    policies = read_table(spark, data_dir, "policy_book")
    return risk.predict_cancellation_risk(policies, CANCELLATION_CUTOFF, BOOK_DATE)


def score_premium_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each premium by its deviation from the expected premium for similar policies."""
    return risk.premium_anomaly_scores(read_table(spark, data_dir, "policy_book"))


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policyholder's features and assignment to one of five k-means segments."""
    policies = read_table(spark, data_dir, "policy_book")
    claims = read_table(spark, data_dir, "claim_book")
    return segments.with_segments(segments.build_customer_features(policies, claims))

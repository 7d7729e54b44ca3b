"""Entry points that run each data quality check on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from policylake.plans.feeds import (
    CLAIMS,
    POLICIES,
    get_valid_rows,
    extract_claim_fields,
)
from policylake.plans.inputs import read_checked_claims, read_checked_policies
from policylake.quality import delivered, identity, integrity
from policylake.schemas import POLICY_FIELDS
from policylake.sources.dataset import read_claim_documents, read_table


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and orphaned keys in the raw tables and the policy and claim books."""
    return integrity.count_key_violations(
        read_table(spark, data_dir, "policies_raw"),
        read_claim_documents(spark, data_dir),
        read_table(spark, data_dir, "policy_book"),
        read_table(spark, data_dir, "claim_book"),
    )


def dedupe_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid raw rows to one per policy, counting duplicates and conflicting versions."""
    return integrity.deduplicate_policies(
        get_valid_rows(read_checked_policies(spark, data_dir))
    )


def claim_policy_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted claims that are inconsistent internally or with their policy."""
    claims = read_table(spark, data_dir, "claim_book")
    return integrity.find_claim_exceptions(
        claims, read_table(spark, data_dir, "policy_book")
    )


def double_filed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find losses that appear to be filed under more than one claim id."""
    return integrity.find_duplicate_claims(read_table(spark, data_dir, "claim_book"))


def premium_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find premiums far from the median for their policy type and state."""
    return integrity.find_premium_outliers(read_table(spark, data_dir, "policy_book"))


def kpi_contact_quality_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's share of raw policies with missing or malformed contact data."""
    return delivered.compute_contact_quality(
        read_table(spark, data_dir, "policies_raw")
    )


def kpi_policy_validity_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's share of raw policies with an anomalous premium or an invalid term."""
    return delivered.compute_policy_validity(
        read_table(spark, data_dir, "policies_raw")
    )


def kpi_source_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers that appear only in policy files, only in claim files, or in both."""
    raw_policies = read_table(spark, data_dir, "policies_raw")
    return delivered.count_customer_segments(
        raw_policies, read_claim_documents(spark, data_dir)
    )


def reject_reasons_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by feed, load month and validation rule."""
    policy_failures = delivered.count_rule_failures(
        POLICIES, read_checked_policies(spark, data_dir)
    )
    return policy_failures.union(
        delivered.count_rule_failures(CLAIMS, read_checked_claims(spark, data_dir))
    )


def customer_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose policies have conflicting SSNs or names."""
    return identity.find_identity_conflicts(read_table(spark, data_dir, "policy_book"))


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer id to a person id by transitively matching SSNs and emails."""
    return identity.resolve_identities(read_table(spark, data_dir, "policy_book"))


def match_customers_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers by fuzzy name matching within a zip code."""
    return identity.find_fuzzy_duplicates(read_table(spark, data_dir, "policy_book"))

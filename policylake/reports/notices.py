"""Refund and retention reports that join cancellation and renewal notices to the policy book.

Notices are unvalidated and often duplicated. Those without an exact policy number match in the
book are ignored, and duplicates are removed before any join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    trunc,
    zeroifnull,
)

from policylake.functions.flags import is_active_policy
from policylake.functions.ratios import percentage, ratio
from policylake.functions.text import codes
from policylake.operators.ranking import latest_per_key
from policylake.reports.premiums import DAYS_PER_YEAR
from policylake.schemas import MONEY_TOTAL
from policylake.scratch import materialize


def compute_refunds(policies: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Return cancelled policy counts and unearned premium by month and line of business.

    Each policy's earliest cancellation date is used, and ignored if the policy has expired by then.
    A date on or before the effective date is a flat cancellation, which refunds the whole term.
    """
    earliest_cancellations = cancellations.groupBy("policy_number").agg(
        F.min("cancellation_date").alias("day")
    )
    coverage_end = greatest("day", "effective_date")
    unearned_premium_days = F.sum(
        col("annual_premium") * datediff("expiration_date", coverage_end)
    )
    return (
        policies.join(earliest_cancellations.dropna(), "policy_number")
        .filter(coverage_end < col("expiration_date"))
        .groupBy(
            trunc(coverage_end, "month").alias("month_start"), *codes("policy_type")
        )
        .agg(
            count("*").alias("cancelled_policies"),
            count_if(coverage_end == col("effective_date")).alias("flat_cancellations"),
            count_if(is_active_policy()).alias("still_marked_active"),
            ratio(unearned_premium_days, lit(DAYS_PER_YEAR), MONEY_TOTAL).alias(
                "unearned_premium"
            ),
        )
    )


def compute_retention(
    policies: DataFrame, renewals: DataFrame, as_of: date
) -> DataFrame:
    """Return retention by line of business and ``term_no`` for policies expired by ``as_of``.

    The term number is a policy's position in its renewal chain. ``dearer_pct`` is the share of
    renewals with a premium increase, which unlike a mean change is robust to mistyped amounts.
    """
    links = materialize(_get_valid_renewal_links(policies, renewals))
    renewed = links.selectExpr("prior_policy_number AS policy_number", "new_premium")
    premium_increase_count = count_if(col("new_premium") > col("annual_premium"))
    return (
        policies.filter(col("expiration_date") <= as_of)
        .join(_count_prior_terms(links), "policy_number", "left")
        .join(renewed, "policy_number", "left")
        .groupBy(
            *codes("policy_type"), (zeroifnull("earlier_terms") + 1).alias("term_no")
        )
        .agg(
            count("*").alias("expired_policies"),
            count("new_premium").alias("renewed_policies"),
            percentage(count("new_premium"), count("*")).alias("retention_pct"),
            percentage(premium_increase_count, count("new_premium")).alias(
                "dearer_pct"
            ),
        )
    )


def _get_valid_renewal_links(policies: DataFrame, renewals: DataFrame) -> DataFrame:
    """Deduplicate renewals to the latest notice per policy, then per prior policy.

    Both policies must be in the book, and the new one must start later, so chains have no cycles.
    """
    links = renewals.dropna(subset=["policy_number", "prior_policy_number"])
    for key_column in ("policy_number", "prior_policy_number"):
        links = latest_per_key(links, [key_column], ["load_timestamp", "notice_id"])
    prior_policies = policies.selectExpr(
        "policy_number AS prior_policy_number", "effective_date AS began"
    )
    new_policies = policies.selectExpr(
        "policy_number", "effective_date", "annual_premium AS new_premium"
    )
    return (
        links.join(prior_policies, "prior_policy_number")
        .join(new_policies, "policy_number")
        .filter("effective_date > began")
        .select("policy_number", "prior_policy_number", "new_premium")
    )


def _count_prior_terms(links: DataFrame) -> DataFrame:
    """Count each renewal's prior terms by pointer jumping, doubling the depth on every pass."""
    ancestors = links.select("policy_number", "prior_policy_number", lit(1))
    ancestors = ancestors.toDF("policy_number", "reached", "earlier_terms")
    while not ancestors.filter("reached IS NOT NULL").isEmpty():
        next_hops = ancestors.toDF("reached", "beyond", "more_terms")
        extended = ancestors.filter("reached IS NOT NULL").join(
            next_hops, "reached", "left"
        )
        total_terms = col("earlier_terms") + zeroifnull("more_terms")
        resolved = ancestors.filter("reached IS NULL")
        ancestors = materialize(
            resolved.union(extended.select("policy_number", "beyond", total_terms))
        )
    return ancestors.drop("reached")

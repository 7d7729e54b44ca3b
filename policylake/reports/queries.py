"""Entry points that run each report on the policy and claim books in a dataset directory."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylake.functions.aggregates import sum_money
from policylake.operators.merge import union_by_name
from policylake.plans.feeds import CLAIMS, get_valid_rows
from policylake.plans.inputs import (
    build_star_from_books,
    read_checked_claims,
    read_checked_policies,
)
from policylake.plans.star import StoredStar
from policylake.plans.validated import merge_claims, merge_policies
from policylake.reports import (
    claims,
    customers,
    history,
    kpi_history,
    kpis,
    notices,
    premiums,
    shared_views,
)
from policylake.sources.catalog import trial_prefix
from policylake.sources.dataset import BOOK_DATE, RUN_CLOCK, read_table
from policylake.sources.warehouse import create_scratch_warehouse

LAST_VALUATION_DATE = date(2026, 2, 1)

# The column summed as a control total to check that each view reflects a load.
CONTROL_COLUMNS = {
    "kpi_agent_contact_quality": "invalid_policies",
    "kpi_policy_validity_by_state": "invalid_policy_count",
    "kpi_claim_coverage": "active_policies_with_claim",
    "kpi_city_premium_benchmark": "city_avg_premium",
    "kpi_top_cities_by_severity": "avg_closed_claim_severity",
    "kpi_cross_sell": "auto_home_cross_sell_customers",
    "kpi_attachment_rate": "customers_attached_within_30_days",
    "kpi_customer_segments": "customer_count",
}


def backfill_kpi_history(
    spark: SparkSession,
    data_dir: str,
    start: date = BOOK_DATE,
    end: date = LAST_VALUATION_DATE,
) -> DataFrame:
    """Backfill and return snapshots of the eight KPIs as of the start of each month."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.adopt(data_dir)
    return kpi_history.backfill(warehouse, start, end)


def kpi_agent_contact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's share of policies with incomplete contact data."""
    return kpis.agent_contact_quality(build_star_from_books(spark, data_dir))


def kpi_policy_validity_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of policies with an anomalous premium or invalid term, by customer state."""
    return kpis.policy_validity_by_state(build_star_from_books(spark, data_dir))


def kpi_claim_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of active policies with at least one claim."""
    return kpis.claim_coverage(build_star_from_books(spark, data_dir))


def kpi_city_premium_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's mean premium with the mean for its state."""
    return kpis.city_premium_benchmark(build_star_from_books(spark, data_dir))


def kpi_top_cities_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top five cities by mean closed-claim severity."""
    return kpis.top_cities_by_severity(build_star_from_books(spark, data_dir))


def kpi_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of customers with both auto and home policies, by agency region."""
    return kpis.cross_sell(build_star_from_books(spark, data_dir))


def kpi_attachment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of customers who start another policy within 30 days after their first."""
    return kpis.attachment_rate(build_star_from_books(spark, data_dir))


def kpi_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current and former customers that have only policies, only claims, or both."""
    return kpis.customer_segments(
        build_star_from_books(spark, data_dir, former_customers=True)
    )


def kpi_cross_sell_concurrent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of customers with overlapping auto and home coverage, by agency region."""
    return customers.compute_concurrent_cross_sell(
        build_star_from_books(spark, data_dir)
    )


def kpi_new_customer_attachment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of the last six months' new customers who added a line within 30 days."""
    return customers.compute_new_customer_attachment(
        build_star_from_books(spark, data_dir), BOOK_DATE
    )


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize policies and claims in one row per customer or claimant."""
    policies = read_table(spark, data_dir, "policy_book")
    return customers.build_customer_overviews(
        policies, read_table(spark, data_dir, "claim_book")
    )


def cross_sell_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often policyholders in each line of business also hold each other line."""
    return customers.compute_line_affinity(read_table(spark, data_dir, "policy_book"))


def coverage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's continuous coverage periods per line, and the lapses between them."""
    return customers.build_coverage_periods(read_table(spark, data_dir, "policy_book"))


def renewal_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of expiring policies renewed within 30 days, by month and line."""
    return customers.compute_renewal_rates(
        read_table(spark, data_dir, "policy_book"), BOOK_DATE
    )


def retention_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and the share of renewals at a higher premium, by line and term number."""
    policies = read_table(spark, data_dir, "policy_book")
    return notices.compute_retention(
        policies, read_table(spark, data_dir, "policy_renewals"), BOOK_DATE
    )


def cancellation_refunds_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancelled policy counts and unearned premium by month and line of business."""
    policies = read_table(spark, data_dir, "policy_book")
    return notices.compute_refunds(
        policies, read_table(spark, data_dir, "policy_cancellations")
    )


def accident_year_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim frequency, severity and earned loss ratio by accident year and line."""
    policies = read_table(spark, data_dir, "policy_book")
    claim_book = read_table(spark, data_dir, "claim_book")
    return premiums.compute_accident_year_results(policies, claim_book, BOOK_DATE)


def loss_ratio_by_region_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loss ratios by agency region and line of business, with subtotals."""
    return premiums.compute_loss_ratios(build_star_from_books(spark, data_dir))


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's metrics and premium rank within their region."""
    return premiums.build_agent_scorecards(build_star_from_books(spark, data_dir))


def earned_premium_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return earned premium by month and line of business, up to ``BOOK_DATE``."""
    return premiums.compute_earned_premiums(
        read_table(spark, data_dir, "policy_book"), BOOK_DATE
    )


def mix_adjusted_premium_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean premiums per state and line with a benchmark adjusted for product mix."""
    return premiums.compute_mix_adjusted_benchmarks(
        read_table(spark, data_dir, "policy_book")
    )


def claim_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim reporting lag by channel and claim type."""
    return claims.compute_reporting_lags(read_table(spark, data_dir, "claim_book"))


def approx_severity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of closed-claim severity per state."""
    return claims.estimate_severity_quantiles(read_table(spark, data_dir, "claim_book"))


def sample_claims_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 closed claims per state for manual review, with sampling weights."""
    return claims.draw_audit_sample(read_table(spark, data_dir, "claim_book"))


def policy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each policy's customer, agent, premium and status."""
    policy_book = read_table(spark, data_dir, "policy_book")
    return history.build_policy_versions(
        policy_book, get_valid_rows(read_checked_policies(spark, data_dir))
    )


def claims_with_policy_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming claim to its policy record as of the first notice of loss."""
    return history.get_policies_as_of_notice(
        CLAIMS.newest(get_valid_rows(read_checked_claims(spark, data_dir))),
        read_table(spark, data_dir, "policy_book"),
        get_valid_rows(read_checked_policies(spark, data_dir)),
    )


def claim_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim counts and losses by incident quarter at each monthly valuation date."""
    claim_book = read_table(spark, data_dir, "claim_book")
    valid_claims = get_valid_rows(read_checked_claims(spark, data_dir))
    return history.build_development_triangle(
        claim_book, valid_claims, BOOK_DATE, LAST_VALUATION_DATE
    )

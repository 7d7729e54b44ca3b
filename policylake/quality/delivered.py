"""Data quality KPIs computed on the raw feeds, before validation removes invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    length,
    lit,
    split,
    to_date,
    trunc,
)

from policylake.functions.aggregates import sum_where
from policylake.functions.flags import has_invalid_term, has_premium_anomaly, holds
from policylake.functions.parsing import full_match_sql
from policylake.functions.ratios import percentage
from policylake.functions.text import codes, digits
from policylake.operators.rules import is_valid
from policylake.plans.feeds import (
    EMAIL_PATTERN,
    POLICIES,
    Feed,
    extract_claim_fields,
    parse_raw_policies,
)
from policylake.reports.kpis import count_segments


def _get_latest_raw_policies(raw_policies: DataFrame) -> DataFrame:
    """Return the latest row for each policy, whether or not it is valid."""
    return POLICIES.newest(
        parse_raw_policies(raw_policies.dropna(subset="policy_number"))
    )


def compute_contact_quality(raw_policies: DataFrame) -> DataFrame:
    """Compute each agent's share of policies with missing or malformed email, phone, SSN or zip."""
    format_checks = {
        "bad_email": expr(full_match_sql("email", EMAIL_PATTERN)),
        "bad_phone": length(digits("phone")) == 10,
        "bad_ssn": length(digits("ssn")) == 9,
        "bad_zip": expr(full_match_sql("trim(zip)", "[0-9]{5}")),
    }
    return (
        _get_latest_raw_policies(raw_policies)
        .withColumns(
            {
                flag: ~holds(is_well_formed)
                for flag, is_well_formed in format_checks.items()
            }
        )
        .groupBy("agent_id")
        .agg(
            count("*").alias("total_policies"),
            *(count_if(flag).alias(flag) for flag in format_checks),
            count_if(greatest(*format_checks)).alias("invalid_policies"),
        )
        .withColumn(
            "invalid_policy_pct", percentage("invalid_policies", "total_policies")
        )
    )


def compute_policy_validity(raw_policies: DataFrame) -> DataFrame:
    """Compute each state's share of policies with an anomalous premium or an invalid term."""
    return (
        _get_latest_raw_policies(raw_policies)
        .groupBy(*codes("state"))
        .agg(
            count("*").alias("total_policies"),
            count_if(has_premium_anomaly()).alias("premium_anomaly_count"),
            count_if(isnull("annual_premium")).alias("unreadable_premium_count"),
            count_if(has_invalid_term()).alias("invalid_term_count"),
            count_if(has_premium_anomaly() | has_invalid_term()).alias(
                "invalid_policy_count"
            ),
        )
        .withColumn(
            "invalid_policy_pct", percentage("invalid_policy_count", "total_policies")
        )
    )


def count_customer_segments(
    raw_policies: DataFrame, raw_claims: DataFrame
) -> DataFrame:
    """Count the customer ids that occur only in policy files, only in claim files, or in both."""
    claimants = extract_claim_fields(raw_claims, "customer_id").select("customer_id")
    return count_segments(raw_policies.select("customer_id"), claimants)


def count_rule_failures(feed: Feed, checked: DataFrame) -> DataFrame:
    """Count, per load month, the rows that failed each validation rule and those that failed only it.

    The latter are the rows that fixing this one error would recover. Rows are pre-aggregated by
    combination of failed rules before the rules are exploded.
    """
    month = trunc(to_date("load_timestamp"), "month").alias("load_month")
    return (
        checked.groupBy(month, "failed_rules")
        .count()
        .withColumn("rows_read", F.sum("count").over(Window.partitionBy("load_month")))
        .filter(~is_valid())
        .withColumn("rule", explode(split("failed_rules", ",")))
        .groupBy(lit(feed.name).alias("feed"), "load_month", "rule", "rows_read")
        .agg(
            F.sum("count").alias("failing_rows"),
            sum_where(col("failed_rules") == col("rule"), "count").alias(
                "sole_cause_rows"
            ),
        )
        .withColumn("failing_pct", percentage("failing_rows", "rows_read"))
    )

"""The eight published KPIs, each computed from the star schema.

Facts are pre-aggregated by dimension key before joining to the dimension, to avoid skew. A fleet
customer or house agent with a large share of all policies is then a single row in every join.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, try_divide, when

from policylake.functions.aggregates import sum_columns
from policylake.functions.flags import is_invalid_fact
from policylake.functions.ratios import percentage, ratio
from policylake.functions.times import within_days_after
from policylake.operators.joins import skew_safe_join
from policylake.operators.merge import union_by_name
from policylake.operators.ranking import top_per_group
from policylake.plans.star import Star, with_region
from policylake.schemas import MONEY_CHANGE, MONEY_TOTAL


def agent_contact_quality(star: Star) -> DataFrame:
    """Return each agent's share of policies missing the customer's email, phone or zip."""
    per_agent = star.fact_policy.groupBy("agent_key").agg(
        F.count("*").alias("total_policies"),
        F.sum("invalid_contact_flag").alias("invalid_policies"),
    )
    return (
        per_agent.join(star.dim_agent, "agent_key")
        .select(
            "agent_id",
            "agency_name",
            "agency_region",
            "total_policies",
            "invalid_policies",
        )
        .withColumn(
            "invalid_policy_pct", percentage("invalid_policies", "total_policies")
        )
    )


def policy_validity_by_state(star: Star) -> DataFrame:
    """Return the share of policies with an anomalous premium or invalid term, by customer state."""
    per_customer = star.fact_policy.groupBy("customer_key").agg(
        F.count("*").alias("total_policies"),
        F.sum("premium_anomaly_flag").alias("premium_anomaly_count"),
        F.sum("invalid_term_flag").alias("invalid_term_count"),
        count_if(is_invalid_fact()).alias("invalid_policy_count"),
    )
    return (
        per_customer.join(star.dim_customer, "customer_key")
        .groupBy("state")
        .agg(*sum_columns(*per_customer.columns[1:]))
        .withColumn(
            "invalid_policy_pct", percentage("invalid_policy_count", "total_policies")
        )
    )


def claim_coverage(star: Star) -> DataFrame:
    """Return the share of active policies with at least one claim, as a single row."""
    claimed_policies = star.fact_claim.select(
        col("policy_number").alias("claimed")
    ).distinct()
    active_column = "total_active_policies"
    with_claim_column = "active_policies_with_claim"
    return (
        star.fact_policy.filter("active_flag = 1")
        .join(claimed_policies, col("policy_number") == col("claimed"), "left")
        .agg(
            F.count("*").alias(active_column),
            F.count("claimed").alias(with_claim_column),
        )
        .withColumn(
            "matching_coverage_pct", percentage(with_claim_column, active_column)
        )
    )


def city_premium_benchmark(star: Star) -> DataFrame:
    """Compare each city's mean premium with the mean over all policies in its state.

    The means are compared as exact fractions; only the output values are limited to two decimals.
    """
    per_customer = star.fact_policy.groupBy("customer_key").agg(
        F.count("*").alias("policies"), F.sum("annual_premium").alias("premium")
    )
    city_totals = (
        per_customer.join(star.dim_customer.dropna(subset="state"), "customer_key")
        .groupBy("state", "city")
        .agg(*sum_columns("policies", "premium"))
    )
    state_totals = city_totals.groupBy("state").agg(
        F.sum("policies").alias("state_policies"),
        F.sum("premium").alias("state_premium"),
    )
    premium, state_premium = (
        col(c).cast(MONEY_TOTAL) for c in ("premium", "state_premium")
    )
    diff_numerator = premium * col("state_policies") - state_premium * col("policies")
    common_denominator = col("policies").cast("decimal(18,0)") * col("state_policies")
    comparison = when(diff_numerator > 0, "ABOVE_STATE_AVG").when(
        diff_numerator < 0, "BELOW_STATE_AVG"
    )
    return skew_safe_join(city_totals, state_totals, ["state"]).select(
        "state",
        "city",
        ratio(premium, "policies").alias("city_avg_premium"),
        ratio(state_premium, "state_policies").alias("state_avg_premium"),
        ratio(diff_numerator, common_denominator, MONEY_CHANGE).alias(
            "premium_diff_from_state_avg"
        ),
        comparison.otherwise("EQUAL_STATE_AVG").alias("comparison_to_state_avg"),
    )


def top_cities_by_severity(star: Star, count: int = 5) -> DataFrame:
    """Return each state's top cities by mean closed-claim severity, breaking ties by city name."""
    city_totals = (
        star.fact_claim.filter("closed_claim_flag = 1")
        .dropna(subset=["state", "city"])
        .groupBy("state", "city")
        .agg(
            F.sum("claim_severity").alias("cost"),
            F.count("claim_severity").alias("claims"),
        )
    )
    sort_order = [try_divide("cost", "claims").desc(), col("city")]
    return top_per_group(city_totals, ["state"], sort_order, count, "city_rank").select(
        "state",
        "city",
        ratio("cost", "claims").alias("avg_closed_claim_severity"),
        "city_rank",
    )


def cross_sell(star: Star) -> DataFrame:
    """Return each agency region's share of customers with both auto and home policies there."""
    has_auto, has_home = (
        count_if(col("policy_type") == line) > 0 for line in ("AUTO", "HOME")
    )
    cross_sell_column = "auto_home_cross_sell_customers"
    return (
        with_region(star, star.typed_facts)
        .groupBy("agency_region", "customer_key")
        .agg((has_auto & has_home).alias("has_both"))
        .groupBy("agency_region")
        .agg(
            F.count("*").alias("total_customers"),
            count_if("has_both").alias(cross_sell_column),
        )
        .withColumn(
            "auto_home_cross_sell_pct", percentage(cross_sell_column, "total_customers")
        )
    )


def attachment_rate(star: Star, days: int = 30) -> DataFrame:
    """Return the share of customers who start another policy 1 to ``days`` days after their first.

    Effective dates are deduplicated first, so a customer's window has at most one row per day.
    """
    first_effective_date = F.min("effective_date").over(
        Window.partitionBy("customer_key")
    )
    attached_column = f"customers_attached_within_{days}_days"
    return (
        star.fact_policy.select("customer_key", "effective_date")
        .distinct()
        .withColumn(
            "follows", within_days_after("effective_date", first_effective_date, days)
        )
        .groupBy("customer_key")
        .agg(F.max("follows").cast("int").alias(attached_column))
        .agg(F.count("*").alias("total_customers"), *sum_columns(attached_column))
        .withColumn(
            f"attachment_rate_{days}_days_pct",
            percentage(attached_column, "total_customers"),
        )
    )


def count_segments(
    policyholders: DataFrame,
    claimants: DataFrame,
    known_customers: DataFrame | None = None,
) -> DataFrame:
    """Count the customers that are only policyholders, only claimants, or both, in one shuffle.

    Each input is a single column of customer keys and may contain duplicates. If
    ``known_customers`` is given, only those customers are counted.
    """
    inputs = {"holds": policyholders, "claims": claimants, "is_known": known_customers}
    dfs_by_role = {role: df for role, df in inputs.items() if df is not None}
    customers = (
        union_by_name(
            df.toDF("customer").withColumn(role, lit(True))
            for role, df in dfs_by_role.items()
        )
        .dropna(subset="customer")
        .groupBy("customer")
        .agg(*(bool_or(role).alias(role) for role in dfs_by_role))
    )
    if known_customers is not None:
        customers = customers.filter("is_known AND (holds OR claims)")
    segment = (
        when(col("holds") & col("claims"), "BOTH_POLICY_AND_CLAIM")
        .when(col("holds"), "POLICY_ONLY")
        .otherwise("CLAIM_ONLY")
        .alias("customer_segment")
    )
    return customers.groupBy(segment).agg(F.count("*").alias("customer_count"))


def customer_segments(star: Star) -> DataFrame:
    """Count the customers in the dimension that have only policies, only claims, or both."""
    policyholders = star.fact_policy.select("customer_key")
    return count_segments(
        policyholders, star.fact_claim.select("customer_key"), star.customer_keys
    )


VIEWS = {
    "kpi_agent_contact_quality": agent_contact_quality,
    "kpi_policy_validity_by_state": policy_validity_by_state,
    "kpi_claim_coverage": claim_coverage,
    "kpi_city_premium_benchmark": city_premium_benchmark,
    "kpi_top_cities_by_severity": top_cities_by_severity,
    "kpi_cross_sell": cross_sell,
    "kpi_attachment_rate": attachment_rate,
    "kpi_customer_segments": customer_segments,
}

# The curated task publishes from its own thread. All views must come from the same star schema.
_publish_lock = threading.Lock()


def publish(star: Star) -> dict[str, DataFrame]:
    """Register the KPIs as temporary views under the names in ``VIEWS``. No data is copied.

    Returns a mapping from each view name to a DataFrame that queries the registered view.
    """
    reports = {name: build_report(star) for name, build_report in VIEWS.items()}
    spark = star.fact_policy.sparkSession
    with _publish_lock:
        for name, report in reports.items():
            report.createOrReplaceTempView(name)
        return {name: spark.sql(f"SELECT * FROM {name}") for name in reports}

"""Audit reports for verifying row-level security and column masking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    upper,
    when,
    zeroifnull,
)

from policylake.functions.aggregates import sum_money, sum_where, sum_columns
from policylake.functions.flags import is_invalid_fact
from policylake.functions.masks import CONTACT_MASK
from policylake.functions.ratios import percentage, ratio
from policylake.governance.access import (
    ADMIN,
    ANALYTICS,
    REGIONAL_ANALYST,
    Principal,
    normalize_region_map,
    masked,
    load_secure_views,
)
from policylake.operators.joins import skew_safe_join
from policylake.operators.merge import union_by_name
from policylake.plans.star import Star, with_claim_totals
from policylake.scratch import materialize
from policylake.sources.warehouse import Warehouse


def summarize_user_access(warehouse: Warehouse, user: str) -> DataFrame:
    """Return a one-row summary of a user's secure views under their stored entitlements."""
    views = load_secure_views(warehouse, user)
    visible_dfs = [
        views["secure_fact_policy"].select("policy_fact_key", "annual_premium"),
        views["secure_fact_claim"].select("claim_fact_key", "total_incurred"),
        views["secure_dim_customer"].select("email"),
    ]
    return union_by_name(visible_dfs).agg(
        lit(user).alias("viewer"),
        count("policy_fact_key").alias("visible_policies"),
        sum_money("annual_premium").alias("visible_premium"),
        count("claim_fact_key").alias("visible_claims"),
        sum_money("total_incurred").alias("visible_incurred"),
        count_if(col("email") == CONTACT_MASK).alias("masked_emails"),
    )


def get_access_levels(user_roles: DataFrame, region_map: DataFrame) -> DataFrame:
    """Return ``access_level`` and ``sees_clear_values`` for every user in either table."""

    def has_any_role(*roles: str) -> Column:
        return count_if(col("role_name").isin(*roles)) > 0

    level = when(has_any_role(ADMIN, ANALYTICS), "ALL").when(
        has_any_role(REGIONAL_ANALYST), "REGIONAL"
    )
    return (
        user_roles.unionByName(region_map, allowMissingColumns=True)
        .dropna(subset="user_name")
        .groupBy(upper("user_name").alias("user_name"))
        .agg(
            level.otherwise("NONE").alias("access_level"),
            has_any_role(ADMIN).alias("sees_clear_values"),
        )
    )


def count_visible_rows_per_user(
    star: Star, user_roles: DataFrame, region_map: DataFrame
) -> DataFrame:
    """Count the regions, policies and claims visible to each user.

    Facts are pre-aggregated by region once, so only the counts are joined to users.
    """
    counts_by_region = materialize(
        with_claim_totals(star, star.fact_policy)
        .groupBy("agent_key")
        .agg(
            count("*").alias("visible_policies"),
            F.sum("claim_count").alias("visible_claims"),
        )
        .join(star.dim_agent, "agent_key")
        .groupBy("agency_region")
        .agg(*sum_columns("visible_policies", "visible_claims"))
    )
    region_count = count("agency_region").alias("visible_regions")
    by_user = (
        normalize_region_map(region_map)
        .join(counts_by_region, "agency_region")
        .groupBy("user_name")
    )
    counts_by_user = by_user.agg(
        region_count, *sum_columns("visible_policies", "visible_claims")
    )
    totals = counts_by_region.agg(region_count, *sum_columns("visible_policies"))
    # Count all claims directly: those whose policy is unknown or has no agent have no region.
    totals = totals.withColumn(
        "visible_claims", star.fact_claim.agg(count("*")).scalar()
    )

    def get_visible_count(metric: str) -> Column:
        level = col("access_level")
        full_access_case = when(level == "ALL", totals.select(metric).scalar())
        return zeroifnull(full_access_case.when(level == "REGIONAL", col(metric)))

    users = skew_safe_join(
        get_access_levels(user_roles, region_map), counts_by_user, ["user_name"]
    )
    return users.withColumns(
        {metric: get_visible_count(metric) for metric in totals.columns}
    )


def figures_as_seen_by(star: Star, principal: Principal) -> DataFrame:
    """Compute KPIs by state, with the user's masking rules applied to the customer dimension.

    Only ``masked_email_policies`` may differ between users.
    """
    per_customer = star.fact_policy.groupBy("customer_key").agg(
        count("*").alias("policies"),
        count_if(is_invalid_fact()).alias("invalid"),
        *sum_columns("annual_premium"),
    )
    return (
        per_customer.join(masked(star.dim_customer, principal), "customer_key")
        .groupBy("state")
        .agg(
            F.sum("policies").alias("total_policies"),
            percentage(F.sum("invalid"), F.sum("policies")).alias("invalid_policy_pct"),
            ratio(F.sum("annual_premium"), F.sum("policies")).alias("avg_premium"),
            sum_where(isnull("email"), "policies").alias("policies_without_email"),
            sum_where(col("email") == CONTACT_MASK, "policies").alias(
                "masked_email_policies"
            ),
        )
    )

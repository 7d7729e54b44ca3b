"""Queries that compare a dataset's secure views across sample users."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from policylake.governance import access, evidence
from policylake.governance.access import Principal
from policylake.operators.merge import union_by_name
from policylake.plans.inputs import build_star_from_books
from policylake.sources.dataset import read_table

# Sample users covering every row access level and both masked and unmasked output.
ROW_ACCESS_VIEWERS = ("insight_02", "analyst_03", "visitor_01")
MASKING_VIEWERS = ("admin_01", "insight_01")


def _union_per_viewer(
    spark: SparkSession,
    data_dir: str,
    viewers: Sequence[str],
    build_view: Callable[[Principal], DataFrame],
) -> DataFrame:
    principals = access.resolve_principals(
        viewers, read_table(spark, data_dir, "user_roles")
    )
    return union_by_name(
        build_view(p).select(lit(p.user).alias("viewer"), "*") for p in principals
    )


def secure_fact_policy(
    spark: SparkSession, data_dir: str, viewers: Sequence[str] = ROW_ACCESS_VIEWERS
) -> DataFrame:
    """Return the policy facts visible to each viewer, based on their roles and regions."""
    region_map = read_table(spark, data_dir, "user_region_map")
    build_view = partial(
        access.visible_policies, build_star_from_books(spark, data_dir), region_map
    )
    return _union_per_viewer(spark, data_dir, viewers, build_view).drop(
        "customer_key", "agent_key"
    )


def secure_fact_claim(
    spark: SparkSession, data_dir: str, viewers: Sequence[str] = ROW_ACCESS_VIEWERS
) -> DataFrame:
    """Return the claims visible to each viewer, based on their roles and regions."""
    region_map = read_table(spark, data_dir, "user_region_map")
    build_view = partial(
        access.visible_claims, build_star_from_books(spark, data_dir), region_map
    )
    return _union_per_viewer(spark, data_dir, viewers, build_view).select(
        "viewer",
        "claim_id",
        "policy_number",
        "claim_status",
        "state",
        "incident_date",
        "total_incurred",
        "total_paid",
    )


def secure_dim_customer(
    spark: SparkSession, data_dir: str, viewers: Sequence[str] = MASKING_VIEWERS
) -> DataFrame:
    """Return the customer dimension for each viewer, with PII masked for non-administrators."""
    customers = build_star_from_books(
        spark, data_dir, former_customers=True
    ).dim_customer.drop("customer_key")
    return _union_per_viewer(
        spark, data_dir, viewers, partial(access.masked, customers)
    )


def masked_kpi_parity(
    spark: SparkSession, data_dir: str, viewers: Sequence[str] = MASKING_VIEWERS
) -> DataFrame:
    """Compute each viewer's KPIs by state to show that masking does not change them."""
    build_view = partial(
        evidence.figures_as_seen_by, build_star_from_books(spark, data_dir)
    )
    return _union_per_viewer(spark, data_dir, viewers, build_view)


def row_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regions, policies and claims visible to each user."""
    return evidence.count_visible_rows_per_user(
        build_star_from_books(spark, data_dir),
        read_table(spark, data_dir, "user_roles"),
        read_table(spark, data_dir, "user_region_map"),
    )

"""Key integrity and claim-policy consistency checks, since storage enforces no constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from policylake.functions.aggregates import sum_columns
from policylake.functions.flags import holds
from policylake.functions.text import codes
from policylake.operators.joins import broadcast_if_small, skew_safe_join
from policylake.operators.merge import union_by_name
from policylake.operators.ranking import exact_percentiles
from policylake.operators.salting import salted_lookup_join
from policylake.plans.feeds import POLICIES, extract_claim_fields


def count_key_violations(
    raw_policies: DataFrame,
    raw_claims: DataFrame,
    policies: DataFrame,
    claims: DataFrame,
) -> DataFrame:
    """Count null keys, duplicate keys within a load, and orphaned foreign keys.

    Each table is aggregated to counts per key once, and all its checks use those counts.
    """
    policy_key_counts = raw_policies.groupBy("policy_number", "load_timestamp").count()
    claim_load_key = ("claim_id", "load_timestamp")
    documents = extract_claim_fields(raw_claims, "claim_id", "policy_number")
    documents = documents.groupBy(*claim_load_key, "policy_number").count()
    claim_key_counts = documents.groupBy(*claim_load_key).agg(*sum_columns("count"))
    all_policy_numbers = policies.select("policy_number").union(
        raw_policies.select("policy_number")
    )
    checks = [
        _aggregate_violations(
            policy_key_counts,
            raw_policy_null_key=_rows(isnull("policy_number")),
            raw_policy_duplicate_key=_duplicate_count("policy_number"),
        ),
        _aggregate_violations(
            claim_key_counts,
            raw_claim_null_key=_rows(isnull("claim_id")),
            raw_claim_duplicate_key=_duplicate_count("claim_id"),
        ),
        _check_foreign_key(
            "raw_claim_orphan", documents, all_policy_numbers, "policy_number"
        ),
        _aggregate_violations(
            _with_unit_count(policies), policy_without_agent=_rows(isnull("agent_id"))
        ),
        _check_foreign_key(
            "claim_orphan", _with_unit_count(claims), policies, "policy_number"
        ),
        _check_foreign_key(
            "claim_unknown_customer", _with_unit_count(claims), policies, "customer_id"
        ),
    ]
    return union_by_name(checks).withColumn("passed", col("violations") == 0)


def _with_unit_count(df: DataFrame) -> DataFrame:
    return df.withColumn("count", lit(1))


def _rows(condition: Column) -> Column:
    return when(condition, col("count"))


def _duplicate_count(key: str) -> Column:
    return when(isnotnull(key), col("count") - 1)


def _check_foreign_key(
    check_name: str, child_counts: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """Check that every non-null ``key`` in ``child_counts`` exists in ``parent``."""
    key_counts = (
        union_by_name(
            [
                child_counts.select(key, "count"),
                parent.select(key, lit(True).alias("in_parent")),
            ]
        )
        .groupBy(key)
        .agg(*sum_columns("count"), bool_or("in_parent").alias("in_parent"))
    )
    return _aggregate_violations(
        key_counts, **{check_name: _rows(isnotnull(key) & isnull("in_parent"))}
    )


def _aggregate_violations(row_counts: DataFrame, **violations: Column) -> DataFrame:
    """Return one row per named check, with its violations summed over ``row_counts``."""
    metrics = {"rows_checked": col("count"), **violations}
    totals = row_counts.agg(
        *(zeroifnull(F.sum(metric)).alias(name) for name, metric in metrics.items())
    )
    checks = totals.unpivot(
        "rows_checked", list(violations), "check_name", "violations"
    )
    return checks.select("check_name", "rows_checked", "violations")


def deduplicate_policies(valid: DataFrame) -> DataFrame:
    """Return the latest row per policy in a batch, with its row and distinct version counts.

    ``had_tie`` means that the selected row's file held another version, so field values broke the
    tie. Rows are aggregated by version, then by each version's latest file, and then by policy.
    Each step partially aggregates before its shuffle, so a policy may have any number of versions.
    """
    content = struct(*(name for name in POLICIES.fields if name != POLICIES.key))
    lineage = struct("load_timestamp", "source_file")
    versions = valid.groupBy(*POLICIES.fields).agg(
        F.max(lineage).alias("sent"), count("*").alias("rows")
    )
    files = versions.groupBy("policy_number", "sent").agg(
        F.max(content).alias("content"),
        count("*").alias("versions"),
        *sum_columns("rows"),
    )
    output_columns = (
        "content.customer_id",
        "content.annual_premium",
        "content.policy_status",
    )
    policies = files.groupBy("policy_number").agg(
        F.max(struct("sent", "versions", *output_columns)).alias("winner"),
        F.sum("rows").alias("rows_received"),
        F.sum("versions").alias("distinct_versions"),
    )
    return policies.select(
        "policy_number",
        "winner.customer_id",
        "winner.annual_premium",
        "winner.policy_status",
        "winner.sent.source_file",
        "winner.sent.load_timestamp",
        "rows_received",
        "distinct_versions",
        (col("winner.versions") > 1).alias("had_tie"),
    )


def find_claim_exceptions(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Find accepted claims that fail policy or internal consistency checks, with a flag per check."""
    holder_id = col("customer_id").alias("holder_id")
    terms = policies.select(
        "policy_number", holder_id, "effective_date", "expiration_date"
    )
    incident_date = col("incident_date")
    in_term = (col("effective_date") <= incident_date) & (
        incident_date < col("expiration_date")
    )
    violations = {
        "unknown_policy": isnull("holder_id"),
        "not_holder": col("customer_id") != col("holder_id"),
        "outside_term": ~in_term,
        "notice_before_incident": to_date("fnol_datetime") < incident_date,
        "overpaid": col("total_paid") > col("total_incurred"),
    }
    flagged = salted_lookup_join(
        claims, terms, ["policy_number"], salt_by=["claim_id"]
    ).select(
        "claim_id",
        "policy_number",
        col("customer_id").alias("claimant_id"),
        "holder_id",
        *(holds(condition).alias(name) for name, condition in violations.items()),
    )
    return flagged.filter(greatest(*violations))


def find_duplicate_claims(claims: DataFrame) -> DataFrame:
    """Find claims matching an earlier-reported claim's policy, incident date and type, but not id."""
    loss_key = ["policy_number", "incident_date", "claim_type"]
    normalized_claims = claims.withColumn("claim_type", *codes("claim_type"))
    losses = normalized_claims.groupBy(*loss_key).agg(
        F.min(struct("fnol_datetime", "claim_id"))["claim_id"].alias(
            "original_claim_id"
        ),
        count("*").alias("claims_in_loss"),
    )
    duplicated_losses = losses.filter("claims_in_loss > 1")
    return (
        salted_lookup_join(
            normalized_claims,
            duplicated_losses,
            loss_key,
            "inner",
            salt_by=["claim_id"],
        )
        .filter(col("claim_id") != col("original_claim_id"))
        .select(
            "claim_id",
            *loss_key[:2],
            "total_incurred",
            "original_claim_id",
            "claims_in_loss",
        )
    )


def find_premium_outliers(
    policies: DataFrame, factor: int = 5, min_group_size: int = 5
) -> DataFrame:
    """Find premiums more than ``factor`` times above or below their policy type and state median."""
    group_keys = ["policy_type", "state"]
    premiums = policies.select("policy_number", *codes(*group_keys), "annual_premium")
    medians = exact_percentiles(
        premiums, group_keys, "annual_premium", {"median_premium": 50}, band_width=100
    )
    medians = medians.select(
        *group_keys, "median_premium", col("group_rows").alias("peer_count")
    )
    medians = broadcast_if_small(medians.filter(col("peer_count") >= min_group_size))
    premium = col("annual_premium")
    median = col("median_premium")
    direction = when(premium > median * factor, "HIGH").when(
        premium * factor < median, "LOW"
    )
    flagged = skew_safe_join(premiums, medians, group_keys, "inner").withColumn(
        "direction", direction
    )
    return flagged.dropna(subset="direction")

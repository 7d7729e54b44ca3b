"""Validation rules exposed as SQL functions, so data providers and analysts can test rows.

The functions use the same parsers and rules as the merges. They take raw strings, are inlined into
the calling query, and never return null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from policylake.plans import feeds
from policylake.plans.feeds import CLAIMS, POLICIES, Feed

POLICY_ARGUMENTS = (
    "policy_number",
    "customer_id",
    "email",
    "ssn",
    "annual_premium",
    "effective_date",
    "expiration_date",
)
CLAIM_ARGUMENTS = (
    "claim_id",
    "policy_number",
    "customer_id",
    "incident_date",
    "fnol_datetime",
    "total_incurred",
    "total_paid",
)


def register_policy_check(spark: SparkSession) -> None:
    """Register the SQL function ``is_valid_policy``, which takes ``POLICY_ARGUMENTS``."""
    _create_check_functions(
        spark,
        "is_valid_policy",
        POLICIES,
        POLICY_ARGUMENTS,
        feeds.POLICY_PARSERS,
        feeds.POLICY_RULES,
    )


def register_claim_check(
    spark: SparkSession,
    policies_view: str = "validated_policies",
    name: str = "is_valid_claim",
) -> list[str]:
    """Register a SQL function taking ``CLAIM_ARGUMENTS`` and return all function names created.

    A claim's policy must exist in the given table or view at call time. The function combines
    ``<name>_fields``, which takes the same arguments, and ``<name>_policy(policy_number)``. On
    large tables, group by policy number between the two calls to look up a master policy only once.
    """
    field_rules = {
        rule: condition
        for rule, condition in feeds.CLAIM_RULES.items()
        if rule != "policy"
    }
    _create_check_functions(
        spark,
        f"{name}_fields",
        CLAIMS,
        CLAIM_ARGUMENTS,
        feeds.CLAIM_PARSERS,
        field_rules,
    )
    # Unlike EXISTS, this is planned as a join that AQE can split when a master policy causes skew.
    policy_exists_sql = f"""(
        SELECT bool_or(known IS NOT NULL) FROM (SELECT policy_number AS known FROM {policies_view})
        WHERE known <=> policy_number
    )"""
    _create_sql_function(
        spark,
        f"{name}_policy",
        {"policy_number": "STRING"},
        f"coalesce({policy_exists_sql}, false)",
    )
    combined_sql = (
        f"{name}_fields({', '.join(CLAIM_ARGUMENTS)}) AND {name}_policy(policy_number)"
    )
    _create_sql_function(
        spark, name, dict.fromkeys(CLAIM_ARGUMENTS, "STRING"), combined_sql
    )
    return [name + suffix for suffix in ("", "_policy", "_fields", "_fields_typed")]


def _create_sql_function(
    spark: SparkSession, name: str, arg_types: Mapping[str, str], body: str
) -> None:
    signature = ", ".join(map(" ".join, arg_types.items()))
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({signature}) RETURNS BOOLEAN RETURN {body}"
    )


def _create_check_functions(
    spark: SparkSession,
    name: str,
    feed: Feed,
    arg_names: Sequence[str],
    parsers: Mapping[str, Callable[[str], str]],
    rules: Mapping[str, str],
) -> None:
    """Create a SQL function that validates typed values and a wrapper that parses raw strings."""
    arg_types = {arg: feed.schema[arg].dataType.simpleString() for arg in arg_names}
    rules_sql = " AND ".join(f"({rule})" for rule in rules.values())
    _create_sql_function(
        spark, f"{name}_typed", arg_types, f"coalesce({rules_sql}, false)"
    )
    parsed_args = ", ".join(
        parsers[arg](arg) if arg in parsers else arg for arg in arg_names
    )
    _create_sql_function(
        spark, name, dict.fromkeys(arg_names, "STRING"), f"{name}_typed({parsed_args})"
    )

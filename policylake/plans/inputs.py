"""Readers that prepare a dataset's tables as shared query inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from policylake.plans import feeds
from policylake.plans.star import DerivedStar
from policylake.sources.dataset import read_table


def read_checked_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw policy rows and apply the validation rules."""
    return feeds.apply_policy_rules(read_table(spark, data_dir, "policies_raw"))


def read_known_policies(
    spark: SparkSession, data_dir: str, on_arrival: bool = False
) -> DataFrame:
    """Read the policies that claims may reference, from the policy book and valid raw rows.

    With ``on_arrival``, a policy that is not in the book is known only from its first valid load.
    """
    policy_book = read_table(spark, data_dir, "policy_book")
    valid_policies = feeds.get_valid_rows(read_checked_policies(spark, data_dir))
    if on_arrival:
        return feeds.get_known_policies(
            policy_book, feeds.policy_arrivals(valid_policies)
        )
    return feeds.get_known_policies(policy_book.unionByName(valid_policies))


def read_checked_claims(
    spark: SparkSession, data_dir: str, on_arrival: bool = False
) -> DataFrame:
    """Read, parse and validate claims against ``read_known_policies``, omitting the raw JSON."""
    claims = feeds.parsed_claims(
        read_table(spark, data_dir, "claims_raw"), keep_received=False
    )
    return feeds.apply_claim_rules(
        claims, read_known_policies(spark, data_dir, on_arrival)
    )


def build_star_from_books(
    spark: SparkSession, data_dir: str, former_customers: bool = False
) -> DerivedStar:
    """Build the star schema from the policy and claim books.

    With ``former_customers``, also include former customers from the prior customer dimension.
    """
    return DerivedStar(
        read_table(spark, data_dir, "policy_book"),
        read_table(spark, data_dir, "claim_book"),
        read_table(spark, data_dir, "prior_dim_customer") if former_customers else None,
    )

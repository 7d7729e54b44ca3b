"""Star schema transformations: cleaned dimension attributes, fact measures and flags."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, trim

from policylake import schemas
from policylake.functions import flags
from policylake.functions.text import code, codes, digits, email_address
from policylake.operators.merge import union_by_name
from policylake.operators.ranking import latest_per_key
from policylake.operators.salting import (
    compute_hot_key_salts,
    sample_for_skew,
    lookup_join_with_salts,
)
from policylake.operators.sizing import is_broadcastable
from policylake.sources.tables import KeyedTable
from policylake.sources.warehouse import Warehouse

DIMENSIONS = ("dim_customer", "dim_agent", "dim_policy")

# The surrogate key and the natural key of each table.
TABLE_KEYS = {
    "dim_customer": ("customer_key", "customer_id"),
    "dim_agent": ("agent_key", "agent_id"),
    "dim_policy": ("policy_key", "policy_number"),
    "fact_policy": ("policy_fact_key", "policy_number"),
    "fact_claim": ("claim_fact_key", "claim_id"),
}

# Text standardization applied when loading the star schema. Unlisted columns are left unchanged.
CUSTOMER_CLEANERS = {
    **dict.fromkeys(("first_name", "last_name", "address", "city", "zip"), trim),
    "email": email_address,
    "phone": digits,
    "state": code,
}
CLAIM_CLEANERS = {
    **dict.fromkeys(("claim_type", "claim_status", "report_channel", "state"), code),
    **dict.fromkeys(("city", "zip"), trim),
}


def get_latest_policy_per_owner(
    policies: DataFrame, owner_key: str, *extra_keys: str
) -> DataFrame:
    """Return the most recently loaded policy for each customer or agent."""
    return latest_per_key(
        policies, [owner_key, *extra_keys], ["load_timestamp", "policy_number"]
    )


def filter_policies_with_agent(policies: DataFrame) -> DataFrame:
    """Return the policies that have an agent. Only these are loaded into the fact table."""
    return policies.filter(isnotnull("agent_id"))


def build_customer_attributes(policies: DataFrame) -> DataFrame:
    """Return one row per customer, with cleaned personal data from their latest policy."""
    latest_df = get_latest_policy_per_owner(policies, "customer_id").select(
        "customer_id", *schemas.HOLDER_FIELDS
    )
    return latest_df.withColumns(
        {name: clean(name) for name, clean in CUSTOMER_CLEANERS.items()}
    )


def build_agent_attributes(policies: DataFrame) -> DataFrame:
    """Return one row per agent, with cleaned agency details from their latest policy."""
    latest_df = get_latest_policy_per_owner(
        filter_policies_with_agent(policies), "agent_id"
    )
    agency_name = trim("agency_name").alias("agency_name")
    return latest_df.select("agent_id", agency_name, *codes("agency_region"))


def build_policy_attributes(policies: DataFrame) -> DataFrame:
    """Return one row per policy, with its standardized codes and term dates."""
    term_cols = ("effective_date", "expiration_date")
    return policies.select("policy_number", *codes(*schemas.POLICY_CODES), *term_cols)


def build_policy_flags() -> dict[str, Column]:
    """Return the policy status and data-quality flag expressions, keyed by column name."""
    conditions = {
        "active_flag": flags.is_active_policy(),
        "invalid_contact_flag": flags.has_missing_contact_data(),
        "premium_anomaly_flag": flags.has_premium_anomaly(),
        "invalid_term_flag": flags.has_invalid_term(),
    }
    return {name: condition.cast("int") for name, condition in conditions.items()}


def build_policy_measures(policies: DataFrame) -> DataFrame:
    """Filter to policies with an agent and add status and data-quality flags."""
    return filter_policies_with_agent(policies).withColumns(build_policy_flags())


def build_claim_measures(claims: DataFrame) -> DataFrame:
    """Standardize claim codes and location fields, and add the severity and closed flag."""
    return claims.withColumns(
        {
            **{name: clean(name) for name, clean in CLAIM_CLEANERS.items()},
            "claim_severity": col("total_incurred"),
            "closed_claim_flag": flags.is_closed_claim().cast("int"),
        }
    )


def join_dimensions(
    facts: DataFrame, grain: str, dimensions: Iterable[DataFrame], how: str = "left"
) -> DataFrame:
    """Join each dimension on its first column to a fact table with one row per ``grain``.

    The facts are sampled for hot keys once, and only if some dimension is too large to broadcast.
    """
    dimensions_by_key = {dimension.columns[0]: dimension for dimension in dimensions}
    shuffle_keys = [
        key
        for key, df in dimensions_by_key.items()
        if key != grain and not is_broadcastable(df)
    ]
    salts_by_key = dict(
        zip(
            shuffle_keys,
            compute_hot_key_salts(
                sample_for_skew(facts), [[key] for key in shuffle_keys]
            ),
        )
    )
    joined_df = facts
    for key, dimension in dimensions_by_key.items():
        if key == grain:
            joined_df = joined_df.join(dimension, key, how)
        else:
            salts = salts_by_key.get(key, {})
            joined_df = lookup_join_with_salts(
                joined_df, dimension, [key], how, salt_by=[grain], salts=salts
            )
    return joined_df


class StoredStar:
    """A snapshot of a warehouse's curated tables, taken at construction time."""

    def __init__(
        self,
        warehouse: Warehouse,
        reader: Callable[[KeyedTable], DataFrame] = KeyedTable.read,
    ):
        # Loads write the facts last. Reading them first ensures that every foreign key exists in
        # the dimensions, even while a load is in progress.
        self.fact_policy = reader(warehouse.table("curated.fact_policy"))
        self.fact_claim = reader(warehouse.table("curated.fact_claim"))
        self.dim_customer = reader(warehouse.table("curated.dim_customer"))
        self.dim_agent = reader(warehouse.table("curated.dim_agent"))
        self.dim_policy = reader(warehouse.table("curated.dim_policy"))

    @property
    def customer_keys(self) -> DataFrame:
        return self.dim_customer.select("customer_key")

    @property
    def typed_facts(self) -> DataFrame:
        """The policy facts with their ``policy_type``."""
        policy_types = self.dim_policy.select("policy_key", "policy_type")
        return self.fact_policy.join(policy_types, "policy_key")

    def policy_facts_with_ids(self) -> DataFrame:
        """Return the policy facts with customer and agent IDs from the dimensions."""
        customers = self.dim_customer.select("customer_key", "customer_id")
        agents = self.dim_agent.select("agent_key", "agent_id")
        return join_dimensions(self.fact_policy, "policy_number", [customers, agents])

    def claim_facts_with_ids(self) -> DataFrame:
        """Return the claim facts with the customer ID and policy number from the dimensions."""
        customers = self.dim_customer.selectExpr(
            "customer_key", "customer_id linked_customer_id"
        )
        policies = self.dim_policy.selectExpr(
            "policy_key", "policy_number linked_policy_number"
        )
        return join_dimensions(self.fact_claim, "claim_id", [customers, policies])


class DerivedStar:
    """A star schema derived on demand from validated rows, for reports that need no stored keys.

    Natural keys replace surrogate keys, so no key generation, lookups or writes are needed, and a
    report reads only the columns it uses. ``former_customers`` is a prior customer dimension whose
    customers are retained even if they no longer hold a policy.
    """

    def __init__(
        self,
        policies: DataFrame,
        claims: DataFrame,
        former_customers: DataFrame | None = None,
    ):
        self._policies = policies
        self._claims = claims
        self._former_customers = former_customers

    @cached_property
    def dim_customer(self) -> DataFrame:
        customers = build_customer_attributes(self._policies)
        if self._former_customers is not None:
            policyholder_ids = self._policies.select("customer_id").distinct()
            customers_without_policy = self._former_customers.join(
                policyholder_ids, "customer_id", "left_anti"
            )
            customers = customers.union(
                customers_without_policy.select(*customers.columns)
            )
        return customers.withColumn("customer_key", col("customer_id"))

    @cached_property
    def customer_keys(self) -> DataFrame:
        """The keys of ``dim_customer``, with duplicates, skipping the latest-policy ranking."""
        source_dfs = [
            df for df in (self._policies, self._former_customers) if df is not None
        ]
        return union_by_name(
            df.selectExpr("customer_id AS customer_key") for df in source_dfs
        )

    @cached_property
    def dim_agent(self) -> DataFrame:
        return build_agent_attributes(self._policies).withColumn(
            "agent_key", col("agent_id")
        )

    @cached_property
    def typed_facts(self) -> DataFrame:
        return build_policy_measures(self._policies).select(
            "policy_number",
            col("customer_id").alias("customer_key"),
            col("agent_id").alias("agent_key"),
            *schemas.POLICY_MEASURES,
            *codes("policy_type"),
        )

    @cached_property
    def fact_policy(self) -> DataFrame:
        return self.typed_facts.drop("policy_type")

    @cached_property
    def fact_claim(self) -> DataFrame:
        customer_key = col("customer_id").alias("customer_key")
        measures = build_claim_measures(self._claims)
        return measures.select(
            "claim_id", "policy_number", customer_key, *schemas.CLAIM_MEASURES
        )


Star = StoredStar | DerivedStar


def with_region(star: Star, facts: DataFrame) -> DataFrame:
    """Add the current ``agency_region`` of each policy fact's agent."""
    regions = star.dim_agent.select("agent_key", "agency_region")
    return join_dimensions(facts, "policy_number", [regions], "inner")


def with_claim_totals(star: Star, facts: DataFrame) -> DataFrame:
    """Add ``claim_count`` and ``incurred`` to each policy fact, or nulls if it has no claims.

    Claims are pre-aggregated to one row per policy to avoid join fan-out and master policy skew.
    """
    claim_totals = star.fact_claim.groupBy("policy_number").agg(
        count("*").alias("claim_count"), F.sum("total_incurred").alias("incurred")
    )
    return facts.join(claim_totals, "policy_number", "left")

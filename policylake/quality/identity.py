"""Customer identity resolution: detect ids shared by several people and people with several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    length,
    lit,
    nullif,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from policylake.functions.text import code, digits, email_address, null_if_empty
from policylake.operators.components import connected_components
from policylake.operators.joins import skew_safe_join
from policylake.operators.ranking import top_per_group
from policylake.operators.salting import salted_lookup_join
from policylake.operators.similarity import find_similar_texts
from policylake.plans.star import get_latest_policy_per_owner
from policylake.scratch import materialize

# Likely duplicates match exactly on the blocking key and approximately on the last name.
_BLOCKING_KEY = ["zip", "first_name"]
_FULL_NAME_KEY = [*_BLOCKING_KEY, "last_name"]


def find_identity_conflicts(policies: DataFrame) -> DataFrame:
    """Find customers whose policies have conflicting SSNs or names after normalization."""
    first_name, last_name = (
        null_if_empty(code(column)) for column in ("first_name", "last_name")
    )
    full_name = when(
        first_name.isNotNull() & last_name.isNotNull(), struct(first_name, last_name)
    )
    return (
        policies.groupBy("customer_id")
        .agg(
            count("*").alias("policy_count"),
            count_distinct(null_if_empty(digits("ssn"))).alias("ssn_count"),
            count_distinct(full_name).alias("name_count"),
        )
        .filter(greatest("ssn_count", "name_count") > 1)
    )


def resolve_identities(
    policies: DataFrame, max_ids_per_identifier: int = 10
) -> DataFrame:
    """Map customer ids transitively linked by shared SSNs or emails to their group's minimum id.

    An identifier shared by more than ``max_ids_per_identifier`` ids is ignored as a placeholder.
    Ids that share any other identifier are linked to the minimum id rather than pairwise.
    """
    ssn = digits("ssn")
    identifiers = array(
        when(length(ssn) == 9, ssn), null_if_empty(email_address("email"))
    )
    identifier_key = ["kind", "identifier"]
    policy_identifiers = policies.select(
        "policy_number", "customer_id", posexplode(identifiers).alias(*identifier_key)
    ).dropna()
    customer_identifiers = policy_identifiers.drop("policy_number").distinct()
    shared_identifiers = (
        customer_identifiers.groupBy(*identifier_key)
        .agg(F.min("customer_id").alias("least_sharer"), count("*").alias("sharers"))
        .filter(col("sharers").between(2, max_ids_per_identifier))
    )
    edges = salted_lookup_join(
        policy_identifiers,
        materialize(shared_identifiers),
        identifier_key,
        "inner",
        salt_by=["policy_number"],
    ).select("customer_id", "least_sharer")
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    return (
        policies.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("least_node", "customer_id").alias("person_id"),
            coalesce("size", lit(1)).alias("id_count"),
        )
    )


def find_fuzzy_duplicates(policies: DataFrame) -> DataFrame:
    """Find customers with the same zip and first name, and last names within edit distance two.

    Matching runs on distinct names. Customers with the same name are aggregated to a count and
    their two smallest ids, which is enough to derive each customer's best match and match count.
    """
    normalized_columns = [
        null_if_empty(code(column)).alias(column) for column in _FULL_NAME_KEY
    ]
    customers = get_latest_policy_per_owner(policies, "customer_id").select(
        "customer_id", *normalized_columns
    )
    customers = materialize(customers.dropna())
    names = materialize(_aggregate_customers_by_name(customers))
    matches = (
        names.join(_find_similar_names(names), _FULL_NAME_KEY, "left")
        .withColumn("match_count", col("bearers") - 1 + zeroifnull("similar_bearers"))
        .filter("match_count > 0")
    )
    exact_match_id = coalesce(nullif("least_id", "customer_id"), "second_id")
    return salted_lookup_join(
        customers, matches, _FULL_NAME_KEY, "inner", salt_by=["customer_id"]
    ).select(
        "customer_id",
        coalesce(exact_match_id, "nearest.least_id").alias("best_match_id"),
        when(exact_match_id.isNotNull(), 0)
        .otherwise(col("nearest.distance"))
        .alias("distance"),
        "match_count",
    )


def _aggregate_customers_by_name(customers: DataFrame) -> DataFrame:
    """Return each full name's customer count (``bearers``), ``least_id`` and any ``second_id``."""
    customer_counts = customers.groupBy(*_FULL_NAME_KEY).agg(
        count("*").alias("bearers")
    )
    first_two = top_per_group(
        customers, _FULL_NAME_KEY, [col("customer_id")], 2, "place"
    )
    ids = first_two.groupBy(*_FULL_NAME_KEY).agg(
        F.min("customer_id").alias("least_id"),
        F.max(when(col("place") == 2, col("customer_id"))).alias("second_id"),
    )
    return ids.join(customer_counts, _FULL_NAME_KEY)


def _find_similar_names(names: DataFrame) -> DataFrame:
    """Return the ``nearest`` match and total matching customers for each name with fuzzy matches."""
    candidates = names.withColumnRenamed("last_name", "other")
    pairs = skew_safe_join(
        find_similar_texts(names, _BLOCKING_KEY, "last_name"),
        candidates,
        [*_BLOCKING_KEY, "other"],
        "inner",
    )
    return pairs.groupBy(*_FULL_NAME_KEY).agg(
        F.min(struct("distance", "least_id")).alias("nearest"),
        F.sum("bearers").alias("similar_bearers"),
    )

"""Role-based access control. Roles are additive; unknown users and roles get least privilege."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, collect_set, explode, lit, upper, when

from policylake.functions.masks import mask_address, mask_contact, mask_ssn
from policylake.operators.joins import skew_safe_join
from policylake.plans.star import Star, StoredStar, join_dimensions
from policylake.sources.catalog import sync_catalog
from policylake.sources.warehouse import Warehouse

# Roles that grant access to, respectively: all rows unmasked, all rows, and rows in mapped regions.
ADMIN = "R_ADMIN"
ANALYTICS = "R_ANALYTICS"
REGIONAL_ANALYST = "R_REGIONAL_ANALYST"

ROLES_TABLE = "security.user_roles"
REGIONS_TABLE = "security.user_region_map"

MASKS = {
    "ssn": mask_ssn,
    "email": mask_contact,
    "phone": mask_contact,
    "address": mask_address,
}


@dataclass(frozen=True)
class Principal:
    """A user and their assigned roles."""

    user: str
    roles: Collection[str] = ()

    @property
    def sees_clear_values(self) -> bool:
        return ADMIN in self.roles

    @property
    def sees_all_rows(self) -> bool:
        return ADMIN in self.roles or ANALYTICS in self.roles


def resolve_principals(users: Sequence[str], user_roles: DataFrame) -> list[Principal]:
    """Look up each user's access-granting roles. User names are matched case-insensitively."""
    role_grants = user_roles.filter(
        col("role_name").isin(ADMIN, ANALYTICS, REGIONAL_ANALYST)
    )

    def collect_roles(user: str) -> Column:
        is_user = upper("user_name") == upper(lit(user))
        return collect_set(when(is_user, col("role_name")))

    role_sets = role_grants.agg(*map(collect_roles, users)).first()
    return [
        Principal(user, frozenset(roles))
        for user, roles in zip(users, role_sets, strict=True)
    ]


def normalize_region_map(region_map: DataFrame) -> DataFrame:
    """Uppercase and deduplicate user-region pairs, dropping nulls. Whitespace is not trimmed."""
    columns = [upper(name).alias(name) for name in ("user_name", "agency_region")]
    return region_map.select(*columns).dropna().distinct()


def grant(
    warehouse: Warehouse,
    user: str,
    roles: Collection[str] = (),
    regions: Collection[str] = (),
) -> None:
    """Grant roles and regions to a user, skipping any they already have."""
    for table_name, existing, requested in _iter_entitlement_changes(
        warehouse, user, roles, regions
    ):
        new_grants = requested.subtract(
            existing.select(*_entitlement_match_keys(existing))
        )
        _store(warehouse, table_name, existing.union(new_grants))


def revoke(
    warehouse: Warehouse,
    user: str,
    roles: Collection[str] = (),
    regions: Collection[str] = (),
) -> None:
    """Revoke roles and regions from a user by deleting all matching entitlement rows."""
    for table_name, existing, requested in _iter_entitlement_changes(
        warehouse, user, roles, regions
    ):
        join_condition = array(*_entitlement_match_keys(existing)) == col("named")
        requested = requested.select(array(*requested.columns).alias("named"))
        _store(
            warehouse, table_name, existing.join(requested, join_condition, "left_anti")
        )


def _iter_entitlement_changes(
    warehouse: Warehouse, user: str, roles: Collection[str], regions: Collection[str]
) -> Iterator[tuple[str, DataFrame, DataFrame]]:
    """Yield the name, existing rows and requested rows of each affected security table."""
    for table_name, values in ((ROLES_TABLE, roles), (REGIONS_TABLE, regions)):
        if values:
            existing = warehouse.table(table_name).read()
            requested = warehouse.spark.range(1).select(
                lit(user), explode(lit(list(values)))
            )
            requested = requested.toDF(*existing.columns)
            yield table_name, existing, requested.select(
                *_entitlement_match_keys(requested)
            )


def _entitlement_match_keys(df: DataFrame) -> list[Column]:
    """Build join keys that match users and regions case-insensitively and roles exactly."""
    return [col(c) if c == "role_name" else upper(c).alias(c) for c in df.columns]


def _store(warehouse: Warehouse, table_name: str, rows: DataFrame) -> None:
    warehouse.table(table_name).replace(rows.hint("rebalance"))
    sync_catalog(warehouse, [table_name])


def masked(rows: DataFrame, principal: Principal) -> DataFrame:
    """Mask any PII columns in the DataFrame, unless the user is an administrator."""
    if principal.sees_clear_values:
        return rows
    pii_columns = [name for name in MASKS if name in rows.columns]
    return rows.withColumns({name: MASKS[name](col(name)) for name in pii_columns})


def visible_policies(
    star: Star, region_map: DataFrame, principal: Principal
) -> DataFrame:
    """Return the policy facts a user can access: all, those sold in their regions, or none."""
    if principal.sees_all_rows:
        return star.fact_policy
    if REGIONAL_ANALYST not in principal.roles:
        return star.fact_policy.filter(lit(False))
    regions = normalize_region_map(region_map).filter(
        col("user_name") == upper(lit(principal.user))
    )
    agents = skew_safe_join(
        star.dim_agent, regions, ["agency_region"], "left_semi"
    ).select("agent_key")
    return join_dimensions(star.fact_policy, "policy_number", [agents], "left_semi")


def visible_claims(
    star: Star, region_map: DataFrame, principal: Principal
) -> DataFrame:
    """Return the claim facts a user can access: all, or those on policies visible to them."""
    if principal.sees_all_rows:
        return star.fact_claim
    policies = visible_policies(star, region_map, principal).select("policy_number")
    return join_dimensions(star.fact_claim, "claim_id", [policies], "left_semi")


def build_secure_views(
    star: Star, region_map: DataFrame, principal: Principal
) -> dict[str, DataFrame]:
    """Build a user's secure policy, claim and customer views, keyed by view name."""
    return {
        "secure_fact_policy": visible_policies(star, region_map, principal),
        "secure_fact_claim": visible_claims(star, region_map, principal),
        "secure_dim_customer": masked(star.dim_customer, principal),
    }


def load_principal(warehouse: Warehouse, user: str) -> Principal:
    """Load a principal with the user's current roles from the security layer."""
    return resolve_principals([user], warehouse.table(ROLES_TABLE).read())[0]


def load_secure_views(warehouse: Warehouse, user: str) -> dict[str, DataFrame]:
    """Build secure views over the stored star schema using the user's stored roles and regions."""
    region_map = warehouse.table(REGIONS_TABLE).read()
    return build_secure_views(
        StoredStar(warehouse), region_map, load_principal(warehouse, user)
    )


def publish_secure_views(
    star: Star, region_map: DataFrame, principal: Principal
) -> None:
    """Register a user's secure views as temporary views in the Spark session."""
    for name, view in build_secure_views(star, region_map, principal).items():
        view.createOrReplaceTempView(name)

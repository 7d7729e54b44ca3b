"""Validated to curated: merge the three dimension tables, then the two fact tables.

Rows are overwritten in place and never deleted. A row's surrogate key and ``created_at`` never
change, so a load interrupted between two tables can safely be rerun.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from policylake import schemas
from policylake.functions.times import timestamp_literal
from policylake.operators.joins import skew_safe_join, disable_broadcast
from policylake.operators.merge import union_by_name, update_matched
from policylake.operators.numbering import assign_sequence_numbers
from policylake.operators.places import ROW_POSITION_COLUMNS, at_places, placed
from policylake.plans import star
from policylake.scratch import materialize
from policylake.session import run_together
from policylake.sources.tables import KeyedTable
from policylake.sources.warehouse import Warehouse


class _MergeTarget(NamedTuple):
    """The ``rows`` to merge into, and the ``untouched`` rows that a table rewrite must preserve."""

    rows: DataFrame
    untouched: list[DataFrame]


class StarLoad:
    """A single load of the curated tables, using ``clock`` as the audit timestamp.

    A full load rewrites each table. An incremental load upserts only the incoming rows, under the
    batch name ``increment``, and shuffles only the existing rows they reference.
    Existing attributes are never shuffled: they are either overwritten or copied from their files.
    """

    def __init__(
        self, warehouse: Warehouse, clock: datetime, increment: str | None = None
    ):
        self._warehouse = warehouse
        self._clock = clock
        self._increment = increment

    def all_tables(self, policies: DataFrame, claims: DataFrame) -> None:
        """Load the dimensions while assigning surrogate keys to new claims, then load the facts."""
        _, claim_target = run_together(
            self._warehouse.spark,
            partial(self.dimensions, policies),
            partial(self._target, "fact_claim", claims),
        )
        run_together(
            self._warehouse.spark,
            partial(self.fact_policy, policies),
            partial(self._merge_claims, claim_target, claims),
        )

    def dimensions(self, policies: DataFrame) -> None:
        """Load the three independent dimensions concurrently."""
        loaders = (self.dim_customer, self.dim_agent, self.dim_policy)
        run_together(
            self._warehouse.spark, *(partial(loader, policies) for loader in loaders)
        )

    def dim_customer(self, policies: DataFrame) -> None:
        """Upsert each customer with the personal data from their latest policy in ``policies``."""
        if not self._increment:
            policies = placed(policies)
            policies = at_places(
                policies, star.get_latest_policy_per_owner(policies, "customer_id")
            )
        target = self._target("dim_customer", policies.select("customer_id").distinct())
        self._merge("dim_customer", target, star.build_customer_attributes(policies))

    def dim_agent(self, policies: DataFrame) -> None:
        """Upsert each agent with the agency from their latest policy in ``policies``."""
        target = self._target(
            "dim_agent", policies.select("agent_id").dropna().distinct()
        )
        self._merge("dim_agent", target, star.build_agent_attributes(policies))

    def dim_policy(self, policies: DataFrame) -> None:
        """Upsert each policy's standardized codes and term."""
        target = self._target("dim_policy", policies)
        self._merge("dim_policy", target, star.build_policy_attributes(policies))

    def fact_policy(self, policies: DataFrame) -> None:
        """Upsert facts for the policies that have an agent.

        The dimensions must already have been loaded from these policies. A policy has at most one
        fact row, so the fact reuses the policy's surrogate key.
        """
        measures = star.build_policy_measures(policies)
        customer_keys, agent_keys, policy_keys = (
            self._stored_keys(name, measures) for name in star.DIMENSIONS
        )
        key_lookups = [customer_keys, agent_keys, disable_broadcast(policy_keys)]
        facts = _with_surrogate_keys(measures, "policy_number", key_lookups, "inner")
        facts = facts.withColumn("policy_fact_key", col("policy_key"))
        facts = facts.selectExpr(*schemas.FACT_POLICY.names)
        table = self._table("fact_policy")
        if self._rewrites(table):
            existing = table.placed_rows()
            source_keys = disable_broadcast(measures.select(*table.key))
            untouched = at_places(
                existing, skew_safe_join(existing, source_keys, table.key, "left_anti")
            )
            facts = union_by_name([facts, untouched])
        self._store(table, facts)

    def fact_claim(self, claims: DataFrame) -> None:
        """Upsert claim facts. A claimant or policy missing from its dimension yields a null key."""
        self._merge_claims(self._target("fact_claim", claims), claims)

    def _merge_claims(self, target: _MergeTarget, claims: DataFrame) -> None:
        key_lookups = [
            self._stored_keys(name, claims) for name in ("dim_customer", "dim_policy")
        ]
        keyed_claims = _with_surrogate_keys(claims, "claim_id", key_lookups, "left")
        self._merge(
            "fact_claim",
            target,
            star.build_claim_measures(keyed_claims).drop("customer_id"),
        )

    def _target(self, table_name: str, source: DataFrame) -> _MergeTarget:
        """Build the merge target: existing rows plus a placeholder for each new key in ``source``."""
        table, (surrogate_key, natural_key) = (
            self._table(table_name),
            star.TABLE_KEYS[table_name],
        )
        immutable_cols = [
            c
            for c in table.schema.names
            if c in (surrogate_key, natural_key, "created_at")
        ]
        existing = self._relevant(table_name, source, *immutable_cols)
        source = source.select(natural_key)
        if self._rewrites(table):
            positioned_rows = table.placed_rows()
            joined = positioned_rows.join(
                source.withColumn("is_seen", lit(True)), natural_key, "full"
            )
            unmatched = joined.filter("is_seen IS NULL OR _row IS NULL").select(
                natural_key, *ROW_POSITION_COLUMNS
            )
            unmatched = materialize(unmatched)
            new_keys = unmatched.filter("_row IS NULL").select(natural_key)
            untouched = [
                at_places(positioned_rows, unmatched.filter("_row IS NOT NULL"))
            ]
        else:
            new_keys = source.join(
                disable_broadcast(existing), natural_key, "left_anti"
            )
            untouched = []
        new_rows = assign_sequence_numbers(
            table.stored_rows(), new_keys, natural_key, surrogate_key
        )
        if table_name in star.DIMENSIONS:
            new_rows = new_rows.withColumn("created_at", timestamp_literal(self._clock))
        return _MergeTarget(
            union_by_name([existing, new_rows]).to(table.schema), untouched
        )

    def _merge(self, table_name: str, target: _MergeTarget, source: DataFrame) -> None:
        """Update the merge target with the matching ``source`` rows and write the result."""
        if table_name in star.DIMENSIONS:
            source = source.withColumn("updated_at", timestamp_literal(self._clock))
        table = self._table(table_name)
        target_rows = disable_broadcast(target.rows)
        merged = update_matched(target_rows, source, *table.key, keep_unmatched=False)
        self._store(table, union_by_name([merged, *target.untouched]))

    def _rewrites(self, table: KeyedTable) -> bool:
        return not self._increment and not table.is_new()

    def _store(self, table: KeyedTable, df: DataFrame) -> None:
        if self._increment:
            table.upsert(df, self._increment)
        else:
            table.replace(df)

    def _stored_keys(self, table_name: str, measures: DataFrame) -> DataFrame:
        """Read a dimension's natural-to-surrogate key mapping for fact lookups."""
        surrogate_key, natural_key = star.TABLE_KEYS[table_name]
        return self._relevant(table_name, measures, natural_key, surrogate_key)

    def _relevant(self, table_name: str, source: DataFrame, *columns: str) -> DataFrame:
        """Read all existing rows or, in an incremental load, only those whose key is in ``source``."""
        table = self._table(table_name)
        if not self._increment:
            return table.read().select(*columns)
        return materialize(table.read_having(source, *table.key).select(*columns))

    def _table(self, name: str) -> KeyedTable:
        return self._warehouse.table(f"curated.{name}")


def _with_surrogate_keys(
    facts: DataFrame, grain: str, key_lookups: list[DataFrame], how: str
) -> DataFrame:
    """Look up surrogate keys using only the ID columns, so full fact rows are shuffled once."""
    id_cols = [
        lookup_df.columns[0]
        for lookup_df in key_lookups
        if lookup_df.columns[0] != grain
    ]
    fact_keys = star.join_dimensions(
        facts.select(grain, *id_cols), grain, key_lookups, how
    ).drop(*id_cols)
    return facts.join(disable_broadcast(fact_keys.dropDuplicates([grain])), grain)

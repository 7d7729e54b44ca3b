"""Roll back one day's loads after later loads have been merged on top of them.

Raw rows are retained. The withdrawal is recorded in an audit log, which later merges use to exclude
them. Affected rows are then recomputed from the initial snapshots and the remaining raw rows. Each
step reads the stored state, so an interrupted withdrawal can safely be rerun. Loads must not run
concurrently with a withdrawal.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, to_date

from policylake.functions.times import timestamp_literal
from policylake.operators.joins import broadcast_if_small, skew_safe_join
from policylake.operators.merge import union_by_name, upsert
from policylake.operators.salting import salted_lookup_join
from policylake.plans import feeds
from policylake.plans.feeds import CLAIMS, FEEDS, POLICIES, Feed, get_valid_rows
from policylake.plans.refresh import loaded_versions, refresh_star, validated_versions
from policylake.plans.validated import get_first_arrivals, exclude_withdrawn_rows
from policylake.scratch import materialize
from policylake.session import run_together
from policylake.sources.catalog import sync_catalog
from policylake.sources.warehouse import Warehouse


def withdraw_day(
    warehouse: Warehouse, load_date: date, run_timestamp: datetime
) -> DataFrame:
    """Withdraw both feeds' loads for ``load_date`` and return the validated rows that changed.

    Each row is either ``RESTORED`` from another raw row or the initial snapshot, or ``REMOVED``.
    Claims whose policy was known only from withdrawn rows are also removed. Changes propagate to
    the facts and the policy dimension, preserving all remaining keys. Customers and agents are
    retained, as after any load.
    """
    is_withdrawn = to_date("load_timestamp") == load_date
    raw_by_feed = {feed.name: warehouse.log(feed.raw_table).read() for feed in FEEDS}
    if (
        row_count := union_by_name(
            df.select("load_timestamp") for df in raw_by_feed.values()
        )
        .filter(is_withdrawn)
        .count()
    ):
        log = warehouse.log("audit.withdrawals")
        entry = warehouse.spark.range(1).select(
            lit(load_date), lit(row_count), timestamp_literal(run_timestamp)
        )
        log.append(entry.toDF(*log.schema.names), load_date.isoformat())

    policies, claims = (warehouse.table(feed.validated_table) for feed in FEEDS)
    checked_policies = feeds.apply_policy_rules(
        exclude_withdrawn_rows(warehouse, raw_by_feed[POLICIES.name])
    )
    current_rows = policies.read_in_place()
    policy_changes = _correct_affected_rows(
        warehouse,
        POLICIES,
        current_rows,
        current_rows.filter(is_withdrawn),
        checked_policies,
    )

    arrivals = warehouse.table("audit.policy_arrivals")
    arrivals.replace(get_first_arrivals(warehouse, raw_by_feed[POLICIES.name]))
    known_policies = feeds.get_known_policies(
        union_by_name([policies.read(version=0), arrivals.read()])
    )
    current_rows = claims.read_in_place()
    referenced_policies = current_rows.select("policy_number").distinct()
    unknown_policies = skew_safe_join(
        referenced_policies, known_policies, ["policy_number"], "left_anti"
    )
    orphaned_claims = salted_lookup_join(
        current_rows,
        unknown_policies,
        ["policy_number"],
        "left_semi",
        salt_by=["claim_id"],
    )
    parsed = feeds.parsed_claims(
        exclude_withdrawn_rows(warehouse, raw_by_feed[CLAIMS.name]), keep_received=False
    )
    affected_claims = current_rows.filter(is_withdrawn).union(
        orphaned_claims.filter(~is_withdrawn)
    )
    claim_changes = _correct_affected_rows(
        warehouse,
        CLAIMS,
        current_rows,
        affected_claims,
        feeds.apply_claim_rules(parsed, known_policies),
    )

    _correct_star(warehouse, is_withdrawn, run_timestamp)
    return policy_changes.union(claim_changes)


def _correct_affected_rows(
    warehouse: Warehouse,
    feed: Feed,
    current_rows: DataFrame,
    affected_rows: DataFrame,
    checked: DataFrame,
) -> DataFrame:
    """Rebuild affected rows from ``checked`` and the initial snapshot, and return the changes."""
    table = warehouse.table(feed.validated_table)
    key = feed.key
    affected_rows = materialize(affected_rows)
    affected_keys = broadcast_if_small(affected_rows.select(key).dropna().distinct())
    candidates = skew_safe_join(
        get_valid_rows(checked), affected_keys, [key], "left_semi"
    )
    latest_rows = feed.newest(candidates).select(*feed.schema.names)
    restored_rows = upsert(
        table.read_having(affected_rows, key, version=0),
        materialize(latest_rows),
        [key],
    )
    old, new = (
        df.select(key, struct(*feed.schema.names).alias(side))
        for side, df in (("old", affected_rows), ("new", restored_rows))
    )
    changes = materialize(old.join(new, key, "left").filter("old IS DISTINCT FROM new"))
    if not changes.isEmpty():
        replacements = changes.filter("new IS NOT NULL").select("new.*")
        changed_keys = broadcast_if_small(changes.select(key))
        table.replace(
            upsert(current_rows, replacements, [key], source_keys=changed_keys)
        )
    sync_catalog(warehouse, [feed.validated_table])
    return changes.selectExpr(
        f"'{feed.name}' AS table_name",
        f"{key} AS natural_key",
        "if(new IS NULL, 'REMOVED', 'RESTORED') AS action",
        f"old.{feed.amount} AS withdrawn_amount",
        f"new.{feed.amount} AS amount",
        "new.source_file",
        "new.load_timestamp",
    )


def _correct_star(
    warehouse: Warehouse, is_withdrawn: Column, run_timestamp: datetime
) -> None:
    """Delete orphaned star schema rows, which regular loads never do, and refresh the rest."""
    policies, claims = (warehouse.table(feed.validated_table).read() for feed in FEEDS)

    def delete_orphans(
        table_name: str, predicate: Column, source: DataFrame, *extra_join_keys: str
    ) -> bool:
        table = warehouse.table(f"curated.{table_name}")
        orphans = (
            table.read()
            .filter(predicate)
            .join(source, [*table.key, *extra_join_keys], "left_anti")
        )
        orphans = materialize(orphans.select(*table.key))
        if orphans.isEmpty():
            return False
        table.replace(table.read().join(orphans, table.key, "left_anti"))
        return True

    had_deletes = run_together(
        warehouse.spark,
        partial(
            delete_orphans, "fact_policy", is_withdrawn, policies, "load_timestamp"
        ),
        partial(delete_orphans, "fact_claim", lit(True), claims),
        partial(delete_orphans, "dim_policy", lit(True), policies),
    )
    if any(had_deletes) or loaded_versions(warehouse) != validated_versions(warehouse):
        refresh_star(warehouse, run_timestamp)

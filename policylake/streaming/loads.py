"""The three incremental loads: raw policies, raw claims, and the star schema."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from policylake.functions.times import utc_now
from policylake.operators.merge import union_by_name
from policylake.plans import validated
from policylake.plans.feeds import CLAIMS, FEEDS, POLICIES
from policylake.plans.orphans import retry_orphans
from policylake.plans.refresh import update_star
from policylake.plans.validated import Audit
from policylake.sources.warehouse import Warehouse
from policylake.streaming.task import Task

# Trigger interval for each load.
POLICY_INTERVAL = timedelta(minutes=5)
CLAIM_INTERVAL = timedelta(minutes=1)
CURATED_INTERVAL = timedelta(minutes=1)


def policy_task(
    warehouse: Warehouse,
    interval: timedelta = POLICY_INTERVAL,
    audit: Audit = Audit.NONE,
) -> Task:
    """Create a task that merges incoming raw policy rows into the validated table."""
    source_df = warehouse.log(POLICIES.raw_table).placed_stream()
    merge_batch = partial(validated.merge_policies, warehouse, audit=audit)
    return Task(warehouse, POLICIES.name, source_df, merge_batch, interval)


def claim_task(
    warehouse: Warehouse,
    interval: timedelta = CLAIM_INTERVAL,
    audit: Audit = Audit.NONE,
    known_policies: Callable[[Warehouse], DataFrame] = validated.policies_by_arrival,
    retry: bool = False,
) -> Task:
    """Create a task that merges incoming raw claim documents into the validated table.

    ``known_policies`` is re-evaluated for every micro-batch. By default, a document's policy must
    have arrived no later than the document. With ``retry``, the task also reprocesses orphaned
    claims as soon as their late-arriving policy is available.
    """

    def merge_batch(raw_df: DataFrame, batch: str) -> None:
        if not raw_df.isEmpty():
            validated.merge_claims(warehouse, raw_df, batch, audit, known_policies)
        if retry:
            retry_orphans(warehouse, f"retry-{batch}")

    # New policies trigger a micro-batch but contribute no rows. A checkpoint fixes the number of
    # sources, so this source is always included to allow enabling ``retry`` later.
    policies_df, claims_df = (
        warehouse.log(feed.raw_table).placed_stream() for feed in FEEDS
    )
    trigger_df = policies_df.filter(lit(False)).to(claims_df.schema)
    return Task(
        warehouse, CLAIMS.name, claims_df.union(trigger_df), merge_batch, interval
    )


def create_curated_task(
    warehouse: Warehouse,
    interval: timedelta = CURATED_INTERVAL,
    clock: Callable[[], datetime] = utc_now,
    after_refresh: Callable[[], None] = lambda: None,
    incremental: bool = False,
) -> Task:
    """Create a task that fully or incrementally loads the star schema on validated data changes."""
    tables = (warehouse.table(feed.validated_table) for feed in FEEDS)
    changes_df = union_by_name(
        table.change_stream().select("version") for table in tables
    )

    def refresh_star(batch_df: DataFrame, _batch: str) -> None:
        if not batch_df.isEmpty():
            update_star(warehouse, clock(), incremental)
            after_refresh()

    return Task(warehouse, "curated", changes_df, refresh_star, interval)

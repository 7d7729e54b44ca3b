"""Raw to validated: validate a batch, quarantine invalid rows, and upsert the latest row per key.

For a batch that is too large to broadcast, only keys and lineage are shuffled to deduplicate it.
The full rows are then fetched by position for the validated table or the quarantine.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date
from enum import Enum
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from policylake.operators.joins import filter_by_keys, narrowed_for, disable_broadcast
from policylake.operators.merge import union_by_name
from policylake.operators.places import (
    ROW_POSITION_COLUMNS,
    at_places,
    get_latest_row_positions,
    with_unique_row_positions,
)
from policylake.operators.rules import is_valid
from policylake.operators.sizing import is_broadcastable
from policylake.plans import feeds, trail
from policylake.plans.feeds import (
    CLAIMS,
    LINEAGE_COLUMNS,
    POLICIES,
    Feed,
    get_valid_rows,
    rejected,
)
from policylake.scratch import materialize, scratch_scope
from policylake.session import run_together
from policylake.sources.catalog import sync_catalog
from policylake.sources.cursor import BatchCursor
from policylake.sources.warehouse import Warehouse


class Audit(Enum):
    """How much audit data a merge writes in addition to its rejected rows."""

    NONE = "none"
    COUNTS = "counts"
    """The audit log accounts for every row of every load."""
    CHANGES = "changes"
    """Also write each load's changed rows to the change log. This doubles a merge's cost."""


class _CheckedBatch(NamedTuple):
    """Validation results. ``verdicts`` has at least every row's key, lineage and failed rules."""

    keys: DataFrame
    verdicts: DataFrame
    valid: DataFrame
    newest: DataFrame
    rejected: DataFrame


def merge_policies(
    warehouse: Warehouse, raw: DataFrame, batch: str, audit: Audit = Audit.NONE
) -> None:
    """Upsert valid raw policy rows into the validated table and quarantine the rest.

    ``batch`` is the idempotency key: a rerun completes any writes left unfinished by a crash
    without repeating the others.
    """
    raw = exclude_withdrawn_rows(warehouse, raw)
    with scratch_scope(warehouse.spark):
        if is_broadcastable(raw):
            checked = _build_batch_from_full_rows(
                POLICIES, raw, feeds.apply_policy_rules(raw)
            )
        else:
            checked = _check_policies_by_position(with_unique_row_positions(raw))
        _merge(warehouse, POLICIES, checked, batch, audit)


def merge_claims(
    warehouse: Warehouse,
    raw: DataFrame,
    batch: str,
    audit: Audit = Audit.NONE,
    known: Callable[[Warehouse], DataFrame] | None = None,
) -> None:
    """Merge raw claim rows in the same way as ``merge_policies``.

    ``known`` returns the policies that claims may reference, by default all validated policies.
    It is called concurrently with parsing the claim documents.
    """
    raw = exclude_withdrawn_rows(warehouse, raw)
    with scratch_scope(warehouse.spark):
        is_small = is_broadcastable(raw)
        raw = raw if is_small else with_unique_row_positions(raw)
        claims, policies = run_together(
            warehouse.spark,
            partial(feeds.parsed_claims, raw, keep_received=is_small),
            partial(known or policies_validated, warehouse),
        )
        if is_small:
            checked = _build_batch_from_full_rows(
                CLAIMS, claims, feeds.apply_claim_rules(claims, policies)
            )
        else:
            checked = _check_claims_by_position(raw, claims, policies)
        _merge(warehouse, CLAIMS, checked, batch, audit)


def exclude_withdrawn_rows(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Filter out rows loaded on a withdrawn date. A withdrawal's batch id is that ISO date."""
    withdrawn_dates = list(
        map(date.fromisoformat, warehouse.log("audit.withdrawals").batches())
    )
    return (
        df.filter(~to_date("load_timestamp").isin(withdrawn_dates))
        if withdrawn_dates
        else df
    )


def _build_batch_from_full_rows(
    feed: Feed, df: DataFrame, checked: DataFrame
) -> _CheckedBatch:
    valid = get_valid_rows(checked)
    return _CheckedBatch(
        df.select(feed.key), checked, valid, feed.newest(valid), rejected(checked)
    )


def _check_policies_by_position(raw: DataFrame) -> _CheckedBatch:
    def fetch_parsed_rows(positions: DataFrame) -> DataFrame:
        return feeds.parse_raw_policies(at_places(raw, positions))

    def fetch_rejected_rows(failures: DataFrame) -> DataFrame:
        return rejected(feeds.apply_policy_rules(at_places(raw, failures)))

    return _build_batch_by_position(
        POLICIES,
        raw,
        feeds.apply_policy_rules(raw),
        fetch_parsed_rows,
        fetch_rejected_rows,
    )


def _check_claims_by_position(
    raw: DataFrame, claims: DataFrame, known_policies: DataFrame
) -> _CheckedBatch:
    def fetch_rejected_rows(failures: DataFrame) -> DataFrame:
        return at_places(raw, failures).join(
            disable_broadcast(failures), list(ROW_POSITION_COLUMNS)
        )

    checked = feeds.apply_claim_rules(claims, known_policies)
    return _build_batch_by_position(
        CLAIMS, claims, checked, partial(at_places, claims), fetch_rejected_rows
    )


def _build_batch_by_position(
    feed: Feed,
    df: DataFrame,
    checked: DataFrame,
    fetch_parsed_rows: Callable[[DataFrame], DataFrame],
    fetch_rejected_rows: Callable[[DataFrame], DataFrame],
) -> _CheckedBatch:
    """Build a batch, shuffling full valid rows only for keys duplicated in their latest file."""
    rule_results = materialize(
        checked.select(
            feed.key, *LINEAGE_COLUMNS, "failed_rules", *ROW_POSITION_COLUMNS
        ),
        dense=True,
    )
    unique_positions, tied_positions = get_latest_row_positions(
        get_valid_rows(rule_results), [feed.key], LINEAGE_COLUMNS
    )
    unique_rows, tied_rows, rejected_rows = run_together(
        df.sparkSession,
        partial(fetch_parsed_rows, unique_positions),
        partial(fetch_parsed_rows, tied_positions),
        partial(
            fetch_rejected_rows,
            rule_results.filter(~is_valid()).select(
                *ROW_POSITION_COLUMNS, "failed_rules"
            ),
        ),
    )
    latest_rows = union_by_name([unique_rows, feed.newest(tied_rows)])
    return _CheckedBatch(
        df.select(feed.key),
        rule_results,
        get_valid_rows(checked),
        latest_rows,
        rejected_rows,
    )


def _merge(
    warehouse: Warehouse, feed: Feed, checked: _CheckedBatch, batch: str, audit: Audit
) -> None:
    table = warehouse.table(feed.validated_table)
    writes = [
        partial(table.upsert, checked.newest, batch),
        partial(warehouse.log(feed.quarantine).append, checked.rejected, batch),
    ]
    if audit is not Audit.NONE:
        key_filter = partial(narrowed_for, batch=checked.keys, key=feed.key)
        previous_snapshot = table.read(table.version_before(batch), key_filter)
        writes.append(
            partial(
                trail.log_counts,
                warehouse,
                feed,
                previous_snapshot,
                checked.verdicts,
                batch,
            )
        )
        if audit is Audit.CHANGES:
            writes.append(
                partial(
                    trail.log_changes,
                    warehouse,
                    feed,
                    previous_snapshot,
                    checked.valid,
                    batch,
                )
            )
    run_together(warehouse.spark, *writes)
    sync_catalog(warehouse, [feed.validated_table])


def policies_validated(warehouse: Warehouse) -> DataFrame:
    """Return all policies merged so far, treating each as known regardless of arrival time."""
    return feeds.get_known_policies(
        warehouse.table(POLICIES.validated_table).stored_rows()
    )


def policies_by_arrival(warehouse: Warehouse) -> DataFrame:
    """Return when each policy became known: in the initial snapshot or its first valid raw row.

    Arrivals are indexed incrementally from the raw table rather than taken from the policy merge,
    so claim validation does not depend on which of the two merges runs first.
    """
    raw = warehouse.log(POLICIES.raw_table)
    arrivals = warehouse.table("audit.policy_arrivals")
    cursor = BatchCursor(warehouse, "policy_arrivals", raw)
    if batches := cursor.pending():
        with scratch_scope(warehouse.spark):
            new_arrivals = get_first_arrivals(warehouse, raw.read(batches))
            if not arrivals.is_new():
                new_arrivals = materialize(new_arrivals)
                existing_arrivals = filter_by_keys(
                    arrivals.stored_rows(), new_arrivals, "policy_number"
                )
                new_arrivals = feeds.get_earliest_known_policies(
                    new_arrivals.union(existing_arrivals)
                )
            arrivals.upsert(new_arrivals, uuid.uuid4().hex)
        cursor.advance(batches)
    initial_snapshot = warehouse.table(POLICIES.validated_table).read(version=0)
    return feeds.get_known_policies(initial_snapshot, arrivals.stored_rows())


def get_first_arrivals(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Return each policy's first valid load, excluding withdrawn rows."""
    valid = get_valid_rows(
        feeds.apply_policy_rules(exclude_withdrawn_rows(warehouse, raw))
    )
    return feeds.get_earliest_known_policies(feeds.policy_arrivals(valid))

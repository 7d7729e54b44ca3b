"""Streaming monitors, each consisting of a task and the report table it maintains.

None of them uses a watermark: documents are re-sent and corrected months later, and late-arriving
rows must never be dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    greatest,
    isnull,
    lit,
    to_date,
    trim,
    when,
)
from pyspark.sql.types import StructType

from policylake import schemas
from policylake.functions.aggregates import sum_columns
from policylake.functions.flags import is_closed_claim
from policylake.functions.text import codes
from policylake.operators.joins import filter_by_keys
from policylake.operators.merge import union_by_name
from policylake.operators.rules import is_valid
from policylake.operators.salting import sample_for_skew, salted_lookup_join
from policylake.plans import feeds
from policylake.plans.feeds import CLAIMS, POLICIES
from policylake.scratch import materialize
from policylake.sources.tables import AppendTable, KeyedTable
from policylake.sources.warehouse import Warehouse
from policylake.streaming.task import Task

INTERVAL = timedelta(minutes=1)

_CLAIM_POLICY_KEY = ["claim_id", "policy_number"]


class Monitor(NamedTuple):
    """A task to resume or drain, and the report table that holds its metrics."""

    task: Task
    report: KeyedTable


def claim_notices(warehouse: Warehouse, interval: timedelta = INTERVAL) -> Monitor:
    """Monitor the exact count of distinct claims reported per day and channel.

    Claims are deduplicated with a streaming aggregation rather than ``dropDuplicates``, since only
    an aggregation combines the duplicates of a frequently re-sent claim before the shuffle. A claim
    is new for a day and channel if all its occurrences there are in the current micro-batch.
    """
    name = "claim_notices"
    key = ["notice_date", "report_channel"]
    report = _get_report_table(warehouse, name, schemas.CLAIM_NOTICES, key)
    notice_date = to_date("fnol_datetime").alias("notice_date")
    notices_df = (
        feeds.typed_claims(warehouse.log(CLAIMS.raw_table).stream())
        .dropna(subset=["claim_id", "fnol_datetime"])
        .withColumn("batch_time", current_timestamp())
        .groupBy("claim_id", notice_date, *codes("report_channel"))
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def count_new_claims(batch_df: DataFrame, batch: str) -> None:
        new_counts_df = (
            batch_df.filter("is_new").groupBy(*key).agg(count("*").alias("claim_count"))
        )
        _add_to_totals(report, _materialize_stateful_batch(new_counts_df), batch)

    return Monitor(
        Task(warehouse, name, notices_df, count_new_claims, interval), report
    )


def reject_rates(
    warehouse: Warehouse, window_weeks: int = 4, interval: timedelta = INTERVAL
) -> Monitor:
    """Monitor policy rows read and rejected per region, in sliding windows starting Thursdays."""
    name = "reject_rates"
    report = _get_report_table(
        warehouse, name, schemas.REJECT_COUNTS, ["window_start", "agency_region"]
    )
    # Spark aligns windows with 1970-01-01, which was a Thursday.
    window = F.window("load_timestamp", f"{window_weeks} weeks", "1 week")
    counts_df = (
        feeds.apply_policy_rules(warehouse.log(POLICIES.raw_table).stream())
        .select(
            "load_timestamp",
            *codes("agency_region"),
            (~is_valid()).alias("is_rejected"),
        )
        .groupBy(window, "agency_region")
        .agg(
            count("*").alias("rows_read"),
            count_if("is_rejected").alias("rejected_rows"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )

    def upsert_counts(batch_df: DataFrame, batch: str) -> None:
        report.upsert(_materialize_stateful_batch(batch_df), batch)

    return Monitor(Task(warehouse, name, counts_df, upsert_counts, interval), report)


def claims_awaiting_policy(
    warehouse: Warehouse,
    max_wait: timedelta = timedelta(days=14),
    interval: timedelta = INTERVAL,
) -> Monitor:
    """Classify claims on policies outside the initial snapshot as on time, waited or unmatched.

    Pending claims are kept in the report table rather than in per-policy streaming state, where all
    claims of a master policy would have to fit in one Spark task.
    """
    name = "claims_awaiting_policy"
    report = _get_report_table(
        warehouse, name, schemas.CLAIM_MATCHES, _CLAIM_POLICY_KEY
    )
    arrivals_path = warehouse.path(f"monitoring.{name}_arrivals")
    arrivals_table = AppendTable(
        warehouse.spark, arrivals_path, schemas.POLICY_ARRIVALS
    )
    initial_policies_df = (
        warehouse.table(POLICIES.validated_table)
        .read(version=0)
        .select("policy_number")
    )

    # Union both streams. A null claim_id identifies a policy event.
    claims_df = feeds.extract_claim_fields(
        warehouse.log(CLAIMS.raw_table).stream(), *_CLAIM_POLICY_KEY
    ).dropna()
    policies_df = feeds.get_valid_rows(
        feeds.apply_policy_rules(warehouse.log(POLICIES.raw_table).stream())
    )
    seen_at = col("load_timestamp").alias("seen_at")
    events_df = union_by_name(
        [
            claims_df.select(*_CLAIM_POLICY_KEY, seen_at),
            policies_df.select("policy_number", seen_at),
        ]
    )

    def match_claims(batch_df: DataFrame, batch: str) -> None:
        first_seen_df = materialize(_get_first_seen(batch_df))
        existing_df = filter_by_keys(
            initial_policies_df, first_seen_df, "policy_number"
        )
        new_df = salted_lookup_join(
            first_seen_df,
            existing_df,
            ["policy_number"],
            "left_anti",
            salt_by=_CLAIM_POLICY_KEY,
        )
        new_df = materialize(new_df)
        new_policies_df = new_df.filter(isnull("claim_id"))
        arrivals_table.append(
            new_policies_df.withColumnRenamed("seen_at", "known_since"), batch
        )

        pairs_df = _get_pairs_to_evaluate(
            report.read(), new_df.dropna(subset="claim_id"), new_policies_df
        )
        known_policies_df = feeds.get_earliest_known_policies(
            filter_by_keys(arrivals_table.read(), new_df, "policy_number")
        )
        sample = sample_for_skew(new_df)
        pairs_df = salted_lookup_join(
            pairs_df,
            known_policies_df,
            ["policy_number"],
            salt_by=_CLAIM_POLICY_KEY,
            sample=sample,
        )
        report.upsert(_with_outcome(pairs_df, max_wait), batch)

    return Monitor(Task(warehouse, name, events_df, match_claims, interval), report)


def _get_first_seen(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy(*_CLAIM_POLICY_KEY).agg(F.min("seen_at").alias("seen_at"))


def _get_pairs_to_evaluate(
    stored_df: DataFrame, claims_df: DataFrame, new_policies_df: DataFrame
) -> DataFrame:
    """Return the first-seen time of each pair whose claim or policy arrived in this batch."""
    stored_df = stored_df.withColumnRenamed("claim_seen_at", "seen_at")
    existing_df = stored_df.join(claims_df, _CLAIM_POLICY_KEY, "left_semi")
    retry_df = filter_by_keys(
        stored_df.filter("outcome != 'ON_TIME'"), new_policies_df, "policy_number"
    )
    return _get_first_seen(union_by_name([claims_df, existing_df, retry_df]))


def _with_outcome(pairs_df: DataFrame, max_wait: timedelta) -> DataFrame:
    seen_at = col("seen_at")
    known_since = col("known_since")
    within_max_wait = known_since <= seen_at + lit(max_wait)
    outcome = (
        when(known_since <= seen_at, "ON_TIME")
        .when(within_max_wait, "WAITED")
        .otherwise("UNMATCHED")
    )
    matched_at = when(within_max_wait, greatest(seen_at, known_since))
    return pairs_df.withColumns(
        {"claim_seen_at": seen_at, "outcome": outcome, "matched_at": matched_at}
    )


def claim_severity(warehouse: Warehouse, interval: timedelta = INTERVAL) -> Monitor:
    """Monitor the count and cost of closed claims per city from the validated claims' change feed.

    Each changed claim retracts the contribution of its previous version, so the claims table is
    never re-aggregated. A city with no remaining closed claims is retained with a count of 0.
    """
    name = "claim_severity"
    report = _get_report_table(
        warehouse, name, schemas.CITY_SEVERITY, ["state", "city"]
    )
    claims_table = warehouse.table(CLAIMS.validated_table)
    report.open_with(
        _aggregate_by_city(_compute_severity_deltas(claims_table.read(version=0), +1))
    )

    def apply_changes(batch_df: DataFrame, batch: str) -> None:
        min_version, max_version = batch_df.agg(
            F.min("version"), F.max("version")
        ).first()
        if min_version is None:
            return
        new_df = claims_table.changed_rows(min_version - 1, max_version)
        old_df = filter_by_keys(claims_table.read(min_version - 1), new_df, "claim_id")
        _add_to_totals(
            report,
            union_by_name(
                [
                    _compute_severity_deltas(new_df, +1),
                    _compute_severity_deltas(old_df, -1),
                ]
            ),
            batch,
        )

    return Monitor(
        Task(warehouse, name, claims_table.change_stream(), apply_changes, interval),
        report,
    )


def _compute_severity_deltas(claims_df: DataFrame, sign: int) -> DataFrame:
    """Return signed count and cost deltas for each closed claim that has a state and city."""
    return (
        claims_df.filter(is_closed_claim())
        .dropna(subset=["state", "city"])
        .select(
            *codes("state"),
            trim("city").alias("city"),
            lit(sign).alias("closed_claims"),
            (col("total_incurred") * sign).alias("incurred"),
        )
    )


def _aggregate_by_city(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.groupBy("state", "city").agg(
        *sum_columns("closed_claims", "incurred")
    )


def _get_report_table(
    warehouse: Warehouse, name: str, schema: StructType, key: Sequence[str]
) -> KeyedTable:
    return KeyedTable(
        warehouse.spark, warehouse.path(f"monitoring.{name}"), schema, key
    )


def _materialize_stateful_batch(updates_df: DataFrame) -> DataFrame:
    """Fully evaluate a stateful micro-batch, even on a retry whose result is already stored."""
    return materialize(updates_df)


def _add_to_totals(report: KeyedTable, deltas_df: DataFrame, batch: str) -> None:
    """Add each key's summed deltas to its stored metrics, upserting only the affected keys."""
    metric_cols = [name for name in report.schema.names if name not in report.key]
    stored_df = report.read(report.version_before(batch))
    totals_df = (
        union_by_name([stored_df, deltas_df.withColumn("has_moved", lit(True))])
        .groupBy(*report.key)
        .agg(F.max("has_moved").alias("has_moved"), *sum_columns(*metric_cols))
    )
    report.upsert(totals_df.filter("has_moved"), batch)

"""Reconstruct the history that upserts overwrite, using the books and the append-only raw rows.

Raw rows are deduplicated per key and load, or per key and month, before the history windows run.
Each window partition is therefore bounded by the number of loads, however often a key was re-sent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    to_date,
    trunc,
)

from policylake.functions.flags import is_active_policy, is_closed_claim
from policylake.functions.text import codes
from policylake.operators.salting import salted_lookup_join
from policylake.plans.feeds import CLAIMS, POLICIES
from policylake.schemas import MONEY_TOTAL
from policylake.scratch import materialize

TRACKED_COLUMNS = ("customer_id", "agent_id", "annual_premium", "policy_status")


def _build_policy_states(book: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Union each policy's book row and latest row per load, for ``_policy_history_window``."""
    latest_per_load = POLICIES.newest(valid_rows, "load_timestamp").withColumn(
        "_from_raw", lit(True)
    )
    states = book.withColumn("_from_raw", lit(False)).unionByName(latest_per_load)
    return states.select(
        "policy_number",
        "customer_id",
        "agent_id",
        "annual_premium",
        *codes("policy_status"),
        col("load_timestamp").alias("valid_from"),
        "_from_raw",
    )


def _policy_history_window() -> WindowSpec:
    return Window.partitionBy("policy_number").orderBy("_from_raw", "valid_from")


def build_policy_versions(book: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 policy history, with a new version when ``TRACKED_COLUMNS`` change."""
    tracked = struct(*TRACKED_COLUMNS)
    return (
        _build_policy_states(book, valid_rows)
        .withColumn(
            "_unchanged",
            tracked.eqNullSafe(lag(tracked).over(_policy_history_window())),
        )
        .filter(~col("_unchanged"))
        .select(
            "policy_number",
            row_number().over(_policy_history_window()).alias("version_no"),
            *TRACKED_COLUMNS,
            "valid_from",
            lead("valid_from").over(_policy_history_window()).alias("valid_to"),
        )
    )


def get_policies_as_of_notice(
    claims: DataFrame, book: DataFrame, valid_policies: DataFrame
) -> DataFrame:
    """Join each claim to its policy record as of the first notice of loss (FNOL)."""
    states = _build_policy_states(book, valid_policies)
    states = states.withColumn(
        "valid_to", lead("valid_from").over(_policy_history_window())
    )
    fnol_time = col("fnol_datetime")
    valid_to = col("valid_to")
    valid_at_fnol = (col("valid_from") <= fnol_time) & (
        valid_to.isNull() | (fnol_time < valid_to)
    )
    notices = materialize(claims.select("claim_id", "policy_number", "fnol_datetime"))
    joined = salted_lookup_join(
        notices, states, ["policy_number"], where=valid_at_fnol, salt_by=["claim_id"]
    )
    return joined.select(
        *notices.columns,
        col("valid_from").alias("recorded_at"),
        "annual_premium",
        "policy_status",
        is_active_policy().alias("was_active"),
    )


def build_development_triangle(
    book: DataFrame, valid_rows: DataFrame, start: date, end: date
) -> DataFrame:
    """Aggregate claims by incident quarter as of each month start from ``start`` to ``end``.

    Each claim state is valid for a range of valuation dates. States are aggregated per range
    before the ranges are exploded into months, which avoids copying each claim per valuation.
    """
    next_month = add_months(trunc(to_date("load_timestamp"), "month"), 1)
    dated_rows = valid_rows.withColumn("since", greatest(next_month, lit(start)))
    raw_states = CLAIMS.newest(dated_rows.filter(col("since") <= end), "since")
    states = book.withColumns(
        {"since": lit(start), "_from_raw": lit(False)}
    ).unionByName(raw_states.withColumn("_from_raw", lit(True)))
    superseded_on = lead("since").over(
        Window.partitionBy("claim_id").orderBy("_from_raw", "since")
    )
    range_totals = (
        states.withColumn("until", coalesce(add_months(superseded_on, -1), lit(end)))
        .filter(col("since") <= col("until"))
        .groupBy(
            "since",
            "until",
            trunc("incident_date", "quarter").alias("incident_quarter"),
        )
        .agg(
            count("*").alias("claims"),
            count_if(is_closed_claim()).alias("closed"),
            F.sum("total_incurred").alias("incurred"),
            F.sum("total_paid").alias("paid"),
        )
    )
    valuation_dates = explode(sequence("since", "until", expr("INTERVAL 1 MONTH")))
    return (
        range_totals.withColumn("valuation_date", valuation_dates)
        .groupBy("valuation_date", "incident_quarter")
        .agg(
            F.sum("claims").alias("claim_count"),
            F.sum("closed").alias("closed_claims"),
            F.sum("incurred").cast(MONEY_TOTAL).alias("incurred"),
            F.sum("paid").cast(MONEY_TOTAL).alias("paid"),
        )
    )

"""Monthly KPI history, rebuilt from the opening books and the append-only raw tables.

Raw rows are validated, cleaned and flagged once, then reduced to each key's states and their
validity ranges. Each snapshot runs the standard reports over the states valid on its date.
"""

from __future__ import annotations

import uuid
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import add_months, col, lead, lit, to_date, trunc

from policylake.functions.text import code
from policylake.operators.joins import disable_broadcast
from policylake.operators.merge import union_by_name
from policylake.plans import feeds, star
from policylake.plans.feeds import CLAIMS, FEEDS, POLICIES, Feed, get_valid_rows
from policylake.plans.validated import exclude_withdrawn_rows
from policylake.reports import kpis
from policylake.schemas import MONEY_TOTAL, POLICY_FLAGS
from policylake.scratch import materialize, scratch_scope
from policylake.session import run_together
from policylake.sources.warehouse import Warehouse

MAX_CONCURRENT_MONTHS = 8

# Maps each report to its dimension member column (if any) and the metric column to track.
TREND_COLUMNS = {
    "kpi_agent_contact_quality": ("agent_id", "invalid_policy_pct"),
    "kpi_policy_validity_by_state": ("state", "invalid_policy_pct"),
    "kpi_claim_coverage": (None, "matching_coverage_pct"),
    "kpi_city_premium_benchmark": ("state", "city_avg_premium"),
    "kpi_top_cities_by_severity": ("state", "avg_closed_claim_severity"),
    "kpi_cross_sell": ("agency_region", "auto_home_cross_sell_pct"),
    "kpi_attachment_rate": (None, "attachment_rate_30_days_pct"),
    "kpi_customer_segments": ("customer_segment", "customer_count"),
}


def backfill(warehouse: Warehouse, start: date, end: date) -> DataFrame:
    """Upsert a KPI snapshot for each month start from ``start`` to ``end``; return the full table.

    A snapshot includes raw rows loaded before its date. A claim counts only if its policy had
    arrived by the time the claim was loaded. Any existing snapshot for the same month is replaced,
    and no other table is modified.
    """
    spark = warehouse.spark
    history = warehouse.table("reporting.kpi_history")
    months = range(12 * start.year + start.month - 1, 12 * end.year + end.month)
    snapshot_dates = [date(month // 12, month % 12 + 1, 1) for month in months]
    raw = {
        f.name: exclude_withdrawn_rows(warehouse, warehouse.log(f.raw_table).read())
        for f in FEEDS
    }
    books = {f.name: warehouse.table(f.validated_table).read(version=0) for f in FEEDS}
    former_customers = warehouse.table("curated.dim_customer").read(version=0)
    valid_policies = get_valid_rows(feeds.apply_policy_rules(raw[POLICIES.name]))

    def prepare_claims() -> DataFrame:
        known_policies = feeds.get_known_policies(
            books[POLICIES.name], feeds.policy_arrivals(valid_policies)
        )
        parsed = feeds.parsed_claims(raw[CLAIMS.name], keep_received=False)
        return _build_claim_states(
            books[CLAIMS.name],
            get_valid_rows(feeds.apply_claim_rules(parsed, known_policies)),
        )

    with scratch_scope(spark):
        prepare_policies = partial(
            _build_policy_states, books[POLICIES.name], valid_policies
        )
        (policies, agents), claims = run_together(
            spark, prepare_policies, prepare_claims
        )
        states = (policies, agents, claims)
        for date_batch in batched(snapshot_dates, MAX_CONCURRENT_MONTHS):
            snapshot_tasks = (
                partial(_build_kpi_snapshot, *states, former_customers, day)
                for day in date_batch
            )
            history.upsert(
                union_by_name(run_together(spark, *snapshot_tasks)), uuid.uuid4().hex
            )
    return history.read()


def _get_latest_rows_per_month(
    feed: Feed, book: DataFrame, valid: DataFrame
) -> DataFrame:
    """Union the book with each key's latest row per month, valid ``since`` the next month start."""
    next_month = add_months(trunc(to_date("load_timestamp"), "month"), 1)
    return union_by_name(
        [book, feed.newest(valid.withColumn("since", next_month), "since")]
    )


def _valid_until(feed: Feed) -> Column:
    return (
        lead("since").over(Window.partitionBy(feed.key).orderBy("since")).alias("until")
    )


def _build_policy_states(
    book: DataFrame, valid: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the policy states for the reports and the candidate rows for the agent dimension.

    Most reports aggregate by customer, so the policy states are stored clustered by customer.
    """
    rows = _get_latest_rows_per_month(POLICIES, book, valid).withColumns(
        star.build_policy_flags()
    )
    agent_columns = (
        "agent_id",
        "agency_name",
        "agency_region",
        "policy_number",
        "load_timestamp",
    )
    states = rows.select(
        *agent_columns,
        "customer_id",
        *(star.CUSTOMER_CLEANERS[name](name).alias(name) for name in ("state", "city")),
        code("policy_type").alias("policy_type"),
        "annual_premium",
        "effective_date",
        *POLICY_FLAGS,
        "since",
        _valid_until(POLICIES),
    )
    partitioned = materialize(states).repartitionByRange("customer_id", "policy_number")
    states = materialize(partitioned.sortWithinPartitions("customer_id"))
    agent_policies = star.filter_policies_with_agent(states).select(
        *agent_columns, "since", "until"
    )
    return states, materialize(
        star.get_latest_policy_per_owner(agent_policies, "agent_id", "since", "until")
    )


def _build_claim_states(book: DataFrame, valid: DataFrame) -> DataFrame:
    """Return the claim states with only the columns the reports need."""
    rows = star.build_claim_measures(_get_latest_rows_per_month(CLAIMS, book, valid))
    customer_key = col("customer_id").alias("customer_key")
    report_columns = ("state", "city", "claim_severity", "closed_claim_flag")
    return materialize(
        rows.select(
            "policy_number",
            customer_key,
            *report_columns,
            "since",
            _valid_until(CLAIMS),
        )
    )


class _SnapshotStar(star.DerivedStar):
    """Point-in-time star schema. All reports share its customer and agent dimensions."""

    def __init__(
        self,
        policies: DataFrame,
        agents: DataFrame,
        claims: DataFrame,
        former: DataFrame,
    ):
        super().__init__(policies, claims, former)
        key_renames = {"customer_id": "customer_key", "agent_id": "agent_key"}
        # Former-customer rows have no load timestamp, so any policy row takes precedence.
        customers = star.get_latest_policy_per_owner(
            union_by_name([policies, former]), "customer_id"
        )
        customers = customers.select("customer_id", "state", "city").withColumnsRenamed(
            key_renames
        )
        agents = star.build_agent_attributes(agents).withColumn(
            "agent_key", col("agent_id")
        )
        self.dim_customer = disable_broadcast(materialize(customers))
        self.dim_agent = materialize(agents)
        policy_facts = star.filter_policies_with_agent(policies).drop(
            "agency_name", "agency_region", "state", "city"
        )
        self.typed_facts = policy_facts.withColumnsRenamed(key_renames)
        self.fact_claim = claims


def _build_kpi_snapshot(
    policies: DataFrame,
    agents: DataFrame,
    claims: DataFrame,
    former: DataFrame,
    day: date,
) -> DataFrame:
    since, until = col("since"), col("until")
    in_effect = (since.isNull() | (since <= day)) & (until.isNull() | (until > day))
    snapshot = _SnapshotStar(
        policies.filter(in_effect),
        agents.filter(in_effect),
        claims.filter(in_effect),
        former,
    )

    def build_trend_rows(
        view_name: str, member_column: str | None, metric_column: str
    ) -> DataFrame:
        report = kpis.VIEWS[view_name](snapshot)
        return report.selectExpr(
            f"'{view_name}' AS view_name",
            f"string({member_column or 'NULL'}) AS member",
            f"string({'city' if 'city' in report.columns else 'NULL'}) AS city",
            f"CAST({metric_column} AS {MONEY_TOTAL.simpleString()}) AS value",
        )

    rows = union_by_name(
        build_trend_rows(name, *columns) for name, columns in TREND_COLUMNS.items()
    )
    return materialize(rows.withColumn("snapshot_date", lit(day)))

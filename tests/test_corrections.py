"""Tests for reprocessing jobs: incremental loads, rollbacks, persistent views and KPI history."""

from datetime import date
from functools import partial

import pytest
from policylake.reports import kpi_history, kpis
from policylake.reports import queries as reports
from policylake.sources.dataset import table_path
from policylake.sources.warehouse import KEYED_TABLES
from policylake.statements import statement
from tests.rows import DAY_2, append_raw_batch, merge, policy, values
from tests.support import assert_same_rows, connect_duckdb, get_physical_plan


def load(warehouse, batch, policies=(), claims=()):
    append_raw_batch(warehouse, batch, policies, claims)
    merge(warehouse, batch, policies, claims)


def versions(warehouse):
    table_names = (
        name for name in KEYED_TABLES if name.startswith(("validated", "curated"))
    )
    return [warehouse.table(name).version() for name in table_names]


def connect_duckdb_before(data_dir, cutoff_date):
    """Return a DuckDB connection whose raw views only hold rows loaded before ``cutoff_date``."""
    connection = connect_duckdb(data_dir)
    for name in ("policies_raw", "claims_raw"):
        query = f"FROM '{table_path(data_dir, name)}' WHERE load_timestamp < '{cutoff_date}'"
        connection.execute(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return connection


@pytest.fixture(scope="module")
def history(spark, awkward_dir):
    return reports.backfill_kpi_history(
        spark, awkward_dir, date(2025, 7, 1), date(2025, 9, 1)
    )


@pytest.mark.parametrize("day", ["2025-07-01", "2025-08-01", "2025-09-01"])
def test_snapshot_matches_kpis_computed_from_prior_loads(history, awkward_dir, day):
    connection = connect_duckdb_before(awkward_dir, day)
    stream_queries = {"policy_book": "stream_policies", "claim_book": "stream_claims"}
    merged_tables = [
        connection.sql(statement(name)).to_arrow_table()
        for name in stream_queries.values()
    ]
    for table_name, table in zip(stream_queries, merged_tables):
        connection.execute(f"DROP VIEW {table_name}")
        connection.register(table_name, table)
    for name, (member_col, value_col) in kpi_history.TREND_COLUMNS.items():
        city_col = "city" if "_cit" in name else "NULL"
        columns = f"{member_col or 'NULL'} AS member, {city_col} AS city, {value_col} AS value"
        expected = connection.sql(
            f"SELECT {columns} FROM ({statement(name)})"
        ).to_arrow_table()
        actual = history.filter(f"snapshot_date = '{day}' AND view_name = '{name}'")
        assert_same_rows(actual.select("member", "city", "value").toArrow(), expected)


def test_backfill_rerun_overwrites_only_requested_month(warehouse):
    append_raw_batch(warehouse, "first", [policy("P1", agent_id="A1")])
    kpi_history.backfill(warehouse, date(2026, 2, 1), date(2026, 3, 1))
    append_raw_batch(warehouse, "late", [policy("P1", DAY_2, agent_id="A2")])
    history_df = kpi_history.backfill(warehouse, date(2026, 3, 9), date(2026, 3, 9))
    agents = values(
        history_df.filter("view_name LIKE 'kpi_agent%'"), "snapshot_date", "member"
    )
    assert agents == [(date(2026, 2, 1), "A1"), (date(2026, 3, 1), "A2")]
    assert set(versions(warehouse)) == {0}


def test_monthly_reports_reuse_cleaned_data_and_dimensions(warehouse, monkeypatch):
    plans = []

    def capture_plan(report, star_schema):
        plans.append(get_physical_plan(report(star_schema)))
        return report(star_schema)

    for name in (
        "kpi_policy_validity_by_state",
        "kpi_city_premium_benchmark",
        "kpi_cross_sell",
    ):
        monkeypatch.setitem(kpis.VIEWS, name, partial(capture_plan, kpis.VIEWS[name]))
    append_raw_batch(
        warehouse,
        "first",
        [policy("P1", state="tx"), policy("P2", DAY_2, state=" ca ")],
    )
    history_df = kpi_history.backfill(warehouse, date(2026, 2, 1), date(2026, 2, 1))
    assert values(history_df.filter("view_name LIKE '%by_state'"), "member") == ["CA"]
    assert len(plans) == 3 and not any(
        "Window" in plan or "upper(" in plan for plan in plans
    )

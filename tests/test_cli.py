"""End-to-end CLI tests for warehouse setup and daily loads, using synthetic input files."""

import itertools

import pytest

from policylake.cli import main
from policylake.plans.trail import read_audit_log
from tests.rows import document, policy, values


@pytest.fixture
def command(spark, warehouse, tmp_path):
    output_paths = (str(tmp_path / f"output-{n}") for n in itertools.count())

    def run_command(*args):
        output_path = next(output_paths)
        main(["--warehouse", warehouse.root, "--output", output_path, *map(str, args)])
        return spark.read.parquet(output_path)

    return run_command


def make_policy_csv(policy_number, region):
    fields = policy(
        policy_number,
        agency_region=region,
        policy_status="Active",
        email="u@example.com",
    )
    return f"{','.join(fields)}\n{','.join(map(str, fields.values()))}\nbroken line\n"


def test_ingests_files_and_serves_sql_queries(warehouse, command, tmp_path):
    policies_dir = tmp_path / "policies"
    claims_dir = tmp_path / "claims"
    policies_dir.mkdir()
    claims_dir.mkdir()

    def run_pipeline(run_date):
        agents = command("run", policies_dir, claims_dir, "--clock", run_date)
        return values(
            agents, "agent_id", "agency_region", "total_policies", "claim_count"
        )

    (policies_dir / "1.csv").write_text(make_policy_csv("P1", "east"))
    (claims_dir / "1.json").write_text(f"{document('C1')}\n{document('C2', 'P2')}\n")
    for _ in range(2):
        assert run_pipeline("2026-01-01") == [("A1", "EAST", 1, 1)]
    audit_log = read_audit_log(warehouse)
    assert values(audit_log, "feed", "rows_read") == [("claims", 2), ("policies", 1)]

    (policies_dir / "2.csv").write_text(make_policy_csv("P2", "west"))
    assert run_pipeline("2026-01-02") == [("A1", "WEST", 2, 1)]
    assert values(command("retry"), "claim_id", "outcome") == [("C2", "RECOVERED")]
    assert values(command("pending"), "has_data") == [False, False]
    assert set(values(command("tasks", "--seconds", 1), "inserted_rows")) == {0}

    query = """
        SELECT (SELECT count(*) FROM secure_fact_claim) AS claims,
            (SELECT matching_coverage_pct FROM kpi_claim_coverage) AS coverage, email
        FROM secure_dim_customer
    """
    assert command("sql", query, "--user", "kim").collect() == [
        (0, 100, "***MASKED***")
    ]
    role_grant = ("KIM", "R_REGIONAL_ANALYST", None)
    region_grant = ("KIM", None, "WEST")
    for _ in range(2):
        grants = command(
            "grant", "Kim", "west", "WEST", "--roles", "R_REGIONAL_ANALYST"
        )
        assert grants.collect() in (
            [role_grant, region_grant],
            [region_grant, role_grant],
        )
    assert command("sql", query, "--user", "kim").collect() == [
        (2, 100, "***MASKED***")
    ]
    command("revoke", "kim", "West")
    assert command("sql", query, "--user", "kim").collect() == [
        (0, 100, "***MASKED***")
    ]
    assert values(command("files"), "outcome") == ["LANDED"] * 3
    command("grant", "root", "--roles", "R_ADMIN")
    facts = command("sql", "SELECT claim_id FROM curated_fact_claim", "--user", "root")
    assert values(facts, "claim_id") == ["C1", "C2"]


@pytest.mark.parametrize("options", [(), ("--in-place",)])
def test_setup_is_idempotent(command, awkward_dir, options):
    first, second = (command("setup", awkward_dir, *options) for _ in range(2))
    assert values(first.filter("table_name = 'policies'"), "inserted_rows") == [160]
    assert values(first, "table_name", "row_count") == values(
        second, "table_name", "row_count"
    )
    assert set(values(second, "inserted_rows")) == {0}

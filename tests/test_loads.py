"""Tests for the state that merges persist, beyond the rows that the queries return."""

import pytest
from pyspark.sql.functions import col

from policylake.plans import feeds, orphans, sql_checks, trail
from policylake.plans.feeds import CLAIMS, POLICIES
from policylake.plans.orphans import retry_orphans
from policylake.plans.queries import check_feeds_in_sql
from policylake.plans.reconcile import diff_snapshots, snapshot_tables
from policylake.plans.validated import (
    Audit,
    merge_claims,
    merge_policies,
    policies_by_arrival,
)
from policylake.sources.dataset import read_table
from tests.awkward import write_dataset
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_claim_row,
    append_raw_batch,
    merge,
    policy,
    create_raw_policies_df,
    values,
)
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    settings,
    count_shuffled_rows,
)


def test_invalid_update_is_quarantined_with_raw_values(warehouse):
    merge(warehouse, "first", [policy("P1", email="a@example.com")])
    update = policy("P1", DAY_2, email="a@example", annual_premium="$5")
    merge(warehouse, "second", [update, update])
    assert values(warehouse.table("validated.policies").read(), "email") == [
        "a@example.com"
    ]
    quarantined = warehouse.log("quarantine.policies").read()
    assert (
        values(quarantined, "annual_premium", "failed_rules")
        == [("$5", "email,premium")] * 2
    )


def test_rejected_claim_is_quarantined_with_full_payload(warehouse):
    orphan = make_claim_row("C1", "P9", total_paid=-1, notes={"unknown": "key"})
    merge(warehouse, "first", [policy("P1")], [orphan, make_claim_row("C2")])
    quarantined = warehouse.log("quarantine.claims").read()
    assert values(quarantined, "raw_data", "failed_rules") == [
        (orphan["raw_data"], "policy,amounts")
    ]
    assert values(warehouse.table("validated.claims").read(), "claim_id") == ["C2"]


def test_sql_policy_check_matches_merge_validation(spark, awkward_dir):
    sql_checks.register_policy_check(spark)
    checked_df = feeds.apply_policy_rules(
        read_table(spark, awkward_dir, "policies_raw")
    )
    results = checked_df.select("received.*", "failed_rules").selectExpr(
        "failed_rules = '' AS merged",
        "is_valid_policy(policy_number, customer_id, email, ssn, annual_premium,"
        " effective_date, expiration_date) AS in_sql",
    )
    assert set(values(results, "merged", "in_sql")) == {(True, True), (False, False)}


def test_sql_claim_check_requires_matching_policy(spark):
    spark.sql("SELECT 'P1' AS policy_number").createOrReplaceTempView("one_policy")
    sql_checks.register_claim_check(spark, "one_policy")
    results = spark.sql("""
        SELECT policy_number, paid,
            is_valid_claim('C1', policy_number, 'U1', '1/2/2026', '2026-01-03', '1,000', paid) AS ok
        FROM VALUES ('P1', '0'), ('P1', 'n/a'), ('P2', '0'), (NULL, '0') AS t(policy_number, paid)
    """)
    assert values(results.filter("ok"), "policy_number", "paid") == [("P1", "0")]
    assert results.filter("NOT ok").count() == 3


def test_sql_checks_deduplicate_policy_lookups(spark, tmp_path):
    claims = [make_claim_row(f"C{n}", f"P{n % 3}") for n in range(3000)]
    tables = {"claims_raw": claims, "policy_book": [{"policy_number": "P1"}]}
    with settings(spark, NO_BROADCAST):
        counts = check_feeds_in_sql(spark, write_dataset(tmp_path, tables))
        assert counts.collect() == [("claims", "claims.json", 3000, 1000)]
        assert count_shuffled_rows(counts) < 20


def test_replayed_load_is_logged_once(warehouse):
    first_batch = [policy("P1"), policy("P1"), policy(None)]
    merge(warehouse, "first", first_batch, audit=Audit.CHANGES)
    second_batch = [*first_batch, policy("P1", DAY_2, annual_premium="7")]
    merge(warehouse, "second", second_batch, audit=Audit.CHANGES)
    changes = values(
        warehouse.log(POLICIES.change_log).read(), "change_type", "old_annual_premium"
    )
    assert changes == [("INSERT", None), ("UPDATE", 100)]
    count_columns = (
        "rows_read",
        "rejected_rows",
        "superseded_rows",
        "inserted_rows",
        "updated_rows",
    )
    audit_rows = values(trail.read_audit_log(warehouse), "batch_id", *count_columns)
    assert audit_rows == [(1, 3, 1, 1, 1, 0), (2, 1, 0, 0, 0, 1)]


def test_audit_log_includes_new_file_with_same_load_timestamp(warehouse):
    merge(warehouse, "first", [policy("P1", DAY_1)], audit=Audit.COUNTS)
    merge(
        warehouse,
        "second",
        [policy("P1", DAY_1, file_name="more.csv")],
        audit=Audit.COUNTS,
    )
    audit_df = trail.read_audit_log(warehouse)
    assert values(audit_df, "batch_id", "inserted_rows", "updated_rows") == [
        (1, 1, 0),
        (2, 0, 1),
    ]
    assert not warehouse.log(POLICIES.change_log).batches()


def test_change_log_includes_new_file_with_same_load_timestamp(warehouse):
    merge(warehouse, "first", [policy("P1")], audit=Audit.CHANGES)
    correction = policy("P1", file_name="more.csv", annual_premium="7")
    merge(warehouse, "second", [correction], audit=Audit.CHANGES)
    changes = values(
        warehouse.log(POLICIES.change_log).read(), "change_type", "annual_premium"
    )
    assert changes == [("INSERT", 100), ("UPDATE", 7)]


def test_merge_retry_logs_inserts_after_post_upsert_failure(
    spark, warehouse, monkeypatch
):
    raw_df = create_raw_policies_df(spark, policy("P1"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(trail, "log_counts", lambda *_: 1 / 0)
        merge_policies(warehouse, raw_df, "only", Audit.CHANGES)
    merge_policies(warehouse, raw_df, "only", Audit.CHANGES)
    assert warehouse.table("validated.policies").version() == 1
    assert values(trail.read_audit_log(warehouse), "inserted_rows", "updated_rows") == [
        (1, 0)
    ]
    assert values(warehouse.log(POLICIES.change_log).read(), "change_type") == [
        "INSERT"
    ]


def test_record_hashes_distinguish_nulls_empty_strings_and_column_boundaries(spark):
    names = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "abc"),
        ("", "abc"),
        ("null", "abc"),
        ("abc", None),
    ]
    raw_df = create_raw_policies_df(
        spark, *(policy("P1", first_name=a, last_name=b) for a, b in names)
    )
    assert len(set(values(trail.with_record_hashes(raw_df), "record_hash"))) == len(
        names
    )


def test_snapshot_diff_detects_added_and_changed_rows(warehouse):
    merge(warehouse, "first", [policy("P1"), policy("P2"), policy("P4", city="x")])
    before = snapshot_tables(warehouse, ["validated"])
    second_batch = [
        policy("P1"),
        policy("P2", zip="1"),
        policy("P3"),
        policy("P4", state="x"),
    ]
    merge(warehouse, "second", second_batch)
    diff_df = diff_snapshots(before, snapshot_tables(warehouse, ["validated"]))
    assert values(
        diff_df, "table_name", "rows_before", "rows_after", "changed_rows"
    ) == [
        ("claims", 0, 0, 0),
        ("policies", 3, 4, 3),
    ]


def test_orphan_retry_matches_single_batch_load(warehouse, awkward_dir):
    warehouse.move_in(awkward_dir)
    raw_df = warehouse.log(CLAIMS.raw_table).read()
    merge_claims(warehouse, raw_df, "arrived", known=policies_by_arrival)
    outcomes = values(retry_orphans(warehouse, "first"), "outcome")
    assert set(outcomes) == {"RECOVERED", "SUPERSEDED", "WAITING"}
    assert_matches_sql(
        warehouse.table("validated.claims").read(), "load_claims", awkward_dir
    )


def test_quarantined_documents_are_parsed_once_across_retries(warehouse, monkeypatch):
    parsed = []

    def typed_claims_spy(raw_df):
        parsed.extend(values(raw_df, "raw_data"))
        return feeds.typed_claims(raw_df)

    monkeypatch.setattr(orphans, "typed_claims", typed_claims_spy)
    orphan_claims = [
        make_claim_row("C1", "P1"),
        make_claim_row("C2", "P2"),
        make_claim_row("C3", "P3"),
    ]
    merge(warehouse, "first", claims=orphan_claims[:2])
    append_raw_batch(warehouse, "late", [policy("P1", DAY_3)])
    assert values(retry_orphans(warehouse, "one"), "outcome") == [
        "RECOVERED",
        "WAITING",
    ]
    merge(warehouse, "second", claims=orphan_claims[2:])
    assert values(retry_orphans(warehouse, "two"), "claim_id") == ["C2", "C3"]
    assert parsed == [row["raw_data"] for row in orphan_claims]


def test_orphan_retry_distributes_hot_policy_key_across_tasks(spark, warehouse):
    orphan_claims = [
        make_claim_row("C0", "P0") if n % 3 == 0 else make_claim_row(f"C{n}", f"P{n}")
        for n in range(9000)
    ]
    merge(warehouse, "early", claims=orphan_claims)
    append_raw_batch(warehouse, "late", [policy("P0", DAY_3)])
    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        outcomes = retry_orphans(warehouse, "retry")
    counts = dict(outcomes.groupBy("outcome").count().collect())
    assert counts == {"RECOVERED": 3000, "WAITING": 6000}
    assert (
        max(values(outcomes.groupBy(col("_metadata.file_name")).count(), "count"))
        < 9000 / 4
    )


def test_orphan_claim_is_retried_until_policy_arrives(warehouse):
    merge(warehouse, "early", claims=[make_claim_row("C1")])
    assert values(retry_orphans(warehouse, "first"), "outcome") == ["WAITING"]
    append_raw_batch(warehouse, "late", [policy("P1", DAY_3)])
    outcomes = retry_orphans(warehouse, "second")
    assert values(outcomes, "outcome", "policy_known_at") == [("RECOVERED", DAY_3)]
    assert retry_orphans(warehouse, "third").isEmpty()
    assert values(warehouse.table("validated.claims").read(), "claim_id") == ["C1"]

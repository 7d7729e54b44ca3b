"""Shuffle volume tests: loads may shuffle keys, but shuffle full rows only when necessary."""

import pytest
from pyspark.sql.functions import col

from policylake.operators.places import (
    at_places,
    exclude_row_positions,
    get_latest_row_positions,
    placed,
)
from policylake.plans.feeds import FEEDS, parsed_claims
from policylake.plans.reconcile import diff_snapshots, snapshot_tables
from policylake.plans.validated import Audit, merge_claims, merge_policies
from policylake.plans.withdrawal import withdraw_day
from policylake.sources.dataset import read_table
from policylake.sources.tables import KeyedTable
from policylake.sources.warehouse import create_scratch_warehouse
from tests.rows import (
    LARGE_TEXT_BYTES,
    DAY_2,
    make_incompressible_text,
    make_claim_row,
    append_raw_batch,
    merge,
    policy,
    create_raw_claims_df,
    values,
)
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    settings,
    measure_shuffle_bytes,
)


@pytest.fixture(autouse=True)
def planned_as_if_large(spark):
    with settings(spark, NO_BROADCAST):
        yield


def test_row_positions_identify_rows_across_files(spark):
    df = placed(spark.range(0, 500, 1, 3))
    selected_df = df.filter(col("id") % 7 == 0)
    assert set(values(at_places(df, selected_df), "id")) == set(range(0, 500, 7))
    assert set(values(exclude_row_positions(df, selected_df), "id")) == {
        n for n in range(500) if n % 7
    }


def test_read_in_place_matches_read_for_every_version(warehouse):
    table = warehouse.table("validated.policies")
    for batch_num in range(1, 5):
        merge(
            warehouse,
            f"load-{batch_num}",
            [policy(f"P{n}", zip=str(batch_num)) for n in (0, batch_num)],
        )
        if batch_num == 2:
            table.compact()
    for version in range(5):
        assert_same_rows(
            table.read_in_place(version).toArrow(), table.read(version).toArrow()
        )


def test_snapshot_diff_does_not_shuffle_unchanged_row_payloads(spark, warehouse):
    merge(
        warehouse,
        "first",
        [policy("P1", address=make_incompressible_text(1)), policy("P2")],
    )
    before = snapshot_tables(warehouse, ["validated"])
    merge(warehouse, "second", [policy("P2", DAY_2)])

    def compare_snapshots():
        diff_df = diff_snapshots(
            before, snapshot_tables(warehouse, ["validated"], KeyedTable.read_in_place)
        )
        assert ("policies", 2, 2, 1, 0) in diff_df.collect()

    assert 0 < measure_shuffle_bytes(spark, compare_snapshots) < LARGE_TEXT_BYTES / 2


def test_rollback_does_not_shuffle_retained_rows(spark, warehouse):
    retained_policies = [
        policy("P1", address=make_incompressible_text(1)),
        policy("P2"),
    ]
    for batch, policies in (
        ("good", retained_policies),
        ("bad", [policy("P3", DAY_2)]),
    ):
        append_raw_batch(warehouse, batch, policies)
        merge(warehouse, batch, policies)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: withdraw_day(warehouse, DAY_2.date(), DAY_2)
    )
    assert shuffle_bytes < LARGE_TEXT_BYTES / 2
    assert values(warehouse.table("validated.policies").read(), "policy_number") == [
        "P1",
        "P2",
    ]


def test_staged_claim_documents_are_compressed(spark):
    raw_row = make_claim_row("C1", notes=make_incompressible_text(1))
    parsed_df = parsed_claims(create_raw_claims_df(spark, raw_row))
    assert values(parsed_df, "received.raw_data") == [raw_row["raw_data"]]
    assert sum(values(parsed_df, "_metadata.file_size")) < 0.7 * LARGE_TEXT_BYTES


def test_merge_does_not_shuffle_latest_or_superseded_rows(spark, warehouse):
    policies = [
        policy("P1", address=make_incompressible_text(1)),
        policy("P1", DAY_2, address=make_incompressible_text(2)),
    ]
    append_raw_batch(
        warehouse,
        "first",
        policies,
        [make_claim_row("C1", claim_type=make_incompressible_text(3))],
    )

    def merge_feeds():
        merge_policies(
            warehouse, warehouse.log("raw.policies_raw").read(), "first", Audit.COUNTS
        )
        merge_claims(
            warehouse, warehouse.log("raw.claims_raw").read(), "first", Audit.COUNTS
        )

    assert measure_shuffle_bytes(spark, merge_feeds) < LARGE_TEXT_BYTES / 2
    assert values(warehouse.table("validated.policies").read(), "address") == [
        make_incompressible_text(2)
    ]
    assert values(warehouse.table("validated.claims").read(), "claim_type") == [
        make_incompressible_text(3)
    ]


def test_key_is_ambiguous_only_when_latest_rows_tie(spark):
    rows = [("a", 1), ("a", 1), ("a", 2), ("b", 1), ("b", 2), ("b", 2), ("c", None)]
    rows += [(None, None), (None, None)]
    indexed_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    df = placed(spark.createDataFrame(indexed_rows, "id int, key string, turn int"))
    latest_positions, tied_positions = get_latest_row_positions(df, ["key"], ["turn"])
    assert values(at_places(df, latest_positions), "id") == [2, 6]
    assert values(at_places(df, tied_positions), "id") == [3, 4, 5, 7, 8]


def test_merge_results_match_with_and_without_broadcast(spark, awkward_dir):
    def build_warehouse():
        warehouse = create_scratch_warehouse(spark, awkward_dir)
        for merge_fn, table in (
            (merge_policies, "policies_raw"),
            (merge_claims, "claims_raw"),
        ):
            merge_fn(
                warehouse,
                read_table(spark, awkward_dir, table),
                "pending",
                Audit.CHANGES,
            )
        return warehouse

    without_broadcast = build_warehouse()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        with_broadcast = build_warehouse()
    for feed in FEEDS:
        for name in (
            feed.validated_table,
            feed.quarantine,
            feed.load_log,
            feed.change_log,
        ):
            assert_same_rows(
                *(
                    result.any_table(name).read().toArrow()
                    for result in (without_broadcast, with_broadcast)
                )
            )


def test_merge_distinguishes_rows_from_join_fan_out(spark, warehouse):
    append_raw_batch(warehouse, "first", [policy("P1")])
    premiums = spark.range(3).selectExpr("string(id) AS annual_premium")
    raw_df = (
        warehouse.log("raw.policies_raw")
        .read()
        .drop("annual_premium")
        .crossJoin(premiums)
    )
    merge_policies(warehouse, raw_df, "first")
    assert values(warehouse.table("validated.policies").read(), "annual_premium") == [2]
    assert values(warehouse.log("quarantine.policies").read(), "annual_premium") == [
        "0"
    ]

"""Test streaming tasks across restarts, crashes and idle periods."""

import time
from datetime import date, timedelta
from pathlib import Path

from policylake.filesystem import FileSystem
from policylake.functions.times import utc_now
from policylake.plans.feeds import CLAIMS, FEEDS, POLICIES
from policylake.plans.star import StoredStar
from policylake.plans.trail import read_audit_log
from policylake.plans.validated import Audit
from policylake.reports import kpis
from policylake.scratch import get_process_folder
from policylake.streaming import backlog, monitors
from policylake.streaming.loads import claim_task, create_curated_task, policy_task
from policylake.streaming.task import Task
from policylake.workflow.continuous import create_load_tasks, running
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_claim_row,
    append_raw_batch,
    policy,
    values,
)

ALTON = {"state": "tx", "city": "Alton"}
BRY = {"state": "TX", "city": "Bry"}


def run_with_crash_replay(warehouse, task):
    """Run a task, delete its last checkpoint commit, and rerun it to replay that micro-batch."""
    task.drain()
    commits_dir = Path(warehouse.path(f"checkpoints.{task.name}")) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    task.drain()


def test_default_trigger_intervals(warehouse):
    intervals = {
        task.name: task.interval / timedelta(minutes=1)
        for task in create_load_tasks(warehouse)
    }
    assert intervals == {"policies": 5, "claims": 1, "curated": 1}


def test_running_tasks_propagate_each_batch_to_views(spark, warehouse):
    def wait_for_coverage(expected):
        deadline = time.monotonic() + 120
        while spark.table("kpi_claim_coverage").first() != expected:
            assert time.monotonic() < deadline and all(
                task.is_running for task in tasks
            )
            time.sleep(0.5)

    kpis.publish(StoredStar(warehouse))
    tasks = create_load_tasks(
        warehouse, utc_now, Audit.NONE, *[timedelta(seconds=0.5)] * 3
    )
    with running(warehouse, tasks):
        append_raw_batch(warehouse, "first", [policy("P1", policy_status="active")])
        wait_for_coverage((1, 0, 0))
        append_raw_batch(
            warehouse, "second", claims=[make_claim_row("C1", loaded=DAY_2)]
        )
        wait_for_coverage((1, 1, 100))
    assert not any(task.is_running for task in tasks)


def test_micro_batch_cleans_up_scratch_data(spark, warehouse):
    append_raw_batch(warehouse, "first", [policy("P1")], [make_claim_row("C1")])
    scratch_dir = get_process_folder(spark)
    entries_before = FileSystem(spark, scratch_dir).names_in(scratch_dir)
    claim_task(warehouse, audit=Audit.COUNTS).drain()
    assert FileSystem(spark, scratch_dir).names_in(scratch_dir) == entries_before


def test_micro_batch_replay_is_idempotent(warehouse):
    append_raw_batch(warehouse, "first", [policy("P1"), policy(None)])
    run_with_crash_replay(warehouse, policy_task(warehouse, audit=Audit.CHANGES))
    assert warehouse.table("validated.policies").version() == 1
    assert warehouse.log("quarantine.policies").read().count() == 1
    assert values(read_audit_log(warehouse), "rows_read") == [2]


def test_rows_arriving_while_suspended_are_processed_on_resume(warehouse):
    task = policy_task(warehouse, audit=Audit.CHANGES)
    table = warehouse.table("validated.policies")
    append_raw_batch(warehouse, "first", [policy("P1")])
    task.resume()
    task.suspend()
    append_raw_batch(warehouse, "second", [policy("P2", DAY_2)])
    assert not task.is_running
    assert values(table.read(), "policy_number") == ["P1"]
    assert values(
        backlog.read_unconsumed_rows(warehouse, POLICIES), "policy_number"
    ) == ["P2"]
    task.resume()
    task.suspend()
    assert values(table.upserted_rows(), "policy_number", "version") == [
        ("P1", 1),
        ("P2", 2),
    ]
    assert backlog.read_unconsumed_rows(warehouse, POLICIES).isEmpty()


def test_backlog_tracks_task_progress_not_load_timestamps(warehouse, awkward_dir):
    warehouse.adopt(awkward_dir, [feed.raw_table for feed in FEEDS])
    append_raw_batch(warehouse, "first batch", [policy("P1")], [make_claim_row("C1")])
    assert backlog.read_unconsumed_rows(warehouse, POLICIES).count() == 671
    policy_task(warehouse).drain()
    assert backlog.read_unconsumed_rows(warehouse, POLICIES).isEmpty()
    assert backlog.read_unconsumed_rows(warehouse, CLAIMS).count() == 631
    append_raw_batch(warehouse, "same clock", [policy("P2")])
    claim_task(warehouse).drain()
    append_raw_batch(warehouse, "same clock", claims=[make_claim_row("C2")])
    assert values(
        backlog.read_unconsumed_rows(warehouse, POLICIES), "policy_number"
    ) == ["P2"]
    metrics = backlog.task_backlog(warehouse, CLAIMS).first()
    assert (metrics.pending_rows, metrics.consumed_rows) == (1, 631)


def test_task_with_continuous_input_can_be_suspended(warehouse):
    def append_next_batch(_df, batch_id):
        append_raw_batch(warehouse, batch_id, [policy("P1")])

    append_raw_batch(warehouse, "first", [policy("P1")])
    source = warehouse.log(POLICIES.raw_table).stream()
    task = Task(warehouse, "endless", source, append_next_batch, timedelta(0))
    task.resume()
    task.suspend()
    assert not task.is_running


def test_claim_merged_before_its_policy_gets_policy_key_backfilled(warehouse):
    claims = [make_claim_row("early", loaded=DAY_1), make_claim_row("C1", loaded=DAY_2)]
    append_raw_batch(warehouse, "first", [policy("P1", DAY_2)], claims)
    fact_table = warehouse.table("curated.fact_claim")
    claim_task(warehouse).drain()
    create_curated_task(warehouse).drain()
    assert values(fact_table.read(), "claim_fact_key", "claim_id", "policy_key") == [
        (1, "C1", None)
    ]
    policy_task(warehouse).drain()
    run_with_crash_replay(warehouse, create_curated_task(warehouse))
    assert values(fact_table.read(), "claim_fact_key", "claim_id", "policy_key") == [
        (1, "C1", 1)
    ]

    append_raw_batch(warehouse, "only rejects", [policy(None, DAY_3)])
    policy_task(warehouse).drain()
    create_curated_task(warehouse).drain()
    assert fact_table.version() == 2


def test_retry_recovers_early_arriving_claim_once(warehouse):
    task = claim_task(warehouse, retry=True)
    append_raw_batch(warehouse, "first", claims=[make_claim_row("early")])
    task.drain()
    append_raw_batch(
        warehouse, "second", [policy("P1", DAY_2)], [make_claim_row("C1", loaded=DAY_2)]
    )
    run_with_crash_replay(warehouse, task)
    upserted_df = warehouse.table("validated.claims").upserted_rows()
    assert values(upserted_df, "claim_id") == ["C1", "early"]


def test_policy_only_batch_triggers_retry_of_early_arriving_claim(warehouse):
    append_raw_batch(warehouse, "first", claims=[make_claim_row("early")])
    claim_task(warehouse).drain()
    append_raw_batch(warehouse, "second", [policy("P1", DAY_2)])
    claim_task(warehouse, retry=True).drain()
    assert values(warehouse.table("validated.claims").read(), "claim_id") == ["early"]


def test_change_log_can_be_read_as_stream(warehouse, tmp_path):
    append_raw_batch(warehouse, "first", [policy("P1"), policy("P1", DAY_2)])
    policy_task(warehouse, audit=Audit.CHANGES).drain()
    output_path = str(tmp_path / "copy")
    writer = (
        warehouse.log(POLICIES.change_log)
        .stream()
        .writeStream.trigger(availableNow=True)
    )
    writer.start(
        output_path, checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    changes_df = warehouse.spark.read.parquet(output_path)
    assert values(changes_df, "change_type", "data_changed") == [
        ("INSERT", True),
        ("UPDATE", False),
    ]


def test_claim_notices_are_deduplicated_across_restarts(warehouse):
    append_raw_batch(
        warehouse, "first", claims=[make_claim_row("C1"), make_claim_row("C1")]
    )
    monitors.claim_notices(warehouse).task.drain()
    append_raw_batch(
        warehouse, "second", claims=[make_claim_row("C1"), make_claim_row("C2")]
    )
    run_with_crash_replay(warehouse, monitors.claim_notices(warehouse).task)
    append_raw_batch(
        warehouse, "third", claims=[make_claim_row("C2"), make_claim_row("C3")]
    )
    task, report = monitors.claim_notices(warehouse)
    task.drain()
    assert report.read().collect() == [(date(2026, 1, 1), None, 3)]


def test_reject_counts_survive_restarts_and_include_late_rows(warehouse):
    append_raw_batch(
        warehouse,
        "first",
        [policy("P1", DAY_1), policy("P2", DAY_1 + timedelta(days=400))],
    )
    run_with_crash_replay(warehouse, monitors.reject_rates(warehouse).task)
    append_raw_batch(warehouse, "late", [policy(None, DAY_2)])
    task, report = monitors.reject_rates(warehouse)
    task.drain()
    assert (
        values(report.read(), "rows_read", "rejected_rows")
        == [(1, 0)] * 4 + [(2, 1)] * 4
    )


def test_claims_awaiting_policy_survive_restarts(warehouse):
    append_raw_batch(
        warehouse,
        "first",
        claims=[make_claim_row("C1", "P1"), make_claim_row("C2", "P2")],
    )
    monitors.claims_awaiting_policy(warehouse).task.drain()
    deadline = DAY_1 + timedelta(days=14)
    after_deadline = deadline + timedelta.resolution
    append_raw_batch(
        warehouse, "second", [policy("P1", deadline), policy("P2", after_deadline)]
    )
    task, report = monitors.claims_awaiting_policy(warehouse)
    run_with_crash_replay(warehouse, task)
    assert values(report.read(), "claim_id", "outcome", "matched_at") == [
        ("C1", "WAITED", deadline),
        ("C2", "UNMATCHED", None),
    ]


def test_severity_updates_when_claim_changes_city_or_reopens(warehouse):
    batches = {
        "first": [
            make_claim_row("C1", status="closed", address=ALTON),
            make_claim_row("C2", status="PAID", address=ALTON),
        ],
        "second": [
            make_claim_row("C1", status="closed", address=BRY, total_incurred=7),
            make_claim_row("C2", address=ALTON),
        ],
    }
    for batch_id, claims in batches.items():
        append_raw_batch(warehouse, batch_id, [policy("P1")], claims)
        claim_task(warehouse).drain()
        task, report = monitors.claim_severity(warehouse)
        run_with_crash_replay(warehouse, task)
    city_totals = values(report.read(), "city", "closed_claims", "incurred")
    assert city_totals == [("Alton", 0, 0), ("Bry", 1, 7)]

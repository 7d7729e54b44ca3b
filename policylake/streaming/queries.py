"""The incremental jobs, each run over a dataset's raw history until its stream is drained."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, zeroifnull

from policylake.functions.aggregates import sum_money
from policylake.functions.ratios import percentage, ratio
from policylake.functions.times import timestamp_literal
from policylake.operators.merge import union_by_name
from policylake.plans.feeds import CLAIMS, FEEDS, POLICIES, Feed
from policylake.plans.star import StoredStar, join_dimensions
from policylake.plans.validated import Audit
from policylake.session import run_together
from policylake.sources.dataset import RUN_CLOCK, read_claim_documents, read_table
from policylake.sources.tables import KeyedTable
from policylake.sources.warehouse import SEED_DATA, Warehouse, create_scratch_warehouse
from policylake.streaming import backlog, monitors
from policylake.streaming.loads import claim_task, create_curated_task, policy_task
from policylake.streaming.replay import Wave, replay, stage_waves

# The feed cursor position for the backlog queries, and the time at which the loads are suspended.
CURSOR_TIMESTAMP = datetime(2026, 1, 1)
SUSPENDED_AT = datetime(2025, 11, 1)


def _raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_table(spark, data_dir, SEED_DATA[feed.raw_table])


def _stage_feed_waves(
    warehouse: Warehouse,
    data_dir: str,
    *feeds: Feed,
    cuts: Sequence[datetime] | None = None,
) -> list[Wave]:
    history = {feed.raw_table: _raw(warehouse.spark, data_dir, feed) for feed in feeds}
    if CLAIMS in feeds:
        history[CLAIMS.raw_table] = read_claim_documents(warehouse.spark, data_dir)
    return stage_waves(warehouse, history, cuts)


def stream_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated policies after merging the raw rows in arrival order."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay(_stage_feed_waves(warehouse, data_dir, POLICIES), policy_task(warehouse))
    return warehouse.table(POLICIES.validated_table).read()


def stream_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims validated against the policies known when each document arrived."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay(_stage_feed_waves(warehouse, data_dir, *FEEDS), claim_task(warehouse))
    return warehouse.table(CLAIMS.validated_table).read()


def resume_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both loads before a pause, after it, and again with no new data; report each run.

    Each run starts new streaming queries that recover their progress solely from checkpoints.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    audit_tables = [warehouse.table(feed.load_log) for feed in FEEDS]
    before_pause, during_pause = _stage_feed_waves(
        warehouse, data_dir, *FEEDS, cuts=[SUSPENDED_AT]
    )

    def run_loads(run_no: int) -> DataFrame:
        versions_before = [table.version() for table in audit_tables]
        tasks = [
            create_task(warehouse, audit=Audit.COUNTS)
            for create_task in (policy_task, claim_task)
        ]
        run_together(spark, *(task.drain for task in tasks))
        audit_df = union_by_name(
            map(KeyedTable.upserted_rows, audit_tables, versions_before)
        )
        return union_by_name(
            _build_run_report(warehouse, feed, run_no, audit_df) for feed in FEEDS
        )

    before_pause.arrive()
    first_run_df = run_loads(1)
    during_pause.arrive()
    return union_by_name([first_run_df, run_loads(2), run_loads(3)])


def _build_run_report(
    warehouse: Warehouse, feed: Feed, run_no: int, audit_df: DataFrame
) -> DataFrame:
    """Return one row with a feed's audited input row count and its table totals after a run."""
    loads_df = audit_df.filter(col("feed") == feed.name).select("rows_read")
    validated_df = (
        warehouse.table(feed.validated_table).read().select(feed.key, feed.amount)
    )
    return union_by_name([loads_df, validated_df]).agg(
        lit(feed.name).alias("feed"),
        lit(run_no).alias("run_no"),
        zeroifnull(F.sum("rows_read")).alias("rows_read"),
        count(feed.key).alias("table_rows"),
        sum_money(feed.amount).alias("amount_total"),
    )


def pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw feed has rows past its cursor, and the size of that backlog."""
    return union_by_name(
        backlog.summarize_backlog(
            feed, backlog.pending_rows(_raw(spark, data_dir, feed), CURSOR_TIMESTAMP)
        )
        for feed in FEEDS
    )


def report_task_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report both tasks' backlog at five points, with each feed's last file arriving separately.

    The backlog is measured after the first rows arrive, after each task has drained them, after the
    last files arrive, and after both tasks have drained those.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    tasks = (policy_task(warehouse), claim_task(warehouse))
    batches_by_feed = {
        feed: _split_last_file(_raw(spark, data_dir, feed)) for feed in FEEDS
    }

    def append_batch(batch: str) -> None:
        for feed, batch_dfs in batches_by_feed.items():
            warehouse.log(feed.raw_table).append(batch_dfs[batch], batch)

    steps = [
        partial(append_batch, "earlier"),
        *(task.drain for task in tasks),
        partial(append_batch, "last"),
        partial(run_together, spark, *(task.drain for task in tasks)),
    ]
    check_dfs = []
    for check_no, step in enumerate(steps, start=1):
        step()
        backlog_dfs = run_together(
            spark, *(partial(backlog.task_backlog, warehouse, feed) for feed in FEEDS)
        )
        check_dfs += [df.withColumn("check_no", lit(check_no)) for df in backlog_dfs]
    backlog_cols = ("has_data", "pending_rows", "pending_files", "oldest_pending")
    return union_by_name(check_dfs).select(
        "feed", "check_no", *backlog_cols, "consumed_rows"
    )


def _split_last_file(raw_df: DataFrame) -> dict[str, DataFrame]:
    last_file_df = raw_df.agg(
        F.max(struct("load_timestamp", "file_name")).alias("last")
    )
    loaded_at, file_name = last_file_df.select("last.*").first()
    is_last = (col("load_timestamp") == timestamp_literal(loaded_at)) & (
        col("file_name") == file_name
    )
    return {"earlier": raw_df.filter(~is_last), "last": raw_df.filter(is_last)}


def preview_pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent raw policy rows past the cursor."""
    return backlog.preview(
        backlog.pending_rows(_raw(spark, data_dir, POLICIES), CURSOR_TIMESTAMP)
    )


def preview_pending_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent raw claim documents past the cursor."""
    return backlog.preview(
        backlog.pending_rows(_raw(spark, data_dir, CLAIMS), CURSOR_TIMESTAMP)
    )


def pending_validated_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both merges and return the net inserts and updates pending for the star schema."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.adopt(data_dir)
    run_together(spark, policy_task(warehouse).drain, claim_task(warehouse).drain)
    return union_by_name(
        backlog.get_pending_star_changes(warehouse, feed) for feed in FEEDS
    )


def stream_claim_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct newly reported claims per day and channel, including late arrivals."""
    warehouse = create_scratch_warehouse(spark)
    task, report = monitors.claim_notices(warehouse)
    replay(_stage_feed_waves(warehouse, data_dir, CLAIMS), task)
    return report.read()


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy row rejection rate per region over sliding four-week windows."""
    warehouse = create_scratch_warehouse(spark)
    task, report = monitors.reject_rates(warehouse)
    replay(_stage_feed_waves(warehouse, data_dir, POLICIES), task)
    return report.read().withColumn(
        "reject_pct", percentage("rejected_rows", "rows_read")
    )


def stream_claims_awaiting_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which claims on new policies were on time, waited up to 14 days, or are unmatched."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    task, report = monitors.claims_awaiting_policy(warehouse)
    replay(_stage_feed_waves(warehouse, data_dir, *FEEDS), task)
    return report.read()


def stream_claim_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean closed-claim severity per city, updated as claims close, change and reopen."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    severity_task, report = monitors.claim_severity(warehouse)
    replay(
        _stage_feed_waves(warehouse, data_dir, *FEEDS),
        claim_task(warehouse),
        severity_task,
    )
    severity_task.drain()
    avg_severity = ratio("incurred", "closed_claims").alias("avg_closed_claim_severity")
    return (
        report.read()
        .filter("closed_claims > 0")
        .select("state", "city", "closed_claims", avg_severity)
    )

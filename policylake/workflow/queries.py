"""Entry points that run the one-off and continuous workflows on a dataset directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from policylake.ingest.staging import deliver_staged_files
from policylake.plans.feeds import FEEDS
from policylake.plans.reconcile import summarize_table_growth, snapshot_tables
from policylake.session import run_together
from policylake.sources.dataset import RUN_CLOCK
from policylake.sources.warehouse import create_scratch_warehouse
from policylake.workflow.continuous import create_load_tasks, running
from policylake.workflow.end_to_end import run_pipeline


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the staged files and all raw rows through every layer and return agent results."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.adopt(data_dir)
    delivery_jobs = (
        partial(deliver_staged_files, spark, data_dir, feed) for feed in FEEDS
    )
    policy_folder, claim_folder = run_together(spark, *delivery_jobs)
    return run_pipeline(warehouse, policy_folder, claim_folder, RUN_CLOCK)


def run_scheduled_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three loads concurrently on their trigger intervals until the backlog is cleared.

    A task triggers as soon as it is resumed, so the curated task starts only after the other two
    have produced its input. This avoids waiting for its next trigger. Returns the growth of each
    validated and curated table.
    """
    warehouse = create_scratch_warehouse(spark)
    warehouse.adopt(data_dir)
    initial_snapshot = snapshot_tables(warehouse)
    policy_task, claim_task, curated_task = create_load_tasks(
        warehouse, lambda: RUN_CLOCK
    )
    with running(warehouse, [policy_task, claim_task]):
        policy_task.wait_until_idle()
        claim_task.wait_until_idle()
        with running(warehouse, [curated_task]):
            curated_task.wait_until_idle()
    return summarize_table_growth(initial_snapshot, snapshot_tables(warehouse))

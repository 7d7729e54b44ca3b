"""Run the pipeline once, from the delivery folders to the published reports."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from policylake.ingest.landing import land_folder
from policylake.plans.feeds import CLAIMS, POLICIES
from policylake.plans.refresh import update_star
from policylake.plans.star import StoredStar
from policylake.plans.validated import Audit, policies_validated
from policylake.reports import kpis
from policylake.reports.premiums import compute_agent_results
from policylake.session import in_background, run_together
from policylake.sources.warehouse import Warehouse
from policylake.streaming.loads import claim_task, policy_task


def run_pipeline(
    warehouse: Warehouse,
    policy_folder: str,
    claim_folder: str,
    run_timestamp: datetime,
    strict: bool = False,
    audit: Audit = Audit.COUNTS,
    incremental: bool = False,
) -> DataFrame:
    """Ingest new files, merge pending raw rows, update the star schema and publish the KPI views.

    Every step tracks its progress, so an interrupted run can be restarted safely, and a run with
    no new files is a no-op. Returns each agent's contact-data quality and claim cost.
    """
    run_together(
        warehouse.spark,
        partial(land_folder, warehouse, POLICIES, policy_folder, run_timestamp, strict),
        partial(land_folder, warehouse, CLAIMS, claim_folder, run_timestamp, strict),
    )
    # Parse claims concurrently with the policy merge, but validate them only after it succeeds.
    with in_background(warehouse.spark, policy_task(warehouse, audit=audit).drain) as (
        merge_future,
    ):

        def wait_for_merged_policies(_: Warehouse) -> DataFrame:
            merge_future.result()
            return policies_validated(warehouse)

        claim_task(
            warehouse, audit=audit, known_policies=wait_for_merged_policies
        ).drain()
        merge_future.result()
    update_star(warehouse, run_timestamp, incremental)
    star = StoredStar(warehouse)
    kpis.publish(star)
    return compute_agent_results(star)

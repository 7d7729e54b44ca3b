"""Run the load tasks concurrently, as in production."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta

from policylake.functions.times import utc_now
from policylake.plans.star import StoredStar
from policylake.plans.validated import Audit
from policylake.reports import kpis
from policylake.session import run_together
from policylake.sources.warehouse import Warehouse
from policylake.streaming import loads
from policylake.streaming.task import Task


def create_load_tasks(
    warehouse: Warehouse,
    clock: Callable[[], datetime] = utc_now,
    audit: Audit = Audit.COUNTS,
    policy_interval: timedelta = loads.POLICY_INTERVAL,
    claim_interval: timedelta = loads.CLAIM_INTERVAL,
    curated_interval: timedelta = loads.CURATED_INTERVAL,
    retry: bool = False,
    incremental: bool = False,
) -> list[Task]:
    """Create the policy, claim and curated tasks. Each star schema refresh publishes KPI views."""

    def publish_kpis() -> None:
        kpis.publish(StoredStar(warehouse))

    return [
        loads.policy_task(warehouse, policy_interval, audit),
        loads.claim_task(warehouse, claim_interval, audit, retry=retry),
        loads.create_curated_task(
            warehouse, curated_interval, clock, publish_kpis, incremental
        ),
    ]


@contextmanager
def running(warehouse: Warehouse, tasks: Sequence[Task]) -> Iterator[None]:
    """Resume tasks on entry. On exit, even after an error, stop them after their current batch."""
    try:
        for task in tasks:
            task.resume()
        yield
    finally:
        run_together(warehouse.spark, *(task.suspend for task in tasks))

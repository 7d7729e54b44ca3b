"""Test how much scratch data the raw-to-validated load tasks write."""

import pytest

from policylake.filesystem import ScratchDirectory
from policylake.plans.validated import Audit
from policylake.streaming.loads import claim_task, policy_task
from tests.rows import (
    LARGE_TEXT_BYTES,
    make_incompressible_text,
    make_claim_row,
    append_raw_batch,
    policy,
    values,
)
from tests.support import NO_BROADCAST, settings


@pytest.fixture
def scratch_sizes(monkeypatch):
    """Record the size in bytes of each step's scratch directory just before cleanup."""
    sizes = []
    original_remove = ScratchDirectory.remove

    def measure_and_remove(scratch_dir):
        if scratch_dir.exists(scratch_dir.path):
            sizes.append(scratch_dir.size(scratch_dir.path))
        original_remove(scratch_dir)

    monkeypatch.setattr(ScratchDirectory, "remove", measure_and_remove)
    return sizes


def test_load_tasks_do_not_copy_large_micro_batch_to_scratch(
    spark, warehouse, scratch_sizes
):
    orphan_claim = make_claim_row("C2", "unknown", notes=make_incompressible_text(2))
    append_raw_batch(
        warehouse,
        "first",
        [policy("P1", address=make_incompressible_text(1))],
        [make_claim_row("C1"), orphan_claim],
    )
    with settings(spark, NO_BROADCAST):
        for create_task in (policy_task, claim_task):
            create_task(warehouse, audit=Audit.COUNTS).drain()
    assert 0 < sum(scratch_sizes) < LARGE_TEXT_BYTES / 4
    assert values(warehouse.table("validated.policies").read(), "address") == [
        make_incompressible_text(1)
    ]
    assert values(warehouse.table("validated.claims").read(), "claim_id") == ["C1"]
    quarantined_df = warehouse.log("quarantine.claims").read()
    assert values(quarantined_df, "raw_data", "failed_rules") == [
        (orphan_claim["raw_data"], "policy")
    ]

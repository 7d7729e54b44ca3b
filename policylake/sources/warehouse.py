"""The warehouse: all stored tables under one root directory, organized by layer."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import SparkSession

from policylake import schemas
from policylake.scratch import new_scratch_path
from policylake.session import run_together
from policylake.sources.dataset import read_table, table_path
from policylake.sources.tables import AppendTable, KeyedTable

APPEND_TABLES = {
    "raw.policies_raw": schemas.RAW_POLICIES,
    "raw.claims_raw": schemas.RAW_CLAIMS,
    "quarantine.malformed_lines": schemas.MALFORMED_LINES,
    "quarantine.policies": schemas.REJECTED_POLICIES,
    "quarantine.claims": schemas.REJECTED_CLAIMS,
    "quarantine.claim_retries": schemas.CLAIM_RETRIES,
    "audit.policies_changes": schemas.POLICY_CHANGES,
    "audit.claims_changes": schemas.CLAIM_CHANGES,
    "audit.withdrawals": schemas.WITHDRAWALS,
    "audit.hashed_policies": schemas.HASHED_POLICIES,
}
KEYED_TABLES = {
    "validated.policies": (schemas.POLICIES, ["policy_number"]),
    "validated.claims": (schemas.CLAIMS, ["claim_id"]),
    "curated.dim_customer": (schemas.DIM_CUSTOMER, ["customer_id"]),
    "curated.dim_agent": (schemas.DIM_AGENT, ["agent_id"]),
    "curated.dim_policy": (schemas.DIM_POLICY, ["policy_number"]),
    "curated.fact_policy": (schemas.FACT_POLICY, ["policy_number"]),
    "curated.fact_claim": (schemas.FACT_CLAIM, ["claim_id"]),
    "reporting.kpi_history": (schemas.KPI_HISTORY, ["snapshot_date"]),
    "security.user_region_map": (
        schemas.USER_REGION_MAP,
        ["user_name", "agency_region"],
    ),
    "security.user_roles": (schemas.USER_ROLES, ["user_name", "role_name"]),
    "quarantine.open_orphans": (schemas.OPEN_ORPHANS, ["quarantine_batch"]),
    "audit.policy_arrivals": (schemas.POLICY_ARRIVALS, ["policy_number"]),
    "audit.policies_loads": (schemas.LOAD_AUDIT, ["batch_id"]),
    "audit.claims_loads": (schemas.LOAD_AUDIT, ["batch_id"]),
    "audit.policies_files": (schemas.LANDED_FILES, ["location", "content_digest"]),
    "audit.claims_files": (schemas.LANDED_FILES, ["location", "content_digest"]),
}

# Maps each warehouse table to the dataset table that seeds it.
SEED_DATA = {
    "raw.policies_raw": "policies_raw",
    "raw.claims_raw": "claims_raw",
    "validated.policies": "policy_book",
    "validated.claims": "claim_book",
    "curated.dim_customer": "prior_dim_customer",
    "curated.dim_agent": "prior_dim_agent",
    "security.user_region_map": "user_region_map",
    "security.user_roles": "user_roles",
}
MERGE_TARGETS = tuple(
    name for name in SEED_DATA if name.startswith(("validated", "curated"))
)

# Raw rows are read in full and are expensive to parse. Small row groups split a file across tasks.
# They are also large and retained indefinitely, so they use stronger compression than the default.
RAW_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(4 * 1024 * 1024)}


class Warehouse:
    """Gives access to the stored tables by name, such as ``validated.policies``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def log(self, name: str) -> AppendTable:
        """Return the named table from ``APPEND_TABLES``."""
        options = RAW_WRITE_OPTIONS if name.startswith("raw.") else None
        return AppendTable(self.spark, self.path(name), APPEND_TABLES[name], options)

    def table(self, name: str) -> KeyedTable:
        """Return the named table from ``KEYED_TABLES``."""
        return KeyedTable(self.spark, self.path(name), *KEYED_TABLES[name])

    def any_table(self, name: str) -> AppendTable | KeyedTable:
        """Return the named table, whether keyed or append-only."""
        return self.table(name) if name in KEYED_TABLES else self.log(name)

    def create(self) -> None:
        """Create any missing tables as empty tables."""
        for name in APPEND_TABLES | KEYED_TABLES:
            self.any_table(name).create()

    def move_in(
        self, data_dir: str, table_names: Iterable[str] = tuple(SEED_DATA)
    ) -> None:
        """Seed the warehouse by copying a dataset's rows. This operation is idempotent."""
        seed_dfs = {
            name: read_table(self.spark, data_dir, SEED_DATA[name])
            for name in table_names
        }
        copy_jobs = (
            partial(self.any_table(name).open_with, df) for name, df in seed_dfs.items()
        )
        run_together(self.spark, *copy_jobs)

    def adopt(
        self, data_dir: str, table_names: Iterable[str] = tuple(SEED_DATA)
    ) -> None:
        """Like ``move_in``, but reference the dataset's tables in place instead of copying them."""
        for name in table_names:
            self.any_table(name).adopt(table_path(data_dir, SEED_DATA[name]))


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str | None = None
) -> Warehouse:
    """Create a process-scoped warehouse, optionally seeded with a dataset's merge targets."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    if data_dir is not None:
        warehouse.adopt(data_dir, MERGE_TARGETS)
    return warehouse

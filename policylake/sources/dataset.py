"""Readers for input datasets. A dataset is a folder with one Parquet table per job input."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from policylake import schemas
from policylake.operators.sizing import rebalance_scan

SCHEMAS = {
    "policy_stage": schemas.STAGED_LINES,
    "claim_stage": schemas.STAGED_LINES,
    "policies_raw": schemas.RAW_POLICIES,
    "claims_raw": schemas.RAW_CLAIMS,
    "policy_book": schemas.POLICIES,
    "claim_book": schemas.CLAIMS,
    "policy_cancellations": schemas.POLICY_CANCELLATIONS,
    "policy_renewals": schemas.POLICY_RENEWALS,
    "prior_dim_customer": schemas.DIM_CUSTOMER,
    "prior_dim_agent": schemas.DIM_AGENT,
    "user_region_map": schemas.USER_REGION_MAP,
    "user_roles": schemas.USER_ROLES,
}

# Fixed dates keep dataset queries reproducible: the as-of date through which the books are
# complete, and the run timestamp that jobs write to their output rows.
BOOK_DATE = date(2025, 7, 1)
RUN_CLOCK = datetime(2026, 3, 1)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a dataset."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_claim_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw claims table, rebalanced across all cores because parsing is expensive."""
    return rebalance_scan(read_table(spark, data_dir, "claims_raw"))

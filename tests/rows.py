"""Builders for synthetic raw rows that are valid unless a test overrides their fields."""

import json
import random
from datetime import datetime

from policylake import schemas
from policylake.plans.validated import Audit, merge_claims, merge_policies

DAY_1, DAY_2, DAY_3 = (datetime(2026, 1, day) for day in (1, 2, 3))
LARGE_TEXT_BYTES = 400_000


def make_incompressible_text(seed):
    """Return ``LARGE_TEXT_BYTES`` of random text that does not compress in a shuffle."""
    return random.Random(seed).randbytes(LARGE_TEXT_BYTES // 2).hex()


def policy(policy_number, loaded=DAY_1, **fields):
    return {
        "policy_number": policy_number,
        "customer_id": "U1",
        "agent_id": "A1",
        "effective_date": "2026-01-01",
        "expiration_date": "2027-01-01",
        "annual_premium": "100",
        "file_name": "policies.csv",
        "load_timestamp": loaded,
    } | fields


def document(claim_id, policy_number="P1", **fields):
    return json.dumps(
        {
            "claim_id": claim_id,
            "policy_number": policy_number,
            "customer_id": "U1",
            "incident_date": "2026-01-01",
            "fnol_datetime": "2026-01-01T09:00",
            "total_incurred": 10,
            "total_paid": 0,
        }
        | fields
    )


def make_claim_row(claim_id, policy_number="P1", loaded=DAY_1, **fields):
    claim_json = document(claim_id, policy_number, **fields)
    return {
        "raw_data": claim_json,
        "file_name": "claims.json",
        "load_timestamp": loaded,
    }


def create_raw_policies_df(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.RAW_POLICIES).coalesce(1)


def create_raw_claims_df(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.RAW_CLAIMS).coalesce(1)


def append_raw_batch(warehouse, batch, policies=(), claims=()):
    """Append rows to the raw tables to simulate file ingestion."""
    if policies:
        warehouse.log("raw.policies_raw").append(
            create_raw_policies_df(warehouse.spark, *policies), batch
        )
    if claims:
        warehouse.log("raw.claims_raw").append(
            create_raw_claims_df(warehouse.spark, *claims), batch
        )


def merge(warehouse, batch, policies=(), claims=(), audit=Audit.NONE):
    """Merge rows into the validated tables, policies first."""
    if policies:
        merge_policies(
            warehouse, create_raw_policies_df(warehouse.spark, *policies), batch, audit
        )
    if claims:
        merge_claims(
            warehouse, create_raw_claims_df(warehouse.spark, *claims), batch, audit
        )


def values(df, *columns):
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = df.select(*columns).collect()
    return sorted(
        (row[0] if len(columns) == 1 else tuple(row) for row in rows), key=repr
    )

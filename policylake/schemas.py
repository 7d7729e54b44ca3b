"""Explicit schemas for the stored tables. Schemas are never inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
LONG = LongType()
FLAG = IntegerType()
MONEY = DecimalType(12, 2)
MONEY_CHANGE = DecimalType(13, 2)
MONEY_TOTAL = DecimalType(22, 2)
PERCENT = DecimalType(5, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``base`` with the given columns appended."""
    return StructType(base.fields + schema(**columns).fields)


def _string_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, TEXT)


# Fields of an incoming policy record, in source file column order.
POLICY_FIELDS = (
    "policy_number",
    "customer_id",
    "first_name",
    "last_name",
    "ssn",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "zip",
    "policy_type",
    "effective_date",
    "expiration_date",
    "annual_premium",
    "payment_frequency",
    "renewal_flag",
    "policy_status",
    "marital_status",
    "agent_id",
    "agency_name",
    "agency_region",
)

# Subsets of the policy fields: policyholder attributes and coded values.
HOLDER_FIELDS = (
    "first_name",
    "last_name",
    "ssn",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "zip",
)
POLICY_CODES = (
    "policy_type",
    "payment_frequency",
    "renewal_flag",
    "policy_status",
    "marital_status",
)

_TERM_FIELDS = {"effective_date": DATE, "expiration_date": DATE}
_LANDING_FIELDS = {"file_name": TEXT, "load_timestamp": TIMESTAMP}
_LINEAGE_FIELDS = {"source_file": TEXT, "load_timestamp": TIMESTAMP}
_AUDIT_FIELDS = {"created_at": TIMESTAMP, "updated_at": TIMESTAMP}

# Raw layer
STAGED_LINES = schema(file_name=TEXT, line_no=LONG, line_text=TEXT)
RAW_POLICIES = schema(**_string_fields(*POLICY_FIELDS), **_LANDING_FIELDS)
RAW_CLAIMS = schema(raw_data=TEXT, **_LANDING_FIELDS)

# Validated layer
POLICIES = schema(
    **(_string_fields(*POLICY_FIELDS) | _TERM_FIELDS | {"annual_premium": MONEY}),
    **_LINEAGE_FIELDS,
)
CLAIMS = schema(
    **_string_fields("claim_id", "policy_number", "customer_id"),
    incident_date=DATE,
    fnol_datetime=TIMESTAMP,
    **_string_fields("claim_status", "report_channel"),
    total_incurred=MONEY,
    total_paid=MONEY,
    **_string_fields("city", "state", "zip", "claim_type"),
    **_LINEAGE_FIELDS,
)
POLICY_ARRIVALS = schema(policy_number=TEXT, known_since=TIMESTAMP)

# Policy notices (not validated)
_NOTICE_FIELDS = {"notice_id": LONG, "policy_number": TEXT}
POLICY_CANCELLATIONS = schema(
    **_NOTICE_FIELDS, cancellation_date=DATE, load_timestamp=TIMESTAMP
)
POLICY_RENEWALS = schema(
    **_NOTICE_FIELDS, prior_policy_number=TEXT, load_timestamp=TIMESTAMP
)

# Curated layer. Each table starts with its surrogate key, followed by its natural key.
DIM_CUSTOMER = schema(
    customer_key=LONG, **_string_fields("customer_id", *HOLDER_FIELDS), **_AUDIT_FIELDS
)
DIM_AGENT = schema(
    agent_key=LONG,
    **_string_fields("agent_id", "agency_name", "agency_region"),
    **_AUDIT_FIELDS,
)
DIM_POLICY = schema(
    policy_key=LONG,
    **_string_fields("policy_number", *POLICY_CODES),
    **_TERM_FIELDS,
    **_AUDIT_FIELDS,
)
POLICY_FLAGS = (
    "active_flag",
    "invalid_contact_flag",
    "premium_anomaly_flag",
    "invalid_term_flag",
)
POLICY_MEASURES = {
    "annual_premium": MONEY,
    **_TERM_FIELDS,
    **dict.fromkeys(POLICY_FLAGS, FLAG),
    **_LINEAGE_FIELDS,
}
FACT_POLICY = schema(
    policy_fact_key=LONG,
    policy_number=TEXT,
    customer_key=LONG,
    agent_key=LONG,
    policy_key=LONG,
    **POLICY_MEASURES,
)
CLAIM_MEASURES = {
    "claim_type": TEXT,
    "incident_date": DATE,
    "fnol_datetime": TIMESTAMP,
    **_string_fields("claim_status", "report_channel", "city", "state", "zip"),
    **dict.fromkeys(("total_incurred", "total_paid", "claim_severity"), MONEY),
    "closed_claim_flag": FLAG,
    **_LINEAGE_FIELDS,
}
FACT_CLAIM = schema(
    claim_fact_key=LONG,
    claim_id=TEXT,
    policy_number=TEXT,
    customer_key=LONG,
    policy_key=LONG,
    **CLAIM_MEASURES,
)

# Security layer
USER_REGION_MAP = schema(user_name=TEXT, agency_region=TEXT)
USER_ROLES = schema(user_name=TEXT, role_name=TEXT)

# Quarantine and audit trail
MALFORMED_LINES = schema(
    feed=TEXT, file_name=TEXT, line_no=LONG, line_text=TEXT, reason=TEXT
)
CLAIM_RETRIES = schema(
    claim_id=TEXT,
    policy_number=TEXT,
    **_LANDING_FIELDS,
    policy_known_at=TIMESTAMP,
    outcome=TEXT,
)
OPEN_ORPHANS = extend_schema(CLAIMS, quarantine_batch=TEXT)
LANDED_FILES = schema(
    **_string_fields("file_name", "content_digest", "location"),
    stamp=LONG,
    outcome=TEXT,
    landed_rows=LONG,
    malformed_lines=LONG,
    load_timestamp=TIMESTAMP,
)
WITHDRAWALS = schema(load_date=DATE, raw_rows=LONG, withdrawn_at=TIMESTAMP)
HASHED_POLICIES = extend_schema(RAW_POLICIES, batch_id=LONG, record_hash=TEXT)
LOAD_AUDIT = schema(
    feed=TEXT,
    batch_id=LONG,
    load_timestamp=TIMESTAMP,
    files_hash=LONG,
    files=LONG,
    rows_read=LONG,
    rejected_rows=LONG,
    superseded_rows=LONG,
    inserted_rows=LONG,
    updated_rows=LONG,
)
REJECTED_POLICIES = extend_schema(RAW_POLICIES, failed_rules=TEXT)
REJECTED_CLAIMS = extend_schema(RAW_CLAIMS, failed_rules=TEXT)
_CHANGE_FIELDS = {"change_type": TEXT, "data_changed": BooleanType()}
POLICY_CHANGES = extend_schema(
    POLICIES, **_CHANGE_FIELDS, old_annual_premium=MONEY, old_policy_status=TEXT
)
CLAIM_CHANGES = extend_schema(
    CLAIMS,
    **_CHANGE_FIELDS,
    old_claim_status=TEXT,
    old_total_incurred=MONEY,
    old_total_paid=MONEY,
)

# Stored reports
KPI_HISTORY = schema(
    snapshot_date=DATE,
    **_string_fields("view_name", "member", "city"),
    value=MONEY_TOTAL,
)
CLAIM_NOTICES = schema(notice_date=DATE, report_channel=TEXT, claim_count=LONG)
REJECT_COUNTS = schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    agency_region=TEXT,
    rows_read=LONG,
    rejected_rows=LONG,
)
CLAIM_MATCHES = schema(
    claim_id=TEXT,
    policy_number=TEXT,
    claim_seen_at=TIMESTAMP,
    outcome=TEXT,
    matched_at=TIMESTAMP,
)
CITY_SEVERITY = schema(state=TEXT, city=TEXT, closed_claims=LONG, incurred=MONEY_TOTAL)

"""Parsing and validation rules for the policy and claim feeds.

Validating a feed returns every raw row with the columns of its validated table, plus
``failed_rules`` and the original record in the ``received`` struct.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct
from pyspark.sql.types import StructType

from policylake import schemas
from policylake.functions.parsing import (
    amount_sql,
    date_sql,
    full_match_sql,
    timestamp_sql,
)
from policylake.functions.times import timestamp_literal
from policylake.operators.joins import narrowed_for
from policylake.operators.merge import union_by_name
from policylake.operators.projection import (
    extract_json_strings,
    with_columns_no_inline,
    with_json_document,
)
from policylake.operators.ranking import latest_per_key
from policylake.operators.rules import is_valid, with_failed_rules
from policylake.operators.salting import salted_lookup_join
from policylake.operators.sizing import rebalance_scan
from policylake.scratch import materialize

# These columns order rows with the same business key: higher values are more recent.
LINEAGE_COLUMNS = ("load_timestamp", "source_file")


@dataclass(frozen=True)
class Feed:
    """A feed's load configuration and warehouse table names.

    ``amount`` is the field summed to reconcile loads. The change log records the previous
    values of the ``watched`` fields.
    """

    name: str
    key: str
    schema: StructType
    amount: str
    watched: tuple[str, ...]

    @property
    def fields(self) -> list[str]:
        """The business fields, excluding lineage columns."""
        return [
            name
            for name in self.schema.names
            if name not in ("source_file", "load_timestamp")
        ]

    @property
    def raw_table(self) -> str:
        return f"raw.{self.name}_raw"

    @property
    def validated_table(self) -> str:
        return f"validated.{self.name}"

    @property
    def quarantine(self) -> str:
        return f"quarantine.{self.name}"

    @property
    def change_log(self) -> str:
        return f"audit.{self.name}_changes"

    @property
    def load_log(self) -> str:
        return f"audit.{self.name}_loads"

    @property
    def file_record(self) -> str:
        return f"audit.{self.name}_files"

    def newest(self, parsed_df: DataFrame, *extra_key_cols: str) -> DataFrame:
        """Return the latest parsed row per business key and any ``extra_key_cols``.

        Business fields break ties within a file, so the result never depends on row order.
        """
        return latest_per_key(
            parsed_df, [self.key, *extra_key_cols], [*LINEAGE_COLUMNS, *self.fields]
        )


POLICIES = Feed(
    name="policies",
    key="policy_number",
    schema=schemas.POLICIES,
    amount="annual_premium",
    watched=("annual_premium", "policy_status"),
)
CLAIMS = Feed(
    name="claims",
    key="claim_id",
    schema=schemas.CLAIMS,
    amount="total_incurred",
    watched=("claim_status", "total_incurred", "total_paid"),
)
FEEDS = (POLICIES, CLAIMS)

# Accepted email address and SSN formats.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
SSN_PATTERN = r"[0-9-]+"

POLICY_PARSERS = {
    "effective_date": date_sql,
    "expiration_date": date_sql,
    "annual_premium": amount_sql,
}
POLICY_RULES = {
    "required": "policy_number IS NOT NULL AND customer_id IS NOT NULL",
    "email": f"coalesce({full_match_sql('email', EMAIL_PATTERN)}, true)",
    "ssn": f"coalesce({full_match_sql('ssn', SSN_PATTERN)}, true)",
    "premium": "annual_premium > 0",
    "term": "effective_date < expiration_date",
}

# JSON paths for claim fields not stored under their own name. The first non-null value is used.
CLAIM_PATHS = {
    "claim_status": ("status",),
    "city": ("address.city", "structured_address.city"),
    "state": ("address.state", "structured_address.state"),
    "zip": ("address.zip", "structured_address.zip"),
}
CLAIM_PARSERS = {
    "incident_date": date_sql,
    "fnol_datetime": timestamp_sql,
    "total_incurred": amount_sql,
    "total_paid": amount_sql,
}
CLAIM_RULES = {
    "required": "claim_id IS NOT NULL AND policy_number IS NOT NULL AND customer_id IS NOT NULL",
    "policy": "policy_is_known",
    "dates": "incident_date IS NOT NULL AND fnol_datetime IS NOT NULL",
    "amounts": "total_incurred >= 0 AND total_paid >= 0",
}


def parse_raw_policies(raw: DataFrame) -> DataFrame:
    """Parse the dates and premium of raw policy rows without validating them."""
    parsed_cols = {name: expr(parser(name)) for name, parser in POLICY_PARSERS.items()}
    return with_columns_no_inline(raw, parsed_cols).withColumnRenamed(
        "file_name", "source_file"
    )


def extract_claim_fields(raw: DataFrame, *fields: str) -> DataFrame:
    """Replace each claim's JSON document with string columns for ``fields`` (all by default)."""
    field_paths = {
        name: CLAIM_PATHS.get(name, (name,)) for name in fields or CLAIMS.fields
    }
    json_strings = extract_json_strings(
        [path for paths in field_paths.values() for path in paths]
    )
    field_exprs = [
        f"coalesce({', '.join('texts.' + path for path in paths)}) AS {name}"
        for name, paths in field_paths.items()
    ]
    passthrough_cols = [name for name in raw.columns if name != "raw_data"]
    documents = with_json_document(raw, "raw_data").withColumn("texts", json_strings)
    return documents.selectExpr(*field_exprs, *passthrough_cols)


def typed_claims(raw: DataFrame) -> DataFrame:
    """Flatten raw claim rows into typed columns without validating them."""
    parsed_cols = {name: expr(parser(name)) for name, parser in CLAIM_PARSERS.items()}
    return with_columns_no_inline(
        extract_claim_fields(raw), parsed_cols
    ).withColumnRenamed("file_name", "source_file")


def apply_policy_rules(raw: DataFrame) -> DataFrame:
    """Validate raw policy rows against ``POLICY_RULES``."""
    return with_failed_rules(parse_raw_policies(_with_raw_record(raw)), POLICY_RULES)


def parsed_claims(raw: DataFrame, keep_received: bool = True) -> DataFrame:
    """Parse and materialize claims so consumers of the validation results do not reparse them."""
    raw = rebalance_scan(raw)
    claims = typed_claims(_with_raw_record(raw) if keep_received else raw)
    return materialize(claims, dense=keep_received)


def apply_claim_rules(claims: DataFrame, known_policies: DataFrame) -> DataFrame:
    """Validate ``parsed_claims`` against ``CLAIM_RULES``, given the output of ``get_known_policies``.

    Nearly every claim references a policy that was known at load time. Only policy numbers are
    shuffled to find the few exceptions, and only those exceptions are joined to the claims.
    """
    unknown_or_late = materialize(
        _find_unknown_or_late_policies(claims, known_policies)
    )
    claims = claims.withColumn("place", col("_metadata.row_index"))
    claims = salted_lookup_join(
        claims, unknown_or_late, ["policy_number"], salt_by=["place"]
    )
    is_known = isnull("first_named") | (col("known_since") <= col("load_timestamp"))
    checked_df = with_failed_rules(
        claims.withColumn("policy_is_known", is_known), CLAIM_RULES
    )
    return checked_df.drop("place", "first_named", "known_since", "policy_is_known")


def _find_unknown_or_late_policies(
    claims: DataFrame, known_policies: DataFrame
) -> DataFrame:
    """Find policy numbers, including null, that are unknown or were referenced before arriving."""
    policy_refs = claims.select(
        "policy_number", col("load_timestamp").alias("first_named")
    )
    return (
        union_by_name(
            [policy_refs, narrowed_for(known_policies, claims, "policy_number")]
        )
        .groupBy("policy_number")
        .agg(
            F.min("first_named").alias("first_named"),
            F.min("known_since").alias("known_since"),
        )
        .filter("known_since IS NULL OR known_since > first_named")
    )


def _with_raw_record(raw: DataFrame) -> DataFrame:
    return raw.withColumn("received", struct("*"))


def get_valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the parsed rows that passed every rule."""
    return checked_df.filter(is_valid()).drop("received", "failed_rules")


def rejected(checked_df: DataFrame) -> DataFrame:
    """Return the invalid rows in their raw form, with the rules they failed."""
    return checked_df.filter(~is_valid()).select("received.*", "failed_rules")


def policy_arrivals(valid_policies: DataFrame) -> DataFrame:
    """Return each valid row's policy number, with its load timestamp as ``known_since``."""
    return valid_policies.select(
        "policy_number", col("load_timestamp").alias("known_since")
    )


def get_known_policies(policies: DataFrame, *arrivals: DataFrame) -> DataFrame:
    """Return the ``known_since`` timestamp from which claims may reference each policy.

    Those in ``policies`` are treated as always known, and others from their arrival. A policy may
    have several rows, in which case the earliest applies.
    """
    always_known = policies.select(
        "policy_number", timestamp_literal(datetime.min).alias("known_since")
    )
    return union_by_name([always_known, *arrivals])


def get_earliest_known_policies(known_policies: DataFrame) -> DataFrame:
    """Deduplicate the output of ``get_known_policies`` to the earliest row per policy."""
    return known_policies.groupBy("policy_number").agg(
        F.min("known_since").alias("known_since")
    )

"""Business rules for the fact table flags. Flags are never null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit

from policylake.functions.text import code, is_blank

# Status codes for active policies and closed claims, and the plausible premium range.
ACTIVE_STATUS = "ACTIVE"
CLOSED_STATUSES = ("CLOSED", "SETTLED", "PAID")
MIN_PREMIUM = 0
MAX_PREMIUM = 100_000


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_active_policy() -> Column:
    """Check whether the policy status is active. Policy dates are ignored."""
    return holds(code("policy_status") == ACTIVE_STATUS)


def is_closed_claim() -> Column:
    """Check whether the claim has a closed status, meaning its cost is final."""
    return holds(code("claim_status").isin(*CLOSED_STATUSES))


def has_missing_contact_data() -> Column:
    """Check whether the email, phone or ZIP code is null or blank."""
    return is_blank("email") | is_blank("phone") | is_blank("zip")


def has_premium_anomaly(
    min_premium: int = MIN_PREMIUM, max_premium: int = MAX_PREMIUM
) -> Column:
    """Check whether the premium is outside the inclusive range. Nulls are not flagged."""
    return holds(~col("annual_premium").between(min_premium, max_premium))


def has_invalid_term() -> Column:
    """Check whether a term date is null or the policy expires on or before its effective date."""
    return ~holds(col("effective_date") < col("expiration_date"))


def is_invalid_fact() -> Column:
    """Check whether the policy fact is flagged for a premium anomaly, an invalid term, or both."""
    return greatest("premium_anomaly_flag", "invalid_term_flag") == 1

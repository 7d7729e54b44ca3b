"""PII masking functions. Nulls are preserved so that completeness can still be measured."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, right, when

from policylake.functions.text import digits

# Placeholders for an SSN's leading digits, an email or phone number, and an address.
SSN_MASK = "XXX-XX-"
CONTACT_MASK = "***MASKED***"
ADDRESS_MASK = "***MASKED ADDRESS***"


def mask_ssn(ssn: Column) -> Column:
    """Mask an SSN, exposing the last four digits, or all digits if there are fewer."""
    return concat(lit(SSN_MASK), right(digits(ssn), lit(4)))


def mask_contact(email_or_phone: Column) -> Column:
    """Replace a non-null email or phone number with ``CONTACT_MASK``."""
    return when(email_or_phone.isNotNull(), CONTACT_MASK)


def mask_address(address: Column) -> Column:
    """Replace a non-null address with ``ADDRESS_MASK``."""
    return when(address.isNotNull(), ADDRESS_MASK)

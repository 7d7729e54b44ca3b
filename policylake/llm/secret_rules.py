"""Regular expression rules for detecting secrets."""

from __future__ import annotations

from typing import NamedTuple


class SecretRule(NamedTuple):
    """A kind of secret and its Java regular expression, which must not match the empty string.

    Matches are found left to right and do not overlap. Those whose capture ``group`` is shorter
    than ``least_length`` characters are then discarded.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


# Values assigned to credential-like names, AWS access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        least_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published formats for PEM private keys, JWTs, URL credentials and service-specific tokens.
FORMAT_RULES = (
    SecretRule("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("login", r"://[\w.%+-]{1,64}:[^\s:@/]{3,128}@"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[\w-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{24,}"),
)

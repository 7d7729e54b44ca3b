"""Hashes, checksums and other expressions for comparing row content."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, isnull, lit, sha2, to_json, xxhash64


def record_hash(columns: Sequence[str]) -> Column:
    """Compute a SHA-256 hash of string columns to identify a row by its content.

    Values are serialized as a JSON array to distinguish nulls from empty strings and preserve
    column boundaries.
    """
    return sha2(to_json(array(*columns)), 256)


def content(columns: Sequence[str]) -> Column:
    """Combine columns into a string array that is equal across rows iff every column is equal."""
    return expr(f"array({', '.join(f'string({name})' for name in columns)})")


def checksum(columns: Sequence[str]) -> Column:
    """Compute an order-independent 128-bit checksum over the rows in a group."""
    hash_inputs = [*columns, *map(isnull, columns)]
    hashes = (
        xxhash64(lit(seed), *hash_inputs).cast("decimal(20,0)") for seed in range(2)
    )
    return array(*map(F.sum, hashes))

"""Helpers for joining a large DataFrame to a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from policylake.operators.sizing import is_broadcastable
from policylake.scratch import materialize_and_measure

# Measured as compressed Parquet; the in-memory size is roughly ten times larger.
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024


def skew_safe_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``table`` to a possibly skewed ``df`` using null-safe equality on the join keys.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from
    a shuffle and nothing downstream relies on their partitioning. A plain join does not qualify
    when ``table`` was just grouped by the join key. A null-safe join partitions on its own derived
    keys, so it always stays splittable, and Spark can still broadcast a small ``table``.
    """
    aliases = {name: f"_{name}_looked_up" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return df.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def disable_broadcast(keys_df: DataFrame) -> DataFrame:
    """Add a sort-merge hint to the narrow side of a join whose inputs have similar row counts.

    Spark estimates a projection's size from its share of the compressed files, so it would
    otherwise broadcast millions of keys through the driver.
    """
    return keys_df.hint("merge")


def broadcast_if_small(
    table: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize an aggregate and add a broadcast hint if its measured size is within the limit.

    Spark estimates an aggregate's size from its input, so it shuffles the large side of the join
    before runtime statistics are available. Tables over the limit fall back to a shuffle join.
    """
    materialized_df, size_bytes = materialize_and_measure(table)
    return broadcast(materialized_df) if size_bytes <= limit_bytes else materialized_df


def filter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large table whose key appears in ``batch``.

    If the batch's keys are small enough to broadcast, the table is scanned without a shuffle.
    Otherwise this is a regular shuffle join.
    """
    return skew_safe_join(
        table, batch.select(key).dropna().distinct(), [key], "left_semi"
    )


def narrowed_for(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter a lookup table to the keys in ``batch`` when that avoids a large shuffle.

    An outer join cannot broadcast its outer side, so even a tiny batch would shuffle the whole
    table. The filter is skipped for a small table or a large batch, where it has no benefit.
    """
    if is_broadcastable(table.select(key)) or not is_broadcastable(batch.select(key)):
        return table
    return filter_by_keys(table, batch, key)

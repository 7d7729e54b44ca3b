"""Salted joins for keys with known skew, such as a fleet customer, house agent or master policy.

Adaptive query execution (AQE) alone is not enough for these. It detects skew from map output
sizes, which Spark averages above 2,000 shuffle partitions unless configured otherwise at startup.
The most frequent keys are therefore salted, and AQE handles only the remaining, milder skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    try_element_at,
    xxhash64,
)

from policylake.operators.joins import skew_safe_join
from policylake.operators.sizing import is_broadcastable

HOT_KEYS = 32
SAMPLE_FRACTION = 0.01
SALTS_PER_PARTITION = 8


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Return a reproducible sample for detecting hot keys. It does not affect query results."""
    return df.sample(SAMPLE_FRACTION, seed=0)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    *,
    salt_by: Sequence[str],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Run a ``skew_safe_join``, salting each hot key in proportion to its frequency.

    ``salt_by`` names columns that vary among rows with the same join key. Lookup rows for hot keys
    are replicated once per salt, with at most ``SALTS_PER_PARTITION`` salts per shuffle partition
    across all keys. Pass a ``sample`` if sampling ``df`` would repeat expensive work.
    """
    if is_broadcastable(lookup_df):
        return skew_safe_join(df, lookup_df, on, how, where)
    (salts,) = compute_hot_key_salts(
        sample_for_skew(df) if sample is None else sample, [on]
    )
    return lookup_join_with_salts(
        df, lookup_df, on, how, where, salt_by=salt_by, salts=salts
    )


def lookup_join_with_salts(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    *,
    salt_by: Sequence[str],
    salts: Mapping[int, int],
) -> DataFrame:
    """Run a salted lookup join using ``salts`` precomputed by ``compute_hot_key_salts``."""
    if not salts:
        return skew_safe_join(df, lookup_df, on, how, where)
    salt_map = expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in salts.items())})"
    )
    num_salts = coalesce(try_element_at(salt_map, xxhash64(*on)), lit(1))
    df = df.withColumn("_salt", pmod(xxhash64(*salt_by), num_salts).cast("int"))
    lookup_df = lookup_df.withColumn("_salt", sequence(lit(0), num_salts - 1))
    lookup_df = lookup_df.withColumn("_salt", explode("_salt"))
    return skew_safe_join(df, lookup_df, [*on, "_salt"], how, where).drop("_salt")


def compute_hot_key_salts(
    sample: DataFrame, join_keys: Sequence[Sequence[str]]
) -> list[dict[int, int]]:
    """Return a mapping from hot key hash to salt count for each join's key columns.

    One pass over the sample covers all ``join_keys``. The result is collected to the driver so
    that both sides of a join and any retried tasks use the same salt counts.
    """
    if not join_keys:
        return []
    hashed_keys = [
        struct(lit(join_index).alias("number"), xxhash64(*on).alias("hash"))
        for join_index, on in enumerate(join_keys)
    ]
    counts = (
        sample.select(explode(array(*hashed_keys)).alias("key")).rollup("key").count()
    )
    top_counts = dict(
        counts.orderBy(desc("count"), "key").take(HOT_KEYS * len(join_keys) + 1)
    )
    sample_size = top_counts.pop(None, 0) // len(join_keys)
    num_partitions = int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = [{} for _ in join_keys]
    for (join_index, key_hash), count in top_counts.items():
        # Every sampled key has at least one row, so discount it when estimating the key's frequency.
        if (
            num_salts := (count - 1)
            * SALTS_PER_PARTITION
            * num_partitions
            // sample_size
        ) > 1:
            salts[join_index][key_hash] = num_salts
    return salts

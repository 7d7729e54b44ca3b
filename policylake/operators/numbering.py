"""Distributed gap-free row numbering and surrogate key generation."""

from __future__ import annotations

import json
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from policylake.scratch import materialize
from policylake.session import run_together

# ``monotonically_increasing_id`` is the partition ID followed by this many bits of row index.
_ROW_BITS = 33


def number_rows(rows: DataFrame, order: str, name: str, start: int = 1) -> DataFrame:
    """Number rows consecutively in ascending order of the unique column ``order``.

    An unpartitioned window would run in a single task. Instead, each range partition is numbered
    independently and only the partition row counts are collected. Range boundaries are sampled, so
    the partitions are materialized to ensure a retried task sees the same rows that were counted.
    """
    sorted_df = rows.repartitionByRange(order).sortWithinPartitions(order)
    indexed_df = materialize(sorted_df.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    row_index = col(name) % (1 << _ROW_BITS)

    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    max_partition_id = max(row_counts, default=0)
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max_partition_id)), initial=start
        )
    )
    # Encode the offsets as JSON so they form a single literal regardless of the partition count.
    partition_offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[
        partition_id
    ]
    return indexed_df.withColumn(name, partition_offset + row_index)


def assign_sequence_numbers(
    existing_df: DataFrame, new_df: DataFrame, order: str, name: str
) -> DataFrame:
    """Number ``new_df`` by ``order``, continuing after the maximum ``name`` in ``existing_df``."""
    (max_existing,), numbered_df = run_together(
        new_df.sparkSession,
        existing_df.agg(F.max(name)).first,
        partial(number_rows, new_df, order, name),
    )
    return numbered_df.withColumn(name, col(name) + (max_existing or 0))


def generate_surrogate_keys(
    existing_df: DataFrame, incoming_df: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Generate surrogate keys for natural keys in ``incoming_df`` that are not in ``existing_df``.

    Incoming natural keys must be distinct. New keys continue the existing sequence in natural key
    order, so they do not depend on row order or partitioning. Gaps in the sequence are not reused.
    """
    new_keys = incoming_df.select(natural_key).join(
        existing_df, natural_key, "left_anti"
    )
    return assign_sequence_numbers(existing_df, new_keys, natural_key, surrogate_key)

"""Similarity join for texts within edit distance two, using signatures to avoid a cross join.

Matching texts always share a signature, so there are no false negatives. Each candidate pair is
then verified once against the full texts. Texts with a frequent signature are hashed into groups,
and each pair of groups gets its own join key, so no single task processes all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    levenshtein,
    lit,
    overlay,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from policylake.operators.joins import broadcast_if_small, skew_safe_join
from policylake.operators.salting import salted_lookup_join
from policylake.scratch import materialize

MAX_EDIT_DISTANCE = 2

# The number of deletion signatures is quadratic in length, so longer texts use segment signatures.
MAX_SHORT_TEXT_LENGTH = 48
TEXTS_PER_GROUP = 256


def find_similar_texts(
    df: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    texts_per_group: int = TEXTS_PER_GROUP,
) -> DataFrame:
    """Pair each text with every ``other`` text in its block that is within edit distance two.

    Expects distinct texts per block. Pairs are returned in both orders, with their ``distance``.
    """
    multi_text_blocks = (
        df.groupBy(*block_cols).count().filter("count > 1").drop("count")
    )
    candidates = salted_lookup_join(
        df.select(*block_cols, text_col),
        multi_text_blocks,
        block_cols,
        "inner",
        salt_by=[text_col],
    )
    text_signatures = _with_signatures(materialize(candidates), block_cols, text_col)

    # Nearly all signatures are unique to one text. Comparing hashes detects this without shuffling text.
    is_shared = F.min(xxhash64(text_col)) != F.max(xxhash64(text_col))
    num_groups = ceil(count("*") / texts_per_group).alias("_groups")
    signature_stats = text_signatures.groupBy("_signature").agg(
        is_shared.alias("is_shared"), num_groups
    )
    signature_stats = broadcast_if_small(
        signature_stats.filter("is_shared").drop("is_shared")
    )
    shared_signatures = materialize(
        skew_safe_join(
            text_signatures, signature_stats, ["_signature"], "inner"
        ).distinct()
    )

    pairs = (
        generate_candidate_pairs(shared_signatures, block_cols, text_col)
        .select(
            *block_cols,
            text_col,
            "other",
            levenshtein(text_col, "other", MAX_EDIT_DISTANCE).alias("distance"),
        )
        .filter("distance >= 0")
    )
    reversed_pair = struct(col("other").alias(text_col), col(text_col).alias("other"))
    symmetric_pairs = inline(array(struct(text_col, "other"), reversed_pair))
    return pairs.select(*block_cols, symmetric_pairs, "distance").distinct()


def generate_candidate_pairs(
    text_signatures: DataFrame, block_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Generate each unordered pair of texts per ``_signature``, with a self-join tiled by group pair."""
    group_id = pmod(xxhash64(text_col), "_groups")
    left = text_signatures.withColumn("_low", group_id)
    left = left.withColumn("_high", explode(sequence("_low", col("_groups") - 1)))
    right = (
        text_signatures.withColumn("_high", group_id)
        .withColumnRenamed(text_col, "other")
        .drop("_groups")
    )
    right = right.withColumn("_low", explode(sequence(lit(0), "_high")))
    is_canonical_order = (col("_low") < col("_high")) | (col(text_col) < col("other"))
    return skew_safe_join(
        left,
        right,
        ["_signature", "_low", "_high", *block_cols],
        "inner",
        where=is_canonical_order,
    )


def _with_signatures(
    df: DataFrame, block_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Explode each text into one row per ``_signature``. Signatures are scoped to their block."""
    text, length = col(text_col), F.length(text_col)
    short_df = _explode_deletions(
        df.filter(length <= MAX_SHORT_TEXT_LENGTH + MAX_EDIT_DISTANCE), text
    )
    long_df = _explode_segments(df.filter(length > MAX_SHORT_TEXT_LENGTH), text)
    return short_df.union(long_df).withColumn(
        "_signature", xxhash64("_signature", *block_cols)
    )


def _explode_deletions(df: DataFrame, text: Column) -> DataFrame:
    """Emit a signature for each deletion of up to two characters. Deleting past the end is a no-op."""
    past_end = F.length(text) + 1
    empty_string = lit("")
    variant = overlay("_shortened", empty_string, "_second", 1)
    return (
        df.withColumn("_first", explode(sequence(lit(1), past_end)))
        .withColumn("_shortened", overlay(text, empty_string, "_first", 1))
        .withColumn("_second", explode(sequence("_first", past_end)))
        .select(*df.columns, xxhash64(variant).alias("_signature"))
    )


def _explode_segments(df: DataFrame, text: Column) -> DataFrame:
    """Emit a signature for each substring that could match a segment of a similar text.

    Two edits leave one of a text's three segments intact and shift it by at most two characters
    (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
    """
    length = F.length(text)
    width = floor(col("_length") / (MAX_EDIT_DISTANCE + 1)).cast("int")
    start = greatest(width * col("_segment") + col("_shift") + 1, lit(1))
    signature = xxhash64("_length", "_segment", text.substr(start, width))
    return (
        df.withColumn(
            "_length",
            explode(sequence(length - MAX_EDIT_DISTANCE, length + MAX_EDIT_DISTANCE)),
        )
        .withColumn("_segment", explode(sequence(lit(0), lit(MAX_EDIT_DISTANCE))))
        .withColumn(
            "_shift", explode(sequence(lit(-MAX_EDIT_DISTANCE), lit(MAX_EDIT_DISTANCE)))
        )
        .select(*df.columns, signature.alias("_signature"))
    )

"""Shared column expressions, row keys and joins for document tables.

A document table has an integer ``doc_id`` and a ``text`` column. Operators select only the columns
they need, so extra columns may have any name. Operators that return documents wrap the input row in
a struct to avoid name collisions with their own columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from policylake.operators.salting import (
    compute_hot_key_salts,
    sample_for_skew,
    salted_lookup_join,
)
from policylake.operators.sizing import is_broadcastable

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures it.

    Several copies of each batch are held off-heap, and Spark's default is 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key(*extra_columns: str) -> Column:
    """Build the ``doc_key`` struct from the id and a hash of the text and ``extra_columns``.

    The key is never null, and distinguishes rows even when their ids are null or duplicated. Rows
    with the same key are duplicates of one document.
    """
    return struct(
        doc_id(), xxhash64(text_or_empty(), *extra_columns).alias("content")
    ).alias("doc_key")


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str, *extra_columns: str
) -> DataFrame:
    """Wrap each document in a ``row`` struct and join it to the narrow ``results`` on ``doc_key``.

    The texts are shuffled at most once, and not at all if Spark finds the results small enough to
    broadcast.
    """
    keyed_docs = docs.select(document_key(*extra_columns), struct("*").alias("row"))
    return join_on_doc_key(keyed_docs, results, how)


def join_on_doc_key(df: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_key``, salting heavily duplicated documents to avoid skew.

    A hot key implies a hot id, so skew can be ruled out from the ids without scanning the texts.
    """
    sampled_ids = sample_for_skew(df.select("doc_key.doc_id"))
    if is_broadcastable(results) or not any(
        compute_hot_key_salts(sampled_ids, [["doc_id"]])
    ):
        return df.join(results, "doc_key", how)
    return salted_join(df, results, "doc_key", how)


def salted_join(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Perform a null-safe salted join that also distributes fully identical rows.

    The salt is the row's source partition id, which is stable across task retries.
    """
    tagged_df = df.withColumn("_from", spark_partition_id())
    sample = sample_for_skew(df.select(key))
    return salted_lookup_join(
        tagged_df, lookup_df, [key], how, salt_by=["_from"], sample=sample
    ).drop("_from")

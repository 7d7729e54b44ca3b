"""Data skew tests: a third of the rows duplicate one document, and auto-broadcast is disabled."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from policylake.llm.documents import document_key, join_document_results
from policylake.llm.licenses import scan_licenses
from policylake.llm.lines import dedupe_lines
from policylake.llm.near_duplicates import drop_near_duplicates
from policylake.llm.secrets import scan_secrets
from tests.llm.corpus import documents, prose
from tests.support import settings

NUM_REPEATS = 1000
# The password is a dummy test value.
REPEATED_TEXT = "password = abcdefg\nall rights reserved\nthe third line"
UNIQUE_ROWS = [(doc_id, prose(doc_id, 8)) for doc_id in range(10, 10 + 2 * NUM_REPEATS)]


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def skewed_docs(spark):
    rows = [*UNIQUE_ROWS, *[(1, REPEATED_TEXT)] * NUM_REPEATS, (2, REPEATED_TEXT)]
    return documents(spark, rows, partitions=16)


@pytest.mark.parametrize("hot_id", [0, None])
def test_join_spreads_hot_key_across_partitions(spark, hot_id):
    num_repeats = 20_000
    doc_id_col = when(col("id") % 3 == 0, hot_id).otherwise(col("id")).alias("doc_id")
    docs = spark.range(3 * num_repeats, numPartitions=64).select(
        doc_id_col, lit("a").alias("text")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_document_results(
            docs, docs.groupBy(document_key()).count(), "inner"
        )
        rows = joined_df.select("count", spark_partition_id()).collect()
    partition_counts = Counter(
        partition_id for count, partition_id in rows if count == num_repeats
    )
    assert len(rows) == 3 * num_repeats
    assert (
        partition_counts.total() == num_repeats
        and max(partition_counts.values()) < num_repeats / 3
    )


def test_line_dedup_preserves_repeated_rows_and_empties_later_copy(spark):
    actual = dedupe_lines(skewed_docs(spark)).collect()
    expected = {(1, REPEATED_TEXT): NUM_REPEATS, (2, ""): 1} | dict.fromkeys(
        UNIQUE_ROWS, 1
    )
    assert Counter(row[:2] for row in actual) == expected


def test_secret_is_reported_once_per_repeated_row(spark):
    actual = scan_secrets(skewed_docs(spark)).collect()
    span_counts = Counter((row.doc_id, *span) for row in actual for span in row.secrets)
    assert len(actual) == 3 * NUM_REPEATS + 1
    assert span_counts == {(1, "assign", 0, 18): NUM_REPEATS, (2, "assign", 0, 18): 1}


def test_license_is_reported_once_per_repeated_row(spark):
    actual = scan_licenses(skewed_docs(spark)).collect()
    match_counts = Counter(
        (row.doc_id, m.start, m.label) for row in actual for m in row.matches
    )
    assert len(actual) == 3 * NUM_REPEATS + 1
    assert match_counts == {(1, 2, "reserved"): NUM_REPEATS, (2, 2, "reserved"): 1}


def test_near_dedup_keeps_one_row_per_duplicate_group(spark):
    actual = drop_near_duplicates(skewed_docs(spark)).select("doc_id", "text").collect()
    assert sorted(actual) == [(1, REPEATED_TEXT), *UNIQUE_ROWS]

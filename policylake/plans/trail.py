"""Append-only audit trail of validated loads: each load's changes and row counts.

A load is the set of rows in a feed that share a ``load_timestamp``. Loads are applied in
chronological order, but any number of them can be processed in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from policylake.functions.aggregates import sum_where
from policylake.functions.hashes import content, record_hash
from policylake.operators.joins import broadcast_if_small, skew_safe_join
from policylake.operators.merge import union_by_name
from policylake.operators.numbering import number_rows
from policylake.operators.rules import is_valid
from policylake.operators.salting import salted_lookup_join
from policylake.plans.feeds import FEEDS, Feed
from policylake.schemas import POLICY_FIELDS
from policylake.sources.warehouse import Warehouse


def compute_load_changes(feed: Feed, book: DataFrame, valid: DataFrame) -> DataFrame:
    """Compare the latest row per key in each load with its previous version.

    The previous version comes from an earlier load, falling back to the existing row in ``book``.
    Loads are deduplicated first, so each key's window contains only one row per load.
    """
    row_state = struct(content(feed.fields).alias("content"), *feed.watched)
    previous_state = lag("new").over(
        Window.partitionBy(feed.key).orderBy("load_timestamp")
    )
    return (
        feed.newest(valid, "load_timestamp")
        .withColumn("new", row_state)
        .withColumn("previous", previous_state)
        .join(book.select(feed.key, row_state.alias("in_book")), feed.key, "left")
        .withColumn("old", coalesce("previous", "in_book"))
        .selectExpr(
            *feed.schema.names,
            "if(old IS NULL, 'INSERT', 'UPDATE') AS change_type",
            "new.content IS DISTINCT FROM old.content AS data_changed",
            *(f"old.{name} AS old_{name}" for name in feed.watched),
        )
    )


def log_changes(
    warehouse: Warehouse, feed: Feed, book: DataFrame, valid: DataFrame, batch: str
) -> None:
    """Log the changes that valid rows make to ``book``, skipping those already logged.

    A change is a replay only if the log has the same row from the same file and load.
    """
    change_log = warehouse.log(feed.change_log)
    changes = compute_load_changes(feed, book, valid)
    if change_log.batches():
        load_timestamps = broadcast_if_small(valid.select("load_timestamp").distinct())
        logged_changes = skew_safe_join(
            change_log.read(), load_timestamps, ["load_timestamp"], "left_semi"
        )
        changes = skew_safe_join(
            changes, logged_changes, feed.schema.names, "left_anti"
        )
    change_log.append(changes, batch)


def compute_load_counts(feed: Feed, book: DataFrame, judged: DataFrame) -> DataFrame:
    """Count each load's rows as rejected, superseded within the load, inserted or updated.

    Grouping sets compute the per-file and per-valid-key counts in a single pass.
    """
    load_col, key_col = "load_timestamp", feed.key
    grouped_counts = (
        judged.withColumn(key_col, when(is_valid(), col(key_col)))
        .groupingSets(
            [[load_col, "source_file"], [load_col, key_col]],
            load_col,
            "source_file",
            key_col,
        )
        .agg(count("*").alias("rows"))
        .withColumn("first_load", F.min(load_col).over(Window.partitionBy(key_col)))
        .join(book.select(key_col, lit(True).alias("in_book")), key_col, "left")
    )
    is_file_group = isnotnull("source_file")
    is_key_group = isnotnull(key_col)
    is_insert = isnull("in_book") & (col(load_col) == col("first_load"))
    rows_read = sum_where(is_file_group, "rows")
    rows_accepted = sum_where(is_key_group, "rows")
    return grouped_counts.groupBy(lit(feed.name).alias("feed"), load_col).agg(
        bit_xor(when(is_file_group, xxhash64("source_file"))).alias("files_hash"),
        count("source_file").alias("files"),
        rows_read.alias("rows_read"),
        (rows_read - rows_accepted).alias("rejected_rows"),
        (rows_accepted - count(key_col)).alias("superseded_rows"),
        count_if(is_key_group & is_insert).alias("inserted_rows"),
        count_if(is_key_group & ~is_insert).alias("updated_rows"),
    )


def log_counts(
    warehouse: Warehouse, feed: Feed, book: DataFrame, judged: DataFrame, batch: str
) -> None:
    """Append row counts for new loads to the audit log, continuing the feed's batch ID sequence.

    A load is already logged if an entry has the same timestamp and the same set of files.
    """
    audit_table = warehouse.table(feed.load_log)
    counts = compute_load_counts(feed, book, judged)
    last_batch_id = 0
    if not audit_table.is_new():
        logged_loads = audit_table.stored_rows()
        counts = counts.join(
            logged_loads, ["load_timestamp", "files_hash"], "left_anti"
        )
        last_batch_id = zeroifnull(logged_loads.agg(F.max("batch_id")).scalar())
    # The window partition stays small: one row per load in this batch.
    load_number = row_number().over(
        Window.partitionBy("feed").orderBy("load_timestamp")
    )
    audit_table.upsert(
        counts.withColumn("batch_id", load_number + last_batch_id), batch
    )


def read_audit_log(warehouse: Warehouse) -> DataFrame:
    """Return the combined audit log of both feeds."""
    return union_by_name(warehouse.table(feed.load_log).stored_rows() for feed in FEEDS)


def with_record_hashes(raw_policies: DataFrame) -> DataFrame:
    """Add a sequential batch ID per load and a hash of each row's raw fields, excluding lineage."""
    load_timestamps = raw_policies.select("load_timestamp").distinct()
    batch_ids = broadcast_if_small(
        number_rows(load_timestamps, "load_timestamp", "batch_id")
    )
    numbered_df = skew_safe_join(raw_policies, batch_ids, ["load_timestamp"])
    return numbered_df.withColumn("record_hash", record_hash(POLICY_FIELDS))


def find_resent_records(hashed_df: DataFrame) -> DataFrame:
    """Return each stored row's lineage with the occurrence count and first batch ID of its hash."""
    lineage_cols = (
        "policy_number",
        "file_name",
        "load_timestamp",
        "batch_id",
        "record_hash",
    )
    hash_stats = hashed_df.groupBy("record_hash").agg(
        F.min("batch_id").alias("first_batch_id"), count("*").alias("copies")
    )
    # Most rows are unique and need no lookup. Duplicates may differ only by row index, so salt on it.
    records = hashed_df.select(*lineage_cols, "_metadata.row_index")
    duplicate_hashes = hash_stats.filter("copies > 1")
    return salted_lookup_join(
        records, duplicate_hashes, ["record_hash"], salt_by=["row_index"]
    ).select(
        *lineage_cols,
        coalesce("first_batch_id", "batch_id").alias("first_batch_id"),
        coalesce("copies", lit(1)).alias("copies"),
    )

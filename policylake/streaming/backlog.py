"""Inspect the backlog of unprocessed rows without consuming it."""

from __future__ import annotations

from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
    zeroifnull,
)

from policylake.functions.hashes import content
from policylake.functions.times import timestamp_literal
from policylake.operators.merge import union_by_name
from policylake.plans.feeds import Feed
from policylake.plans.refresh import Versions, loaded_versions
from policylake.schemas import MONEY_CHANGE
from policylake.sources.tables import INITIAL_BATCH
from policylake.sources.warehouse import Warehouse
from policylake.streaming.task import get_consumed_files


def pending_rows(raw_df: DataFrame, cursor: datetime) -> DataFrame:
    """Return the rows loaded after the cursor. Predicate pushdown skips older files."""
    return raw_df.filter(col("load_timestamp") > timestamp_literal(cursor))


def get_consumed_batches(warehouse: Warehouse, feed: Feed) -> set[str]:
    """Return the raw batches that a feed's task has merged, according to its checkpoint."""
    folders_df = get_consumed_files(warehouse, feed.name, 0).selectExpr(
        "split_part(path, '/', -2)"
    )
    batches = {unquote(name) for (name,) in folders_df.distinct().collect()}
    is_adopted = warehouse.log(feed.raw_table).adopted_path() is not None
    if is_adopted and not get_consumed_files(warehouse, feed.name, 1).isEmpty():
        batches.add(INITIAL_BATCH)
    return batches


def read_unconsumed_rows(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read the raw rows that a feed's task has not merged yet."""
    raw_table = warehouse.log(feed.raw_table)
    return raw_table.read(
        sorted(set(raw_table.batches()) - get_consumed_batches(warehouse, feed))
    )


def task_backlog(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return one row with the backlog metrics and consumed row count of a feed's task."""
    raw_table = warehouse.log(feed.raw_table)
    consumed_batches = get_consumed_batches(warehouse, feed)
    pending_df = raw_table.read(sorted(set(raw_table.batches()) - consumed_batches))
    consumed_count_df = raw_table.read(sorted(consumed_batches)).agg(
        count("*").alias("consumed_rows")
    )
    metrics_df = union_by_name([summarize_backlog(feed, pending_df), consumed_count_df])
    return metrics_df.agg(*(F.max(name).alias(name) for name in metrics_df.columns))


def summarize_backlog(feed: Feed, pending_df: DataFrame) -> DataFrame:
    """Return one row showing whether a backlog exists, its size and its load time range."""
    file_counts_df = pending_df.groupBy("load_timestamp", "file_name").count()
    return file_counts_df.agg(
        lit(feed.name).alias("feed"),
        (count("*") > 0).alias("has_data"),
        zeroifnull(F.sum("count")).alias("pending_rows"),
        count_distinct("file_name").alias("pending_files"),
        count_distinct("load_timestamp").alias("pending_loads"),
        F.min("load_timestamp").alias("oldest_pending"),
        F.max("load_timestamp").alias("newest_pending"),
    )


def preview(pending_df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the latest pending rows, breaking ties on the other columns for determinism."""
    sort_cols = dict.fromkeys(("load_timestamp", "file_name", *pending_df.columns))
    return pending_df.orderBy(*sort_cols, ascending=False).limit(num_rows)


def get_pending_star_changes(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the net change to each validated row since the star schema was last loaded.

    Multiple upserts of a key collapse into one change, and rows with no net change are excluded.
    """
    table = warehouse.table(feed.validated_table)
    loaded_version = getattr(loaded_versions(warehouse) or Versions(0, 0), feed.name)
    changed_df = table.changed_rows(after=loaded_version)
    previous_df = table.read_having(changed_df, feed.key, loaded_version).select(
        feed.key,
        content(feed.fields).alias("old_content"),
        col(feed.amount).alias("old_amount"),
    )
    change_type = when(isnull("old_content"), "INSERT").otherwise("UPDATE")
    amount_change = (col(feed.amount) - zeroifnull("old_amount")).cast(MONEY_CHANGE)
    return (
        changed_df.join(previous_df, feed.key, "left")
        .filter(~content(feed.fields).eqNullSafe(col("old_content")))
        .select(
            lit(feed.name).alias("feed"),
            col(feed.key).alias("business_key"),
            change_type.alias("change_type"),
            amount_change.alias("amount_change"),
            "load_timestamp",
        )
    )

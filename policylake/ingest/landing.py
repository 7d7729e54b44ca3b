"""Idempotent ingestion of delivered files into the raw tables, with source and load time metadata.

A file is identified by its feed, name and content, regardless of its location. Each feed keeps a
file manifest with one outcome per entry: ``LANDED`` for a new name, ``CHANGED`` for a known name
with new content, which is landed again, or ``SKIPPED`` for a duplicate. Writing the manifest commits
a load. Rows are staged before the commit and published after it, by the next load if necessary, so
a failure at any point neither loses nor duplicates data.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
    xxhash64,
)

from policylake.filesystem import FileSystem, ScratchDirectory
from policylake.functions.times import timestamp_literal, utc_now
from policylake.ingest.formats import LINE_COLUMNS, claim_records, policy_records
from policylake.operators.joins import broadcast_if_small, skew_safe_join
from policylake.operators.merge import union_by_name
from policylake.plans.feeds import CLAIMS, POLICIES, Feed
from policylake.scratch import scratch_scope
from policylake.sources import deliveries
from policylake.sources.deliveries import Delivery, number_lines
from policylake.sources.warehouse import RAW_WRITE_OPTIONS, Warehouse
from policylake.streaming.task import Task

READERS = {POLICIES.name: policy_records, CLAIMS.name: claim_records}
QUARANTINE_TABLE = "quarantine.malformed_lines"

_STAGING = "staging.landings"


class MalformedDeliveryError(ValueError):
    """Raised when a strict load encounters a malformed line."""


def malformed_lines(feed: Feed, records: DataFrame) -> DataFrame:
    """Return a feed's malformed records in the quarantine table's schema."""
    malformed = records.filter(isnotnull("reason"))
    return malformed.select(lit(feed.name).alias("feed"), *LINE_COLUMNS, "reason")


def quarantine_lines(warehouse: Warehouse, malformed: DataFrame, batch: str) -> None:
    """Append malformed lines to the quarantine table, skipping those already present."""
    quarantine = warehouse.log(QUARANTINE_TABLE)
    quarantine.append(
        malformed.join(quarantine.read(), ["feed", *LINE_COLUMNS], "left_anti"), batch
    )


def land_delivery(
    warehouse: Warehouse,
    feed: Feed,
    delivery: Delivery,
    clock: datetime,
    strict: bool = False,
) -> None:
    """Land a delivery as one load. Malformed lines are quarantined, or raise if ``strict``."""
    _publish_last_landing(warehouse, feed)
    manifest = warehouse.table(feed.file_record)
    files = broadcast_if_small(
        _classify_files(_compute_file_digests(delivery), manifest.stored_rows())
    )
    if files.isEmpty():
        return
    lines = skew_safe_join(
        delivery.lines, files.filter("outcome = 'SKIPPED'"), ["location"], "left_anti"
    )
    records = READERS[feed.name](delivery._replace(lines=lines))
    staging_dir = ScratchDirectory(
        warehouse.spark, warehouse.path(_STAGING), f"landed_{feed.name}"
    )
    try:
        staged = _stage_records(
            feed,
            records.withColumn("load_timestamp", timestamp_literal(clock)),
            staging_dir.path,
        )
        if strict and (line := malformed_lines(feed, staged).first()):
            raise MalformedDeliveryError(
                f"{line.file_name}, line {line.line_no}: {line.reason}"
            )
    except Exception:
        staging_dir.remove()
        raise
    counts = staged.groupBy("location").agg(
        count_if(isnull("reason")).alias("landed_rows"),
        count("reason").alias("malformed_lines"),
    )
    entries = files.join(counts, "location", "left").fillna(0)
    entries = entries.withColumn("load_timestamp", timestamp_literal(clock))
    manifest.upsert(entries, staging_dir.path.rpartition("/")[2])
    _publish_last_landing(warehouse, feed)


def land_folder(
    warehouse: Warehouse,
    feed: Feed,
    folder: str,
    clock: datetime,
    strict: bool = False,
    rewritten_only: bool = False,
) -> None:
    """Land a folder's new and modified files. Unchanged files are not read."""
    _publish_last_landing(warehouse, feed)
    manifest = warehouse.table(feed.file_record)
    locations = [] if rewritten_only else None
    if not manifest.is_new():
        known_files = manifest.stored_rows()
        files = deliveries.list_folder(warehouse.spark, folder)
        files = files.join(known_files, ["location", "stamp"], "left_anti")
        files = (
            files.join(known_files, "location", "left_semi")
            if rewritten_only
            else files
        )
        locations = [file.location for file in files.collect()]
    if locations != []:
        with scratch_scope(warehouse.spark):
            text_df = deliveries.read_folder(warehouse.spark, folder, locations)
            land_delivery(warehouse, feed, number_lines(text_df), clock, strict)


def create_landing_task(
    warehouse: Warehouse,
    feed: Feed,
    folder: str,
    clock: Callable[[], datetime] = utc_now,
    strict: bool = False,
    interval: timedelta = timedelta(minutes=1),
    files_per_batch: int | None = None,
) -> Task:
    """Create a streaming task that lands a folder's new files, once via ``drain`` or continuously.

    The stream only detects new paths. Files overwritten in place are landed on the next task start.
    """

    def land_batch(text_df: DataFrame, _batch: str) -> None:
        land_delivery(warehouse, feed, number_lines(text_df), clock(), strict)

    def land_rewritten_files() -> None:
        land_folder(warehouse, feed, folder, clock(), strict, rewritten_only=True)

    source = deliveries.watch_folder(warehouse.spark, folder, files_per_batch)
    return Task(
        warehouse,
        f"land_{feed.name}",
        source,
        land_batch,
        interval,
        land_rewritten_files,
    )


def read_landed_files(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return a feed's manifest history, with each entry's ``delivery_no``, outcome and counts."""
    history = warehouse.table(feed.file_record).upserted_rows()
    delivery_no = col("version").cast("int").alias("delivery_no")
    return history.select(lit(feed.name).alias("feed"), delivery_no, "*").drop(
        "version", "stamp"
    )


def _compute_file_digests(delivery: Delivery) -> DataFrame:
    """Hash each file's numbered lines to a 128-bit digest, independent of splits and compression."""
    line_hashes = (xxhash64(lit(seed), "line_no", "line_text") for seed in range(2))
    return delivery.lines.groupBy("file_name", "location").agg(
        format_string("%016x%016x", *map(bit_xor, line_hashes)).alias("content_digest"),
        bit_xor(when(col("is_first"), col("stamp"))).alias("stamp"),
    )


def _classify_files(files: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Classify files against the manifest, whose rows have a null location here and so sort first."""
    known_files = manifest_df.filter("outcome != 'SKIPPED'").select(
        "file_name", "content_digest"
    )
    name_window = Window.partitionBy("file_name").orderBy("location")
    content_window = Window.partitionBy("file_name", "content_digest").orderBy(
        "location"
    )
    outcome = (
        when(row_number().over(name_window) == 1, "LANDED")
        .when(row_number().over(content_window) == 1, "CHANGED")
        .otherwise("SKIPPED")
    )
    return (
        union_by_name([files, known_files])
        .withColumn("outcome", outcome)
        .dropna(subset="location")
    )


def _stage_records(feed: Feed, records: DataFrame, folder: str) -> DataFrame:
    """Stage records partitioned by ``malformed`` and read them back, so each line is parsed once."""
    is_malformed = isnotnull("reason")
    quarantine_columns = {
        "feed": lit(feed.name),
        **{name: col(name) for name in LINE_COLUMNS[1:]},
    }
    df = records.withColumns(
        {name: when(is_malformed, c) for name, c in quarantine_columns.items()}
    )
    df = df.drop("source", "is_first", "stamp")
    writer = df.withColumn("malformed", is_malformed).write.options(**RAW_WRITE_OPTIONS)
    writer.parquet(folder, partitionBy="malformed")
    return df.sparkSession.read.schema(df.schema).parquet(
        folder, recursiveFileLookup=True
    )


def _publish_last_landing(warehouse: Warehouse, feed: Feed) -> None:
    if batch := warehouse.table(feed.file_record).last_batch():
        for table, malformed in ((feed.raw_table, "false"), (QUARANTINE_TABLE, "true")):
            staged_path = f"{warehouse.path(_STAGING)}/{batch}/malformed={malformed}"
            if FileSystem(warehouse.spark, staged_path).exists(staged_path):
                warehouse.log(table).publish(staged_path, batch)

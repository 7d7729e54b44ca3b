"""Queries that land and validate the staged files in a dataset folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull

from policylake.ingest.formats import detect_header_drift
from policylake.ingest.landing import (
    READERS,
    land_folder,
    create_landing_task,
    malformed_lines,
    quarantine_lines,
)
from policylake.ingest.staging import deliver_staged_files, read_staged_lines
from policylake.operators.merge import union_by_name
from policylake.operators.sizing import rebalance_scan
from policylake.plans.feeds import CLAIMS, FEEDS, POLICIES, Feed, extract_claim_fields
from policylake.sources.dataset import RUN_CLOCK
from policylake.sources.deliveries import build_staged_delivery
from policylake.sources.warehouse import Warehouse, create_scratch_warehouse
from policylake.streaming.replay import DEFAULT_NUM_WAVES


def _land(spark: SparkSession, data_dir: str, feed: Feed) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    land_folder(warehouse, feed, deliver_staged_files(spark, data_dir, feed), RUN_CLOCK)
    return warehouse


def land_policy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the staged CSV files and return the raw policy table."""
    return _land(spark, data_dir, POLICIES).log(POLICIES.raw_table).read()


def land_claim_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the staged JSON files and return the raw claim table with three extracted fields."""
    raw = _land(spark, data_dir, CLAIMS).log(CLAIMS.raw_table).read()
    fields = ("claim_id", "policy_number", "claim_status")
    parsed = extract_claim_fields(raw.withColumn("stored", col("raw_data")), *fields)
    return parsed.selectExpr(
        "stored AS raw_data", *fields, "file_name", "load_timestamp"
    )


def stream_land_claim_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the staged claim files in micro-batches and return per-file counts."""
    num_files = (
        read_staged_lines(spark, data_dir, CLAIMS)
        .select("file_name")
        .distinct()
        .count()
    )
    warehouse = create_scratch_warehouse(spark)
    folder = deliver_staged_files(spark, data_dir, CLAIMS)
    files_per_batch = math.ceil(num_files / DEFAULT_NUM_WAVES)
    create_landing_task(
        warehouse, CLAIMS, folder, lambda: RUN_CLOCK, files_per_batch=files_per_batch
    ).drain()
    landed = extract_claim_fields(warehouse.log(CLAIMS.raw_table).read(), "claim_id")
    malformed = (
        warehouse.log("quarantine.malformed_lines").read().select("file_name", "reason")
    )
    return (
        union_by_name([landed, malformed])
        .groupBy("file_name")
        .agg(
            count_if(isnull("reason")).alias("landed_rows"),
            count("reason").alias("malformed_lines"),
            count_distinct("claim_id").alias("distinct_claims"),
        )
    )


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both feeds' staged lines and return the quarantine table for upstream correction."""

    def find_malformed_lines(feed: Feed) -> DataFrame:
        delivery = build_staged_delivery(
            rebalance_scan(read_staged_lines(spark, data_dir, feed))
        )
        return malformed_lines(feed, READERS[feed.name](delivery))

    warehouse = create_scratch_warehouse(spark)
    quarantine_lines(
        warehouse, union_by_name(map(find_malformed_lines, FEEDS)), "staged"
    )
    return warehouse.log("quarantine.malformed_lines").read()


def policy_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unknown columns per staged policy file, which name-based mapping hides."""
    return detect_header_drift(
        build_staged_delivery(read_staged_lines(spark, data_dir, POLICIES))
    )

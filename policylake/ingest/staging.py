"""Access to a dataset's staged files, either as a DataFrame of lines or as a delivery folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from policylake.plans.feeds import CLAIMS, POLICIES, Feed
from policylake.scratch import new_scratch_path
from policylake.sources.dataset import read_table
from policylake.sources.deliveries import write_files

STAGE_TABLES = {POLICIES.name: "policy_stage", CLAIMS.name: "claim_stage"}


def read_staged_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's staged files as rows of file_name, line_no and line_text."""
    return read_table(spark, data_dir, STAGE_TABLES[feed.name])


def deliver_staged_files(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    """Write a feed's staged lines as gzip files and return the new delivery folder."""
    folder = new_scratch_path(spark, f"delivered_{feed.name}")
    lines = read_staged_lines(spark, data_dir, feed)
    write_files(lines, folder, has_header=feed is POLICIES, compression="gzip")
    return folder

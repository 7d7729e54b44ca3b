"""Table size estimates for broadcast and repartitioning decisions."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

MIN_BYTES_PER_TASK = 256 * 1024
DEFAULT_ROW_GROUP_BYTES = 128 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the underlying file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would broadcast the DataFrame in a join without a hint."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def rebalance_scan(scan: DataFrame) -> DataFrame:
    """Repartition a Parquet scan if any task would get at least twice an even share of the rows.

    Parquet splits only at row group boundaries, so a shuffle is worthwhile when rows cost far more
    to parse than to shuffle. A table with a row group for every core is never shuffled.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(scan)
    num_partitions = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes >= num_cores * DEFAULT_ROW_GROUP_BYTES:
        return scan
    row_counts = [
        count for _, count in scan.groupBy(spark_partition_id()).count().collect()
    ]
    target_count = sum(row_counts) / num_partitions
    return (
        _repartition_scan(scan, num_partitions)
        if any(count >= 2 * target_count for count in row_counts)
        else scan
    )


def _repartition_scan(scan: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by file row index if available, as round-robin must sort to be retry-safe."""
    try:
        return scan.repartition(
            num_partitions, scan.metadataColumn("_metadata")["row_index"]
        )
    except AnalysisException:
        return scan.repartition(num_partitions)

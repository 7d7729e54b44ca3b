"""Reconciliation reports that compare table snapshots taken before and after a load.

Each report unions a narrow projection of every table and aggregates once, instead of running a
job per table and metric.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from policylake.functions.hashes import checksum, content
from policylake.operators.joins import broadcast_if_small
from policylake.operators.merge import union_by_name
from policylake.plans import star
from policylake.plans.feeds import FEEDS
from policylake.schemas import MONEY, MONEY_TOTAL
from policylake.sources.tables import KeyedTable
from policylake.sources.warehouse import KEYED_TABLES, Warehouse

TableSnapshots = Mapping[str, DataFrame]
TableReader = Callable[[KeyedTable], DataFrame]

# Number of buckets that a table's keys are hashed into for checksum comparison.
NUM_CHECKSUM_BUCKETS = 1024

_NATURAL_KEYS = {name.split(".")[1]: key[0] for name, (_, key) in KEYED_TABLES.items()}


def snapshot_tables(
    warehouse: Warehouse,
    layers: Sequence[str] = ("validated", "curated"),
    reader: TableReader = KeyedTable.read,
) -> TableSnapshots:
    """Snapshot the layers' tables, keyed by unqualified name. Later loads do not affect them."""
    name_parts = (name.split(".") for name in KEYED_TABLES)
    return {
        table: reader(warehouse.table(f"{layer}.{table}"))
        for layer, table in name_parts
        if layer in layers
    }


def summarize_table_growth(before: TableSnapshots, after: TableSnapshots) -> DataFrame:
    """Return each table's row count, inserted row count and total amount after a load."""
    before_dfs = (
        _select_with_labels(df, name, "before") for name, df in before.items()
    )
    after_dfs = (
        _select_with_labels(df, name, "after", _amount_column(df))
        for name, df in after.items()
    )
    return _group_by_table([*before_dfs, *after_dfs], after).agg(
        _rows("after").alias("row_count"),
        (_rows("after") - _rows("before")).alias("inserted_rows"),
        F.sum("amount").cast(MONEY_TOTAL).alias("amount_total"),
    )


def summarize_star_load(
    before: TableSnapshots, after: TableSnapshots, sources: TableSnapshots
) -> DataFrame:
    """Return insert and update counts and key integrity metrics for each star schema table."""
    projections = []
    for name, df in after.items():
        surrogate_key, natural_key = star.TABLE_KEYS[name]
        null_key_checks = [
            isnull(column) for column in df.columns if column.endswith("_key")
        ]
        is_unlinked = array_contains(array(*null_key_checks), True).alias("is_unlinked")
        key_col = col(surrogate_key).alias("key")
        source_keys = sources[name].select(natural_key).distinct()
        projections += [
            _select_with_labels(before[name], name, "before"),
            _select_with_labels(
                before[name].join(source_keys, natural_key), name, "matched"
            ),
            _select_with_labels(
                df, name, "after", key_col, is_unlinked, _amount_column(df)
            ),
        ]
    return _group_by_table(projections, after).agg(
        (_rows("after") - _rows("before")).alias("inserted_rows"),
        _rows("matched").alias("updated_rows"),
        _rows("after").alias("row_count"),
        count_distinct("key").alias("distinct_keys"),
        count_if("is_unlinked").alias("unlinked_rows"),
        F.sum("amount").cast(MONEY_TOTAL).alias("amount_total"),
    )


def diff_snapshots(before: TableSnapshots, after: TableSnapshots) -> DataFrame:
    """Count each table's added, deleted or changed rows, and rows whose ``updated_at`` changed.

    Every natural key is compared, but row content is shuffled only if its bucket checksum differs.
    """
    projections = []
    for side, snapshots in (("before", before), ("after", after)):
        for name, df in snapshots.items():
            key_cols = (
                col(_NATURAL_KEYS[name]).alias("key"),
                _checksum_bucket(name).alias("slice"),
            )
            content_col = content(df.drop("updated_at").columns).alias("content")
            updated_at = col("updated_at") if "updated_at" in df.columns else lit(None)
            projections.append(
                _select_with_labels(
                    df, name, side, *key_cols, content_col, updated_at.alias("stamp")
                )
            )
    mismatched_buckets = _find_mismatched_buckets(before, after)
    if mismatched_buckets.isEmpty():
        df = union_by_name(projections).withColumn("content", lit(0))
    else:
        df = union_by_name(projections).join(
            mismatched_buckets, ["table_name", "slice"], "left"
        )
        df = df.withColumn("content", expr("if(differs, content, array())"))
    per_key_df = df.groupBy("table_name", "key").agg(
        *(
            F.max(when(col("side") == side, col(name))).alias(f"{name}_{side}")
            for name in ("content", "stamp")
            for side in ("before", "after")
        )
    )
    return _group_by_table([per_key_df], after).agg(
        count("content_before").alias("rows_before"),
        count("content_after").alias("rows_after"),
        count_if(expr("content_before IS DISTINCT FROM content_after")).alias(
            "changed_rows"
        ),
        count_if(expr("stamp_before != stamp_after")).alias("restamped_rows"),
    )


def _find_mismatched_buckets(
    before: TableSnapshots, after: TableSnapshots
) -> DataFrame:
    """Return the buckets of each table whose checksums differ between the two snapshots."""
    checksums = union_by_name(
        df.groupBy(_checksum_bucket(name).alias("slice"))
        .agg(checksum(df.drop("updated_at").columns).alias(side))
        .withColumn("table_name", lit(name))
        for side, snapshots in (("before", before), ("after", after))
        for name, df in snapshots.items()
    )
    differs = expr("max(before) IS DISTINCT FROM max(after)").alias("differs")
    return broadcast_if_small(
        checksums.groupBy("table_name", "slice").agg(differs).filter("differs")
    )


def _checksum_bucket(table_name: str) -> Column:
    return pmod(xxhash64(_NATURAL_KEYS[table_name]), lit(NUM_CHECKSUM_BUCKETS))


def _select_with_labels(
    df: DataFrame, table_name: str, side: str, *columns: Column
) -> DataFrame:
    return df.select(
        lit(table_name).alias("table_name"), lit(side).alias("side"), *columns
    )


def _amount_column(df: DataFrame) -> Column:
    """Return the table's premium or incurred cost column, or null if it has neither."""
    amount_cols = [col(feed.amount) for feed in FEEDS if feed.amount in df.columns]
    return (amount_cols[0] if amount_cols else lit(None).cast(MONEY)).alias("amount")


def _rows(side: str) -> Column:
    return count_if(col("side") == side)


def _group_by_table(
    dfs: Sequence[DataFrame], table_names: Iterable[str]
) -> GroupedData:
    """Group rows by ``table_name``, adding a placeholder row per table so empty tables appear."""
    placeholders = (
        dfs[0]
        .sparkSession.range(1)
        .select(explode(lit([*table_names])).alias("table_name"))
    )
    return union_by_name([*dfs, placeholders]).groupBy("table_name")

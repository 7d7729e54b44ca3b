"""Filter wide stored rows by file position without shuffling them.

Rows are selected using a few columns and their position in the file. The selection is applied to
the scan as a bitmap, so the full rows are shuffled only if the bitmap is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    desc,
    expr,
    lead,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from policylake.operators.joins import broadcast_if_small, skew_safe_join
from policylake.operators.ranking import top_per_group
from policylake.scratch import materialize

ROW_POSITION_COLUMNS = ("_file", "_row")

_WORD = "_row DIV 64"
_BIT = "shiftleft(1L, int(_row % 64))"


def placed(scan: DataFrame) -> DataFrame:
    """Add ``ROW_POSITION_COLUMNS`` to a Parquet scan. Any other input is materialized first."""
    if set(ROW_POSITION_COLUMNS) <= set(scan.columns):
        return scan
    try:
        metadata = scan.metadataColumn("_metadata")
        return scan.withColumns(
            {"_file": xxhash64(metadata["file_path"]), "_row": metadata["row_index"]}
        )
    except AnalysisException:
        return placed(materialize(scan))


def with_unique_row_positions(rows: DataFrame) -> DataFrame:
    """Add unique row positions to any DataFrame, materializing it if a join duplicated them."""
    rows = placed(rows)
    if (
        _build_position_bitmaps(rows)
        .filter(bit_count("_bits") < col("_rows"))
        .isEmpty()
    ):
        return rows
    return placed(materialize(rows.drop(*ROW_POSITION_COLUMNS)))


def get_latest_row_positions(
    rows: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the latest row's position for each untied key, and all row positions for tied keys.

    Rows are ranked by ``order_cols`` descending. The top two per key are enough to detect a tie, so
    a hot key's rows are never all shuffled to one task.
    """
    top_two = top_per_group(
        rows, key, [desc(name) for name in order_cols], 2, "_position"
    )
    runner_up = lead(struct(*order_cols)).over(
        Window.partitionBy(*key).orderBy("_position")
    )
    tied_key = when(runner_up == struct(*order_cols), struct(*key))
    latest_df = top_two.withColumn("_tied_key", tied_key).filter("_position = 1")
    latest_df = materialize(latest_df.select(*ROW_POSITION_COLUMNS, "_tied_key"))
    tied_keys = latest_df.filter("_tied_key IS NOT NULL").select("_tied_key.*")
    tied_df = skew_safe_join(rows, tied_keys, key, "left_semi")
    return latest_df.filter("_tied_key IS NULL").select(
        *ROW_POSITION_COLUMNS
    ), tied_df.select(*ROW_POSITION_COLUMNS)


def at_places(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Keep rows whose position is in ``places``. Both inputs need ``ROW_POSITION_COLUMNS``."""
    return _with_bitmap_flag(rows, places).filter("_is_marked").select(*rows.columns)


def exclude_row_positions(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Drop rows whose position is in ``places``. Both inputs need ``ROW_POSITION_COLUMNS``."""
    return (
        _with_bitmap_flag(rows, places).filter("NOT _is_marked").select(*rows.columns)
    )


def _with_bitmap_flag(rows: DataFrame, places: DataFrame) -> DataFrame:
    bitmaps = broadcast_if_small(_build_position_bitmaps(places).drop("_rows"))
    rows = rows.withColumn("_word", expr(_WORD)).join(
        bitmaps, ["_file", "_word"], "left"
    )
    return rows.withColumn(
        "_is_marked", zeroifnull("_bits").bitwiseAND(expr(_BIT)) != 0
    )


def _build_position_bitmaps(places: DataFrame) -> DataFrame:
    return places.groupBy("_file", expr(_WORD).alias("_word")).agg(
        bit_or(expr(_BIT)).alias("_bits"), count("*").alias("_rows")
    )

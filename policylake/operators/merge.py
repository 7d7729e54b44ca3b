"""Union, upsert and update operators. Source DataFrames must have one row per key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from policylake.operators.joins import skew_safe_join


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    source_keys: DataFrame | None = None,
) -> DataFrame:
    """Replace matched rows entirely (including nulls), insert new keys, and keep all other rows.

    Pass ``source_keys``, a cheaper DataFrame with the same keys, to avoid recomputing ``source``.
    """
    keys_df = (source if source_keys is None else source_keys).select(*key)
    return skew_safe_join(target, keys_df, key, "left_anti").unionByName(source)


def drop_superseded_rows(
    df: DataFrame, upserts: DataFrame, key: Sequence[str], sequence_col: str
) -> DataFrame:
    """Drop rows whose key appears in ``upserts`` with a higher ``sequence_col`` value.

    Applies any number of upserts in a single join against only their keys, so wide rows are not
    shuffled as long as those keys are small enough to broadcast.
    """
    return _join_later_upserts(df, upserts, key, sequence_col, "left_anti")


def get_superseded_rows(
    df: DataFrame, upserts: DataFrame, key: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the rows that ``drop_superseded_rows`` removes."""
    return _join_later_upserts(df, upserts, key, sequence_col, "left_semi")


def _join_later_upserts(
    df: DataFrame, upserts: DataFrame, key: Sequence[str], sequence_col: str, how: str
) -> DataFrame:
    keys_df = upserts.select(*key, col(sequence_col).alias("_rewritten_in"))
    return skew_safe_join(
        df, keys_df, key, how, where=col("_rewritten_in") > col(sequence_col)
    )


def update_matched(
    target: DataFrame, source: DataFrame, key: str, keep_unmatched: bool = True
) -> DataFrame:
    """Update matched rows with the columns in ``source``, including nulls. Keep other columns."""
    update_cols = [name for name in source.columns if name != key]
    if not keep_unmatched:
        return source.join(target.drop(*update_cols), key).select(*target.columns)
    updates = source.select(key, struct(*update_cols).alias("_new"))
    return target.join(updates, key, "left").selectExpr(
        *(
            (
                f"if(_new IS NULL, {name}, _new.{name}) AS {name}"
                if name in update_cols
                else name
            )
            for name in target.columns
        )
    )

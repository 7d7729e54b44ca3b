"""Array expressions whose cost is linear in document length."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    inline,
    lit,
    sequence,
    transform,
    when,
)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression captured by a lambda for every element, even if it is defined
    as a separate column. Only lambda arguments are not inlined.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column, step: int = 1) -> Column:
    """Return ``range(0, count, step)`` as an array. Plain ``sequence`` descends on an empty range."""
    return when(count > 0, sequence(lit(0), count - 1, lit(step))).otherwise(array())


def array_or_empty(values: Column | str) -> Column:
    """Return the array column with nulls replaced by an empty array."""
    return coalesce(values, array())


def typed_literal(value: object, data_type: str) -> Column:
    """Build a nested literal as a single plan node, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small literal DataFrame. Unlike ``createDataFrame``, this needs no Python workers."""
    rows_literal = typed_literal(rows, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_literal))

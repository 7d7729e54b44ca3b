"""Iterative proportional fitting of a pre-aggregated two-way table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from policylake.filesystem import ScratchDirectory
from policylake.scratch import new_scratch_path

ITERATIONS_PER_WRITE = 5
MAX_ITERATIONS = 200_000


def with_balanced_rate(
    cells: DataFrame,
    row_key: str,
    column_key: str,
    weight_col: str,
    total_col: str,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Add ``rate``, a row factor times a column factor, to cells with positive weights and totals.

    The row and column sums of ``weight_col * rate`` match those of ``total_col``. Rows and columns
    are rescaled alternately until every rate's relative change in an iteration is within
    ``tolerance``. Each window partition holds one cell per level of the other dimension. Only the
    latest checkpoint is kept on disk.
    """
    spark, rate = cells.sparkSession, col("rate")
    checkpoint_root = new_scratch_path(spark, "balancing")
    previous_checkpoint = None
    cells = cells.withColumn("rate", lit(1.0))
    for _ in range(0, MAX_ITERATIONS, ITERATIONS_PER_WRITE):
        for _ in range(ITERATIONS_PER_WRITE):
            cells = cells.withColumn("_before", rate)
            for window in map(Window.partitionBy, (row_key, column_key)):
                scale = F.sum(total_col).over(window) / F.sum(
                    col(weight_col) * rate
                ).over(window)
                cells = cells.withColumn("rate", rate * scale)
        checkpoint = ScratchDirectory(spark, checkpoint_root, "state")
        cells.write.parquet(checkpoint.path)
        cells = spark.read.schema(cells.schema).parquet(checkpoint.path)
        if previous_checkpoint:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
        if cells.filter(F.abs(rate / col("_before") - 1) > tolerance).isEmpty():
            return cells.drop("_before")
    raise ArithmeticError(f"The table is not balanced after {MAX_ITERATIONS} sweeps.")

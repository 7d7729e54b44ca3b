"""A named streaming query that runs once or on an interval, and can be suspended and resumed."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from policylake.filesystem import FileSystem
from policylake.scratch import scratch_scope
from policylake.sources.warehouse import Warehouse

_POLL_INTERVAL_SECONDS = 0.05


def get_consumed_files(warehouse: Warehouse, task_name: str, source: int) -> DataFrame:
    """Return the ``path`` of each file a task's committed micro-batches read from its n-th source.

    This reads the task's checkpoint, so it works whether or not the task is running.
    """
    spark = warehouse.spark
    checkpoint_dir = warehouse.path(f"checkpoints.{task_name}")
    fs = FileSystem(spark, checkpoint_dir)
    committed_ids = [
        int(name) for name in fs.names_in(f"{checkpoint_dir}/commits") if name.isdigit()
    ]
    offset = "-"
    if committed_ids:
        (offset_log,) = spark.read.text(
            f"{checkpoint_dir}/offsets/{max(committed_ids)}", wholetext=True
        ).first()
        _version, _metadata, *offsets = offset_log.splitlines()
        offset = offsets[source]
    if offset == "-":
        return spark.range(0).select(lit("").alias("path"))
    source_log_df = spark.read.json(
        f"{checkpoint_dir}/sources/{source}", "path string, batchId long"
    )
    return source_log_df.filter(
        col("batchId") <= json.loads(offset)["logOffset"]
    ).select("path")


class Task:
    """Calls ``process_batch`` with each micro-batch of ``source`` and its batch name.

    Progress is checkpointed in the warehouse, so a new ``Task`` with the same name resumes where
    the previous one stopped. An interrupted micro-batch is retried under the same name, which lets
    the tables apply it exactly once. ``process_batch`` is not called when there are no new rows.
    ``prepare`` runs every time the task starts.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        source: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
        interval: timedelta,
        prepare: Callable[[], None] = lambda: None,
    ):
        self.name = name
        self.interval = interval
        self._checkpoint = warehouse.path(f"checkpoints.{name}")
        self._source = source
        self._apply = process_batch
        self._prepare = prepare
        self._query: StreamingQuery | None = None
        self._failure: Exception | None = None

    @property
    def is_running(self) -> bool:
        return self._query is not None and self._query.isActive

    def drain(self) -> None:
        """Process all available data, then stop."""
        self._start(availableNow=True)
        self._await()

    def resume(self) -> None:
        """Start the query in the background, triggering immediately and then at every interval."""
        if not self.is_running:
            self._start(
                processingTime=f"{self.interval // timedelta(milliseconds=1)} milliseconds"
            )

    def wait_until_idle(self) -> None:
        """Block until a resumed task is between triggers. Raise its error if it has failed."""
        self._wait_for(self._is_idle)

    def suspend(self) -> None:
        """Wait for the active trigger to finish, then stop, even if more rows are pending."""
        if self.is_running:
            last_trigger_time = self._last_turn()
            self._wait_for(
                lambda: self._is_idle() or self._last_turn() != last_trigger_time
            )
            self._query.stop()

    def _wait_for(self, condition: Callable[[], bool]) -> None:
        while self._query is not None and not self._await(_POLL_INTERVAL_SECONDS):
            if condition():
                return

    def _last_turn(self) -> str | None:
        """Return the start timestamp of the last completed trigger."""
        progress = self._query.lastProgress
        return progress["timestamp"] if progress else None

    def _is_idle(self) -> bool:
        return (
            self._last_turn() is not None and not self._query.status["isTriggerActive"]
        )

    def _start(self, **trigger_options: str | bool) -> None:
        self._prepare()
        self._failure = None
        self._query = (
            self._source.writeStream.outputMode("update")
            .option("checkpointLocation", self._checkpoint)
            .foreachBatch(self._run_batch)
            .trigger(**trigger_options)
            .start()
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            with scratch_scope(batch_df.sparkSession):
                self._apply(batch_df, f"{self.name}-{batch_id:08d}")
        except Exception as exc:
            self._failure = exc
            raise

    def _await(self, timeout: float | None = None) -> bool | None:
        """Call ``awaitTermination``, raising the original batch error, not Spark's wrapper."""
        try:
            return self._query.awaitTermination(timeout)
        except StreamingQueryException:
            if self._failure is not None:
                raise self._failure from None
            raise

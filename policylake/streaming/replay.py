"""Backfill raw history into a warehouse in its original arrival order."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from policylake.functions.times import timestamp_literal
from policylake.operators.merge import union_by_name
from policylake.session import run_together
from policylake.sources.warehouse import Warehouse
from policylake.streaming.task import Task

DEFAULT_NUM_WAVES = 3


@dataclass(frozen=True)
class Wave:
    """The complete loads of one period, staged for their raw tables but not yet published."""

    warehouse: Warehouse
    batch: str
    staged_folders: Mapping[str, str]

    def arrive(self) -> None:
        """Publish the staged loads to their raw tables, simulating ingestion."""
        for table, folder in self.staged_folders.items():
            self.warehouse.log(table).publish(folder, self.batch)


def stage_waves(
    warehouse: Warehouse,
    history: Mapping[str, DataFrame],
    cutoffs: Sequence[datetime] | None = None,
) -> list[Wave]:
    """Split each raw table's rows in ``history`` at the given load times and stage them as waves.

    By default, the time range is split into ``DEFAULT_NUM_WAVES`` periods of equal length.
    """
    bounds = [
        datetime.min,
        *(_compute_even_cutoffs(history.values()) if cutoffs is None else cutoffs),
        datetime.max,
    ]

    def stage_wave(index: int, start: datetime, end: datetime) -> Wave:
        loaded_at = col("load_timestamp")
        in_period = (loaded_at >= timestamp_literal(start)) & (
            loaded_at < timestamp_literal(end)
        )
        write_jobs = [
            partial(warehouse.log(table).stage, df.filter(in_period))
            for table, df in history.items()
        ]
        folders = run_together(warehouse.spark, *write_jobs)
        return Wave(
            warehouse, f"replay-{index:04d}", dict(zip(history, folders, strict=True))
        )

    staging_jobs = (
        partial(stage_wave, index, *period)
        for index, period in enumerate(pairwise(bounds))
    )
    return run_together(warehouse.spark, *staging_jobs)


def replay(waves: Iterable[Wave], *tasks: Task) -> None:
    """Publish the waves in order, draining the tasks concurrently after each one.

    The tasks receive the same input as in a live run: complete loads, oldest first, over several
    micro-batches. They restart from their checkpoints for every wave.
    """
    for wave in waves:
        wave.arrive()
        run_together(wave.warehouse.spark, *(task.drain for task in tasks))


def _compute_even_cutoffs(history_dfs: Iterable[DataFrame]) -> list[datetime]:
    load_times_df = union_by_name(df.select("load_timestamp") for df in history_dfs)
    start, end = load_times_df.agg(
        F.min("load_timestamp"), F.max("load_timestamp")
    ).first()
    return (
        []
        if start is None
        else [
            start + (end - start) * i / DEFAULT_NUM_WAVES
            for i in range(1, DEFAULT_NUM_WAVES)
        ]
    )

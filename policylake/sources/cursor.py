"""Checkpointing for batch jobs that read an append-only table incrementally."""

from __future__ import annotations

from collections.abc import Iterable

from policylake.filesystem import FileSystem
from policylake.sources.tables import AppendTable
from policylake.sources.warehouse import Warehouse


class BatchCursor:
    """Track the batches a job has processed.

    A batch is reprocessed if the job stops before marking it with ``advance``.
    """

    def __init__(self, warehouse: Warehouse, job: str, table: AppendTable):
        self._table = table
        self._marks = warehouse.path(f"checkpoints.{job}")
        self._files = FileSystem(warehouse.spark, self._marks)

    def pending(self) -> list[str]:
        return sorted(
            set(self._table.batches()) - set(self._files.names_in(self._marks))
        )

    def advance(self, batches: Iterable[str]) -> None:
        for batch in batches:
            self._files.make_folder(f"{self._marks}/{batch}")

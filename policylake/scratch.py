"""Scratch storage for intermediate results, in a folder shared by all executors.

Each process creates its own subfolder and removes it on exit.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from policylake.filesystem import FileSystem, ScratchDirectory

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_process_folders: dict[str, ScratchDirectory] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, or this application's own one inside it.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    app_dir = sc.getCheckpointDir()
    if configured_dir:
        configured_dir = FileSystem(spark, configured_dir).absolute(configured_dir)
        return (
            app_dir
            if app_dir and app_dir.startswith(f"{configured_dir}/")
            else configured_dir
        )
    if app_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="policylake-"))
    return sc.getCheckpointDir()


def get_process_folder(spark: SparkSession) -> str:
    """Return this process's scratch folder under the shared folder."""
    shared_dir = get_shared_folder(spark)
    return _process_folders.setdefault(
        shared_dir, ScratchDirectory(spark, shared_dir, "policylake")
    ).path


@atexit.register
def _remove_process_folders() -> None:
    # An interrupt may have already stopped the JVM, in which case the folders cannot be removed.
    with suppress(Py4JError, ConnectionError):
        for folder in _process_folders.values():
            folder.remove()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the current scratch folder."""
    return f"{_get_current_folder(spark)}/{label}_{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up a step's intermediate results on exit so that they do not accumulate.

    The step must write its output to a table and not return DataFrames that read those results.
    """
    folder = ScratchDirectory(spark, _get_current_folder(spark), "step")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or get_process_folder(spark)


def materialize(rows: DataFrame, dense: bool = False) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so executor loss cannot change them.

    This truncates the lineage like ``checkpoint``, but the copy is compressed, supports column
    pruning and gives the optimizer an accurate size. Set ``dense`` to compress wide rows with zstd.
    """
    return _write_and_read_back(
        rows, new_scratch_path(rows.sparkSession, "rows"), "zstd" if dense else None
    )


def materialize_and_measure(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its Parquet size in bytes."""
    folder = new_scratch_path(rows.sparkSession, "rows")
    return _write_and_read_back(rows, folder), FileSystem(
        rows.sparkSession, folder
    ).size(folder)


def _write_and_read_back(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)

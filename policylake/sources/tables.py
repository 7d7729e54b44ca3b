"""Tables backed by plain Parquet folders, which support neither MERGE nor transactions.

Every write goes to a staging folder that is renamed into place on completion, so batches are
committed atomically and a failed job leaves the table unchanged. Writes are identified by batch
name, so retries after a crash are idempotent. A keyed table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain, islice, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from policylake.filesystem import (
    FileSystem,
    ScratchDirectory,
    parse_numbered_path,
    build_numbered_path,
)
from policylake.operators.joins import filter_by_keys
from policylake.operators.merge import (
    drop_superseded_rows,
    get_superseded_rows,
    union_by_name,
)
from policylake.operators.places import (
    ROW_POSITION_COLUMNS,
    exclude_row_positions,
    placed,
)
from policylake.operators.sizing import is_broadcastable
from policylake.schemas import LONG, extend_schema

# By default a file stream skips files that are a week older than the newest one it has seen.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Name of the batch holding the pre-existing rows that a table was initialized with.
INITIAL_BATCH = "0000000000-opening"


class AppendTable:
    """An append-only table, written one named batch at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.location = f"{path}/batches"
        self._staging = f"{path}/staging"
        self._adoption_note = f"{path}/adopted"
        self._write_options = write_options or {}
        self._files = FileSystem(spark, path)

    def create(self) -> None:
        """Create the table's folder so that it can be streamed or listed while still empty."""
        self._files.make_folder(self.location)

    def open_with(self, df: DataFrame) -> None:
        """Initialize the table with a copy of ``df``. Repeated calls are no-ops."""
        self.append(df, INITIAL_BATCH)

    def adopt(self, parquet_path: str) -> None:
        """Initialize an empty table from external Parquet data, read in place and never modified."""
        if not self.batches():
            absolute_path = FileSystem(self.spark, parquet_path).absolute(parquet_path)
            self._files.write_text(self._adoption_note, absolute_path)

    def adopted_path(self) -> str | None:
        """Return the external path registered by ``adopt``, if any."""
        if not self._files.exists(self._adoption_note):
            return None
        return self._files.read_text(self._adoption_note)

    def batches(self) -> list[str]:
        """Return all batch names in sorted order."""
        external_batches = (
            [INITIAL_BATCH] if self._files.exists(self._adoption_note) else []
        )
        return external_batches + self._files.names_in(self.location)

    def folder(self, batch: str) -> str:
        """Return the folder containing a batch's data."""
        external_path = self.adopted_path() if batch == INITIAL_BATCH else None
        return external_path or f"{self.location}/{batch}"

    def has_batch(self, batch: str) -> bool:
        is_external = batch == INITIAL_BATCH and self._files.exists(self._adoption_note)
        return is_external or self._files.exists(f"{self.location}/{batch}")

    def append(self, df: DataFrame, batch: str) -> None:
        """Append ``df``, unless a batch with this name already exists."""
        if not self.has_batch(batch):
            self.publish(self.stage(df), batch)

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a staging folder hidden from readers and return its path for ``publish``."""
        folder = ScratchDirectory(self.spark, self._staging, "batch")
        conformed_df = df.selectExpr(*self.schema.names).to(self.schema)
        try:
            conformed_df.write.options(**self._write_options).parquet(folder.path)
        except Exception:
            folder.remove()
            raise
        return folder.path

    def publish(self, staging_path: str, batch: str) -> None:
        """Commit a staged batch atomically."""
        target_path = f"{self.location}/{batch}"
        self._files.make_folder(target_path.rpartition("/")[0])
        self._files.move(staging_path, target_path)

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches, or all currently committed batches by default."""
        folders = [
            self.folder(name)
            for name in (self.batches() if batches is None else batches)
        ]
        return _read_folders(self.spark, self.schema, folders)

    def stream(self) -> DataFrame:
        """Stream the table from the beginning. A batch is never split across micro-batches."""
        return union_by_name(self._file_streams())

    def placed_stream(self) -> DataFrame:
        """Stream the table with ``ROW_POSITION_COLUMNS``, which cannot be derived from a micro-batch."""
        return union_by_name(map(placed, self._file_streams()))

    def _file_streams(self) -> Iterator[DataFrame]:
        self.create()
        for path in filter(None, (self.location, self.adopted_path())):
            yield self.spark.readStream.schema(self.schema).options(
                **ALL_FILES_OPTIONS
            ).parquet(path)


class VersionFolders(NamedTuple):
    """The folders of a keyed table version: at most one snapshot, plus subsequent changes."""

    snapshot: list[str]
    changes: list[str]


class KeyedTable:
    """A merge-on-read table with one current row per key, stored as a snapshot plus later upserts.

    An upsert writes only its own rows, so its cost scales with the batch rather than the table, and
    those rows also serve as the table's change feed. Writes are versioned; version 0 is the table's
    initial state.

    Once a read spans ``compact_after`` change folders, they are compacted into one, or into a new
    snapshot if they make up at least ``compact_ratio`` of the table's size. This keeps read and write
    costs from growing with the table's history, without rewriting a large table for small changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        compact_after: int = 24,
        compact_ratio: float = 0.05,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self._compact_after = compact_after
        self._compact_share = compact_ratio
        self._files = FileSystem(spark, path)
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self._upserts = AppendTable(
            spark, f"{path}/upserts", extend_schema(schema, version=LONG)
        )
        self._folds = AppendTable(spark, f"{path}/folds", self._upserts.schema)

    def create(self) -> None:
        """Create the table's folders. This does not affect ``is_new``."""
        self._upserts.create()

    def is_new(self) -> bool:
        """Return whether the table has never been initialized or written to."""
        return not any(self.folders())

    def open_with(self, df: DataFrame) -> None:
        """Initialize a new table with a copy of ``df``."""
        if self.is_new():
            self._snapshots.open_with(df)

    def adopt(self, parquet_path: str) -> None:
        """Initialize a new table from external Parquet data, read in place and never modified."""
        if self.is_new():
            self._snapshots.adopt(parquet_path)

    def version(self) -> int:
        """Return the latest committed version."""
        batch_listings = map(self._newest_first, (self._upserts, self._snapshots))
        return max(
            _parse_version(next(names, INITIAL_BATCH)) for names in batch_listings
        )

    def version_before(self, batch: str) -> int:
        """Return the version preceding ``batch``, or the current one if it is not yet committed."""
        batch_version = self._upserted_as(batch)
        return self.version() if batch_version is None else batch_version - 1

    def last_batch(self) -> str | None:
        """Return the batch name of the latest upsert, if any."""
        return next(
            (
                parse_numbered_path(name)[1]
                for name in self._newest_first(self._upserts)
            ),
            None,
        )

    def folders(self, version: int | None = None) -> VersionFolders:
        """Return the snapshot and change folders for ``version`` (default: latest)."""
        # List the upserts first so that the result stays consistent during a concurrent write.
        upserts = self._newest_first(self._upserts, version)
        upserts = chain(list(islice(upserts, 1)), upserts)
        snapshot = next(self._newest_first(self._snapshots, version), INITIAL_BATCH)
        compacted = list(
            islice(
                _versions_after(snapshot, self._newest_first(self._folds, version)), 1
            )
        )
        uncompacted = reversed(
            list(_versions_after(compacted[0] if compacted else snapshot, upserts))
        )
        return VersionFolders(
            (
                [self._snapshots.folder(snapshot)]
                if self._snapshots.has_batch(snapshot)
                else []
            ),
            [
                *map(self._folds.folder, compacted),
                *map(self._upserts.folder, uncompacted),
            ],
        )

    def read(
        self,
        version: int | None = None,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest). Later writes are not visible.

        ``prefilter`` is applied to the stored rows before they are merged with later upserts. If the
        merge needs a shuffle, only the matching rows are shuffled rather than the whole snapshot.
        """
        return self._current_rows(self.folders(version), prefilter)

    def read_in_place(self, version: int | None = None) -> DataFrame:
        """Like ``read``, but shuffle only the keys. Use for full-row or repeated reads.

        Superseded rows are computed eagerly and materialized as an intermediate result.
        """
        return self.placed_rows(version).drop(*ROW_POSITION_COLUMNS)

    def placed_rows(self, version: int | None = None) -> DataFrame:
        """Like ``read_in_place``, but include the ``ROW_POSITION_COLUMNS``."""
        snapshot, changes = self.folders(version)
        if snapshot:
            snapshot_df = placed(_read_folders(self.spark, self.schema, snapshot))
        else:
            snapshot_df = _read_folders(
                self.spark, extend_schema(self.schema, _file=LONG, _row=LONG), []
            )
        if not changes:
            return snapshot_df
        upsert_dfs = (
            placed(self._changes_in(paths))
            for paths in (changes[:-1], changes[-1:])
            if paths
        )
        *older_dfs, latest_df = snapshot_df.withColumn("version", lit(0)), *upsert_dfs
        superseded = get_superseded_rows(
            union_by_name(older_dfs), self._changes_in(changes), self.key, "version"
        )
        return union_by_name(
            [exclude_row_positions(union_by_name(older_dfs), superseded), latest_df]
        ).drop("version")

    def read_having(
        self, batch: DataFrame, column: str, version: int | None = None
    ) -> DataFrame:
        """Read the rows whose ``column`` value appears in ``batch``."""
        return self.read(version, lambda df: filter_by_keys(df, batch, column))

    def stored_rows(self) -> DataFrame:
        """Read the snapshot and changes without deduplicating, which avoids a join.

        Use only where superseded rows cannot affect the result, such as checking whether a key
        exists or finding the maximum surrogate key.
        """
        snapshot, changes = self.folders()
        snapshot_df = _read_folders(self.spark, self.schema, snapshot)
        return (
            snapshot_df.union(self._changes_in(changes).drop("version"))
            if changes
            else snapshot_df
        )

    def read_needs_shuffle(self, version: int) -> bool:
        """Return whether the upserts since the last snapshot have too many keys to broadcast."""
        changes = self.folders(version).changes
        keys_df = self._changes_in(changes).select(*self.key, "version")
        return bool(changes) and not is_broadcastable(keys_df)

    def upserted_rows(self, after: int = 0, until: int | None = None) -> DataFrame:
        """Return every row upserted in versions ``(after, until]``, with its commit ``version``."""
        return self._changes_in(self._upserts_between(after, until))

    def changed_rows(self, after: int = 0, until: int | None = None) -> DataFrame:
        """Return the latest row for each key upserted in versions ``(after, until]``."""
        return self._current_rows(
            VersionFolders([], self._upserts_between(after, until))
        )

    def change_stream(self) -> DataFrame:
        """Return ``upserted_rows`` as a streaming DataFrame."""
        return self._upserts.stream()

    def upsert(self, df: DataFrame, batch: str) -> None:
        """Upsert ``df`` by key, unless this batch has already been committed."""
        if self._upserted_as(batch) is not None:
            return
        version = self.version() + 1
        version_col = lit(version)
        self._files.make_folder(f"{self.path}/attempts/{batch}/{version}")
        self._upserts.append(
            df.withColumn("version", version_col), build_numbered_path(version, batch)
        )

        snapshot, changes = self.folders()
        if len(changes) < self._compact_after:
            return
        if self._size(changes) >= self._compact_share * self._size(snapshot + changes):
            self.compact()
        else:
            compacted_df = self._current_rows(VersionFolders([], changes)).withColumn(
                "version", version_col
            )
            self._folds.append(
                compacted_df.hint("rebalance"), build_numbered_path(version, "folded")
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with a new snapshot. Cheaper than an upsert when most rows change."""
        self._snapshots.append(df, build_numbered_path(self.version() + 1, "replaced"))

    def compact(self) -> None:
        """Merge any changes since the last snapshot into a new snapshot of evenly sized files."""
        if self.folders().changes:
            name = build_numbered_path(self.version(), "compacted")
            self._snapshots.append(self.read().hint("rebalance"), name)

    def _current_rows(
        self,
        folders: VersionFolders,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        snapshot_df = _read_folders(self.spark, self.schema, folders.snapshot)
        changes = folders.changes
        if not changes:
            return prefilter(snapshot_df)
        older_df = prefilter(
            snapshot_df.withColumn("version", lit(0)).union(
                self._changes_in(changes[:-1])
            )
        )
        current_df = drop_superseded_rows(
            older_df, self._changes_in(changes), self.key, "version"
        )
        return current_df.union(prefilter(self._changes_in(changes[-1:]))).drop(
            "version"
        )

    def _changes_in(self, folders: Sequence[str]) -> DataFrame:
        return _read_folders(self.spark, self._upserts.schema, folders)

    def _newest_first(
        self, table: AppendTable, until: int | None = None
    ) -> Iterator[str]:
        return self._files.newest_first(table.location, until)

    def _upserts_between(self, after: int, until: int | None) -> list[str]:
        names = _versions_after(
            build_numbered_path(after, ""), self._newest_first(self._upserts, until)
        )
        return sorted(map(self._upserts.folder, names))

    def _upserted_as(self, batch: str) -> int | None:
        attempted_versions = map(
            int, self._files.names_in(f"{self.path}/attempts/{batch}")
        )
        return next(
            (
                v
                for v in attempted_versions
                if self._upserts.has_batch(build_numbered_path(v, batch))
            ),
            None,
        )

    def _size(self, folders: Sequence[str]) -> int:
        return sum(FileSystem(self.spark, folder).size(folder) for folder in folders)


def _read_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    if not folders:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins with it.
        return spark.range(0).limit(0).to(schema)
    return spark.read.schema(schema).parquet(*folders)


def _parse_version(name: str) -> int:
    return parse_numbered_path(name)[0]


def _versions_after(name: str, names_descending: Iterator[str]) -> Iterator[str]:
    return takewhile(
        lambda candidate: _parse_version(candidate) > _parse_version(name),
        names_descending,
    )

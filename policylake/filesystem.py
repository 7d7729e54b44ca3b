"""File system operations not provided by Spark's reader and writer APIs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def build_numbered_path(number: int, label: str) -> str:
    """Build a numbered path, sharded by 10,000s and 100s to keep directory listings small."""
    return f"{number // 10_000:06d}/{number // 100 % 100:02d}/{number:010d}-{label}"


def parse_numbered_path(path: str) -> tuple[int, str]:
    """Extract the number and label from a path created by ``build_numbered_path``."""
    number, _, label = path.rpartition("/")[2].partition("-")
    return int(number), label


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. Never deletes or overwrites."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        if not self.exists(path):
            self._system.mkdirs(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        # Join the paths in the JVM to fetch them in one Py4J call instead of three per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def newest_first(
        self, directory: str, max_number: int | None = None, prefix: str = ""
    ) -> Iterator[str]:
        """Yield a directory's numbered paths in descending order, up to ``max_number`` inclusive.

        Subdirectories are listed lazily. See ``build_numbered_path`` for the layout.
        """
        for entry in reversed(self.names_in(f"{directory}/{prefix}")):
            relative_path = prefix + entry
            if max_number is None or relative_path < build_numbered_path(
                max_number + 1, ""
            ):
                if entry.isdigit():
                    yield from self.newest_first(
                        directory, max_number, f"{relative_path}/"
                    )
                elif prefix:
                    yield relative_path

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Could not move {source} to {target}.")

    def write_text(self, path: str, text: str) -> None:
        """Write a short string to a new file, in the format expected by ``read_text``."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.writeUTF(text)
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return stream.readUTF()
        finally:
            stream.close()


class ScratchDirectory(FileSystem):
    """A randomly named temporary directory under ``parent``. Only these are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/{label}_{uuid.uuid4().hex}"

    def remove(self) -> None:
        self._system.delete(self._path(self.path), True)

"""Read delivered text files as numbered lines, and write staged lines back to files.

A delivery folder contains plain files, optionally in subfolders. A large file may arrive in parts,
as ``file_name=<URL-encoded name>/line_offset=<n>/<part>``, where ``n`` is added to a line number
within the part to give the line number within the file. Each part of a CSV file repeats the header.
A file name too long for a partition folder is replaced with ``~<SHA-256>``. Each of its parts then
starts with the encoded name and a tab.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    first,
    floor,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substr,
    substring_index,
    url_decode,
    url_encode,
    when,
    xxhash64,
    zeroifnull,
)

from policylake.filesystem import FileSystem
from policylake.functions.text import null_if_empty
from policylake.operators.joins import broadcast_if_small, skew_safe_join
from policylake.sources.tables import ALL_FILES_OPTIONS

LINES_PER_PART = 500_000

# Spark re-escapes partition values, which can triple their length, and folder names are limited to 255 bytes.
MAX_ENCODED_NAME_LENGTH = 80

_PART_PATH_PATTERN = r"/file_name=([^/]*)/line_offset=(-?\d+)/[^/]*\z"


class Delivery(NamedTuple):
    """Delivered text lines, plus the first line of each ``source`` (a file or file part)."""

    lines: DataFrame
    """Columns: source, file_name, line_no, line_text, is_first; plus location and stamp if read from files."""
    first_lines: DataFrame
    """Columns: source, line_text."""


def build_staged_delivery(staged_df: DataFrame) -> Delivery:
    """Build a ``Delivery`` from a staging table with file_name, line_no and line_text columns."""
    lines = staged_df.withColumns(
        {"source": col("file_name"), "is_first": col("line_no") == 1}
    )
    first_lines = lines.filter("is_first").select("source", "line_text")
    return Delivery(lines, broadcast_if_small(first_lines))


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a folder's files as lines for ``number_lines``, processing each file once."""
    FileSystem(spark, folder).make_folder(folder)
    reader = spark.readStream.options(**ALL_FILES_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _select_text_lines(reader.text(folder, lineSep="\n"))


def read_folder(
    spark: SparkSession, folder: str, locations: Sequence[str] | None
) -> DataFrame:
    """Read a folder's files as lines for ``number_lines``, optionally filtered to ``locations``."""
    FileSystem(spark, folder).make_folder(folder)
    lines = _select_text_lines(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    )
    return lines if locations is None else lines.filter(_location().isin(locations))


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's ``location`` and ``stamp`` without opening it.

    The stamp is a metadata fingerprint that changes when the file is rewritten.
    """
    FileSystem(spark, folder).make_folder(folder)
    sources = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
        *_source()
    )
    return sources.groupBy(_location().alias("location")).agg(
        bit_xor("stamp").alias("stamp")
    )


def _source() -> list[Column]:
    path, size, mtime = (
        f"_metadata.file_{name}" for name in ("path", "size", "modification_time")
    )
    return [col(path).alias("source"), xxhash64(path, size, mtime).alias("stamp")]


def _location() -> Column:
    """Return the source's file path or, for a multipart file, the folder containing all parts."""
    return regexp_replace("source", _PART_PATH_PATTERN, "/file_name=$1")


def _select_text_lines(text_df: DataFrame) -> DataFrame:
    line = col("value")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    split = col("_metadata.file_block_start").alias("split")
    return text_df.select(*_source(), split, stripped_line.alias("line_text"))


def number_lines(text_df: DataFrame) -> Delivery:
    """Add each line's file name and line number, while still reading large files in parallel splits.

    A first pass computes each split's start position and line count. That aggregate has one row
    per split, so it can be joined back without shuffling the lines.
    """
    indexed_lines = text_df.withColumn("_position", monotonically_increasing_id())
    source_window = Window.partitionBy("source").orderBy("split")
    first_line_no = (
        _line_offset() + F.sum("_lines").over(source_window) - col("_lines") + 1
    )
    embedded_name = substring_index(first("_first_line").over(source_window), "\t", 1)
    embedded_name = when(
        regexp_extract("source", _PART_PATH_PATTERN, 1).startswith("~"), embedded_name
    )
    splits = broadcast_if_small(
        indexed_lines.groupBy("source", "split")
        .agg(
            F.min("_position").alias("_first_position"),
            count("*").alias("_lines"),
            min_by("line_text", "_position").alias("_first_line"),
        )
        .withColumns(
            {
                "file_name": coalesce(url_decode(embedded_name), _file_name()),
                "location": _location(),
                "_first_line_no": first_line_no,
                "_text_start": coalesce(length(embedded_name) + 2, lit(1)),
            }
        )
    )
    index_in_split = col("_position") - col("_first_position")
    is_first = (col("split") == 0) & (index_in_split == 0)
    first_line_text = substr("_first_line", "_text_start")
    lines = skew_safe_join(indexed_lines, splits, ["source", "split"]).select(
        "source",
        "file_name",
        (col("_first_line_no") + index_in_split).alias("line_no"),
        when(is_first, first_line_text).otherwise(col("line_text")).alias("line_text"),
        is_first.alias("is_first"),
        "location",
        "stamp",
    )
    first_lines = splits.filter("split = 0").select(
        "source", first_line_text.alias("line_text")
    )
    return Delivery(lines, first_lines)


def _line_offset() -> Column:
    return zeroifnull(
        null_if_empty(regexp_extract("source", _PART_PATH_PATTERN, 2)).cast("long")
    )


def _file_name() -> Column:
    """Decode the file name from the source path.

    A part's name is encoded three times: by the sender, as a partition value and as a URI.
    """
    part_name = null_if_empty(regexp_extract("source", _PART_PATH_PATTERN, 1))
    base_name = replace(substring_index("source", "/", -1), lit("+"), lit("%2B"))
    return coalesce(
        url_decode(url_decode(url_decode(part_name))), url_decode(base_name)
    )


def write_files(
    staged_df: DataFrame,
    folder: str,
    has_header: bool,
    lines_per_part: int = LINES_PER_PART,
    compression: str | None = None,
) -> None:
    """Write staged lines to a new delivery folder, splitting large files into parts, one per task."""
    part = floor((col("line_no") - 1) / lines_per_part)
    lines = staged_df.withColumn("_part", part)
    if has_header:
        lines = lines.unionByName(_build_missing_headers(lines))
    first_line_no = F.min("line_no").over(Window.partitionBy("file_name", "_part"))
    encoded_name = url_encode("file_name")
    name_fits = length(encoded_name).between(1, MAX_ENCODED_NAME_LENGTH)
    embedded_name = when(~name_fits & (col("line_no") == first_line_no), encoded_name)
    output_df = lines.select(
        when(name_fits, encoded_name)
        .otherwise(concat(lit("~"), sha2(encoded_name, 256)))
        .alias("file_name"),
        (first_line_no - 1).alias("line_offset"),
        "line_no",
        concat_ws("\t", embedded_name, "line_text").alias("line_text"),
    )
    sorted_df = output_df.sortWithinPartitions(
        "file_name", "line_offset", "line_no"
    ).drop("line_no")
    sorted_df.write.partitionBy("file_name", "line_offset").text(folder, compression)


def _build_missing_headers(lines: DataFrame) -> DataFrame:
    """Build a header row for each part missing one, using a blank line if the file has no header."""
    parts = lines.groupBy("file_name", "_part").agg(
        (F.min("line_no") - 1).alias("line_no")
    )
    headers = lines.filter("line_no = 1").select("file_name", "line_text")
    return (
        parts.filter("line_no > 0")
        .join(headers, "file_name", "left")
        .fillna({"line_text": ""})
    )

"""Line deduplication by overlapping windows, in built-in functions only.

A text is split at line feeds. Every ``window`` consecutive lines, not counting blank ones, are
hashed to 128 bits. The first occurrence of a window in the corpus, by ``doc_id`` and then by place,
stays. The lines that later occurrences cover are merged into spans, and those spans are removed.

Nothing is joined on the hash. An aggregate finds each window's first occurrence, so a passage in
a billion documents leaves each task as one row. Each document is then told which of its windows
came first, and all its other windows are repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lit,
    nullif,
    posexplode_outer,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from policylake.llm.documents import (
    WORD_PATTERN,
    document_key,
    text_or_empty,
    join_document_results,
)
from policylake.llm.expressions import bind_once, index_range, array_or_empty

WINDOW_LINES = 3


def dedupe_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Per row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed_lines`` and the spans.

    ``removed_spans`` holds line numbers from 0, with exclusive ends. Lines compare exactly, and
    blank ones go only from between removed ones. A text of any length is handled whole. One with
    fewer than ``window`` non-blank lines stays as it is; null stays null, and like an empty text
    has no lines. A null id counts as the earliest. Rows that agree in id and text are one
    document and all get its result; other ties in the id are settled by the text's hash. Other
    columns are ignored, and an empty table gives no rows.
    """
    cut = _with_deduplicated_text(docs.select("doc_id", "text"), window)
    return cut.select("doc_key.doc_id", "cut.*")


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """The documents with all their columns and the text of ``dedupe_lines``.

    A document that loses its last word goes. If there is an ``n_chars``, it follows a changed text.
    """
    untouched = col("cut.n_removed_lines") == 0
    text = col("cut.text")
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(untouched, col("row.n_chars")).otherwise(length)
        )
    kept = _with_deduplicated_text(docs, window).filter(
        untouched | text.rlike(WORD_PATTERN)
    )
    return kept.select(row.alias("row")).select("row.*")


def _with_deduplicated_text(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one line.")
    rows = join_document_results(docs, _find_first_seen_windows(docs, window), "left")
    cut = _remove_duplicate_windows(
        col("row.text").cast("string"), array_or_empty("first_windows"), window
    )
    # As a generator's output, the cut is not computed again for each filter on it.
    return rows.select("doc_key", "row", explode(array(cut)).alias("cut"))


def _find_first_seen_windows(docs: DataFrame, window: int) -> DataFrame:
    """Per document, the numbers of those windows that occur nowhere earlier."""

    def hashes(lines: Column) -> Column:
        def hash_at(start: Column) -> Column:
            covered = F.slice(lines, start + 1, window)
            halves = (xxhash64(lit(half), covered).alias(half) for half in ("hi", "lo"))
            return struct(*halves)

        return transform(index_range(size(lines) - window + 1), hash_at)

    filled_lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    hashed = docs.select(
        document_key(), bind_once(filled_lines, hashes).alias("hashes")
    )
    windows = hashed.select(
        "doc_key", posexplode_outer("hashes").alias("number", "hash")
    )
    firsts = (
        windows.filter(col("number").isNotNull())
        .groupBy("hash.hi", "hash.lo")
        .agg(F.min(struct("doc_key", "number")).alias("first"))
    )
    numbers = collect_list("first.number").alias("first_windows")
    return firsts.groupBy("first.doc_key").agg(numbers)


def _remove_duplicate_windows(
    text: Column, first_windows: Column, window: int
) -> Column:
    def cut(lines: Column) -> Column:
        def outcome(spans: Column) -> Column:
            removed = aggregate(
                spans, lit(0), lambda n, span: n + span["end"] - span["start"]
            )
            return struct(
                when(size(spans) > 0, _text_outside_spans(lines, spans))
                .otherwise(text)
                .alias("text"),
                size(lines).cast("long").alias("n_lines"),
                removed.cast("long").alias("n_removed_lines"),
                spans.alias("removed_spans"),
            )

        filled = F.filter(
            index_range(size(lines)), lambda at: lines[at].rlike(WORD_PATTERN)
        )
        return bind_once(
            bind_once(
                filled,
                lambda places: _find_duplicate_spans(places, first_windows, window),
            ),
            outcome,
        )

    return bind_once(array_or_empty(split(nullif(text, lit("")), "\n")), cut)


def _find_duplicate_spans(places: Column, first_windows: Column, window: int) -> Column:
    """The merged spans of the repeated windows, given the ``places`` of the non-blank lines."""

    def merged(repeats: Column) -> Column:
        def apart(earlier: Column, later: Column) -> Column:
            return coalesce(later - earlier > window, lit(True))

        opening = F.filter(
            repeats, lambda number, i: apart(get(repeats, i - 1), number)
        )
        closing = F.filter(
            repeats, lambda number, i: apart(number, get(repeats, i + 1))
        )
        return zip_with(
            opening,
            closing,
            lambda first, last: struct(
                places[first].alias("start"),
                (places[last + window - 1] + 1).alias("end"),
            ),
        )

    return bind_once(
        array_except(index_range(size(places) - window + 1), first_windows), merged
    )


def _text_outside_spans(lines: Column, spans: Column) -> Column:
    """The text of the lines before, between and after the spans."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], size(lines))
    gaps = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(gaps), "\n")

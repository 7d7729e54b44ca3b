"""Tests for line deduplication, checked against a sequential reference implementation."""

import random
from itertools import pairwise

from policylake.llm.lines import dedupe_lines, drop_repeated_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    split_words,
)


def deduplicate_lines_reference(rows, window_size):
    seen_windows = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n") if text else []
        non_blank_indices = [
            index for index, line in enumerate(lines) if split_words(line)
        ]
        removed_indices = set()
        for start in range(len(non_blank_indices) - window_size + 1):
            window_indices = non_blank_indices[start : start + window_size]
            window_lines = tuple(lines[index] for index in window_indices)
            if window_lines in seen_windows:
                removed_indices.update(window_indices)
            seen_windows.add(window_lines)
        for prev_index, next_index in pairwise(non_blank_indices):
            if {prev_index, next_index} <= removed_indices:
                removed_indices.update(range(prev_index, next_index))
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        yield doc_id, deduped_text, len(lines), len(removed_indices)


def test_matches_sequential_reference_on_random_lines(spark):
    rng = random.Random(1)
    lines = ["a", "b", "c", "d", "a ", "", " \t"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(120)]
    for window_size in (1, 3):
        actual = (
            dedupe_lines(documents(spark, rows), window_size)
            .drop("removed_spans")
            .collect()
        )
        assert sorted(actual) == list(deduplicate_lines_reference(rows, window_size))


def test_merges_overlapping_and_adjacent_windows_into_spans(spark):
    rows = [
        (1, "a\nb\nc\nd\n-\nx\ny\nz"),
        (2, "top\na\nb\n\nc\nd\nx\ny\nz\nmid\na\nb\nc"),
    ]
    first, second = sorted(dedupe_lines(documents(spark, rows)).collect())
    assert (first.text, first.removed_spans) == (rows[0][1], [])
    assert (second.text, second.removed_spans) == ("top\nmid", [(1, 9), (10, 13)])


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    rows = [(n, f"own {n}\nshared 1\nshared 2\nshared 3") for n in range(3000)]
    deduped_df = dedupe_lines(documents(spark, rows))
    assert [
        row.doc_id for row in deduped_df.filter("n_removed_lines != 3").collect()
    ] == [0]


def test_preserves_edge_case_text_and_empties_long_duplicate(spark):
    deduped_df = dedupe_lines(documents(spark, [*EDGE_CASE_ROWS, (9999, LONG_TEXT)]))
    expected = [*(row[:2] for row in EDGE_CASE_ROWS), (9999, "")]
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_id_ties_keep_one_occurrence_and_identical_rows_get_same_result(spark):
    rows = [(None, "a\nb\nc"), (None, "a\nb\nc"), (0, "a\nb\nc")]
    rows += [(5, "1\nx\ny\nz"), (5, "2\nx\ny\nz")]
    actual = (
        dedupe_lines(documents(spark, rows))
        .select("doc_id", "n_removed_lines")
        .collect()
    )
    assert sort_rows(actual) == [(0, 3), (5, 0), (5, 3), (None, 0), (None, 0)]


def test_preserves_columns_and_drops_emptied_documents(spark):
    docs_df = documents(
        spark, [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, "é\na\nb\nc"), (4, None)]
    )
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sort_rows(deduped_df.drop("lang", "source").collect()) == [
        (1, "a\nb\nc", 5, *CONFLICTING_COLUMN_NAMES),
        (3, "é", 1, *CONFLICTING_COLUMN_NAMES),
        (4, None, 0, *CONFLICTING_COLUMN_NAMES),
    ]

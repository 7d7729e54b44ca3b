"""Tests for the corpus queries on a full dataset and on empty tables."""

import hashlib
import re
import shutil
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from policylake.llm import queries
from policylake.llm.tokens import load_tokenizer
from policylake.sources.dataset import table_path
from policylake.statements import statement
from tests.llm.test_licenses import find_reference_matches
from tests.llm.test_mixing import compute_reference_targets
from tests.llm.test_packing import get_sequence_lengths, get_tokenizer_path
from tests.llm.test_quality_rules import compute_reference_metrics
from tests.llm.test_secrets import find_reference_secrets
from tests.support import assert_same_rows, get_physical_plan

TABLES = ("documents", "labels", "embeddings")
LEADING_COLUMNS = {
    "line_dedup": "doc_id bigint, text string, n_lines bigint, n_removed_lines bigint",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "license_scan": "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, "
    "last_word bigint, base_labels string, labels string, score double",
    "secret_scan": "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
    "base_sha256 string, spans string",
    "language_model_scores": "doc_id bigint, n_words bigint, log10_score double",
    "quality_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "near_duplicate_groups": "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    "quality_rule_verdicts": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    "packed_sequences": "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
    "doc_tokens bigint, sequence_id bigint, offset bigint",
    "nearest_neighbours": "query_id bigint, rank int, vec_id bigint, score double",
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(table_path(data_dir, table_name))
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_column_by_id(data_dir, "documents", "text")


@pytest.mark.parametrize("name", LEADING_COLUMNS)
def test_empty_tables_return_no_rows_with_expected_schema(
    spark, empty_corpus_dir, name
):
    result = getattr(queries, name)(spark, empty_corpus_dir)
    assert ", ".join(map(" ".join, result.dtypes)).startswith(LEADING_COLUMNS[name])
    assert result.collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "line_dedup",
        "language_model_scores",
        "near_duplicate_groups",
        "nearest_neighbours",
    ],
)
def test_query_matches_reference_sql(spark, data_dir, name):
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
        )
    expected = connection.sql(statement(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("name", ["line_dedup", "license_scan", "secret_scan"])
def test_native_scans_avoid_python_udfs_and_cross_joins(
    spark, data_root, monkeypatch, name
):
    for module in ("licenses", "secrets"):
        monkeypatch.setattr(f"policylake.llm.{module}.materialize", lambda df: df)
    plan = get_physical_plan(getattr(queries, name)(spark, f"{data_root}/sf0.001"))
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan)


def test_license_scan_matches_reference(spark, data_dir, texts):
    def summarize_licenses(text):
        n_words, matches = find_reference_matches(text)
        starts = [start for start, _, _, verbatim, _ in matches if verbatim]
        base_labels = ",".join(sorted({match[2] for match in matches if match[3]}))
        labels = ",".join(sorted({match[2] for match in matches}))
        start_bounds = min(starts, default=None), max(starts, default=None)
        return (
            n_words,
            len(starts),
            *start_bounds,
            base_labels,
            labels,
            max((m[4] for m in matches), default=0),
        )

    actual = sorted(queries.license_scan(spark, data_dir).collect())
    assert actual == [
        (doc_id, *summarize_licenses(text)) for doc_id, text in sorted(texts.items())
    ]


def test_secret_scan_matches_reference(spark, data_dir, texts):
    def summarize_secrets(text):
        spans = find_reference_secrets(text)
        kinds = ("assign", "access", "hex")
        formatted_spans = [":".join(map(str, span)) for span in spans]
        base_spans = ",".join(
            span for span in formatted_spans if span.startswith(kinds)
        )
        counts = (sum(span[0] == kind for span in spans) for kind in kinds)
        return (
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            ",".join(formatted_spans),
        )

    actual = sorted(queries.secret_scan(spark, data_dir).collect())
    assert actual == [
        (doc_id, *summarize_secrets(text)) for doc_id, text in sorted(texts.items())
    ]


def test_source_mix_meets_targets_within_tolerance(spark, data_dir):
    mix = queries.source_mix(spark, data_dir).toPandas()
    totals = mix.groupby("source")[["size", "taken"]].sum()
    assert totals.taken.to_dict() == pytest.approx(
        compute_reference_targets(totals["size"].to_dict()), rel=0.02
    )
    assert (mix.taken <= 2 * mix["size"]).all()


def test_classifier_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    labels = pq.read_table(table_path(data_dir, "labels")).to_pandas()
    true_labels = dict(zip(labels.doc_id, labels.quality))
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id]
    labels.loc[held_out, "quality"] = 1 - labels.quality
    labels.to_parquet(table_path(tmp_path, "labels"))
    shutil.copy(table_path(data_dir, "documents"), tmp_path)

    scores, flipped_label_scores = (
        queries.quality_scores(spark, d).collect() for d in (data_dir, tmp_path)
    )
    assert [r.score for r in sorted(scores)] == pytest.approx(
        [r.score for r in sorted(flipped_label_scores)]
    )
    held_out_rows = [
        row for row in scores if row.held_out and row.doc_id in true_labels
    ]
    assert len(held_out_rows) == sum(held_out)
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.97
    )


def test_quality_rules_match_reference_metrics_and_labels(spark, data_dir, texts):
    actual = sorted(queries.quality_rule_verdicts(spark, data_dir).collect())
    assert [row[:7] for row in actual] == [
        (doc_id, *compute_reference_metrics(text))
        for doc_id, text in sorted(texts.items())
    ]
    true_labels = read_column_by_id(data_dir, "labels", "quality")
    assert (
        np.mean([row.kept for row in actual if true_labels.get(row.doc_id) == 1])
        >= 0.95
    )
    assert (
        np.mean([row.kept for row in actual if true_labels.get(row.doc_id) == 0])
        <= 0.05
    )


def test_packed_chunk_checksums_match_token_ids(spark, data_dir, texts):
    encode = load_tokenizer(get_tokenizer_path()).encode
    token_ids = {
        doc_id: [*encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    chunks = sorted(queries.packed_sequences(spark, data_dir).collect())
    offsets = dict.fromkeys(token_ids, 0)
    for doc_id, start, length, checksum, doc_tokens, *_ in chunks:
        assert (start, doc_tokens) == (offsets[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
        offsets[doc_id] += length
    assert offsets == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    lengths = get_sequence_lengths(chunks)
    assert max(lengths) == 1024 and np.mean(lengths) >= 0.99 * 1024

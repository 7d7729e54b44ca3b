"""Tests for quality rule metrics, quantile sketches and per-source thresholds."""

import random
from collections import Counter

import numpy as np
import pytest

from policylake.llm import sketches
from policylake.llm.quality_rules import (
    apply_quality_rules,
    measure_documents,
    sketch_measures,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose, split_words


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "A ", "é😀\n", "#<\t", "\n", " \n", "\x0b"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ] + EDGE_CASE_ROWS
    actual = (
        apply_quality_rules(documents(spark, rows))
        .drop("lang", "source", "n_lines")
        .collect()
    )
    assert sort_rows(row[:7] for row in actual) == sort_rows(
        (r[0], *compute_reference_metrics(r[1])) for r in rows
    )
    assert all(
        row.kept == (not row.base_failed and not row.failed_measures) for row in actual
    )


def make_symbol_heavy_text(seed):
    return prose(seed).replace(" ", " #")


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    rows = [(n, prose(n), "en", "news") for n in range(300)]
    rows += [(n, make_symbol_heavy_text(n), None, None) for n in range(300, 340)]
    rows += [
        (n, prose(n).replace("w", "wwwwww"), "de", "news") for n in range(340, 380)
    ]
    rows += [
        (400, make_symbol_heavy_text(1), "en", "news"),
        (401, make_symbol_heavy_text(2), None, "tiny"),
    ]
    rows += [
        (402, make_symbol_heavy_text(3), "xx", "tiny"),
        (403, prose(4), "de", "tiny"),
    ]
    rejected_df = apply_quality_rules(documents(spark, rows)).filter("NOT kept")
    assert dict(rejected_df.select("doc_id", "failed_measures").collect()) == {
        400: ["symbols"],
        402: ["symbols"],
        403: ["word_length"],
    }


def test_stored_sketches_set_thresholds_for_later_batch(spark):
    previous_batch = documents(spark, [(n, prose(n)) for n in range(50)])
    previous_sketches = sketch_measures(measure_documents(previous_batch))
    batch = documents(spark, [(1, make_symbol_heavy_text(1))])
    assert (
        not apply_quality_rules(batch, earlier_sketches=previous_sketches).first().kept
    )


def test_merged_sketch_quantiles_are_within_error_bound(spark):
    values = [0.0] * 300 + np.random.default_rng(0).lognormal(0, 3, 2700).tolist()
    rows = [(n % 7, "all", value) for n, value in enumerate(values)]
    df = spark.createDataFrame(rows, ["part", "g", "v"])
    merged = sketches.merge(sketches.build_sketch(df, ["part", "g"], "v"), ["g"])
    probabilities = {"low": 0.05, "median": 0.5, "high": 0.99}
    _, count, *estimates = sketches.estimate_quantiles(
        merged, ["g"], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == 3000 and estimates == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR
    )

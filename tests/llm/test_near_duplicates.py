"""Tests for near-duplicate detection, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from policylake.llm import near_duplicates as module
from policylake.llm.minmax import Banding, compute_shingle_sets, compute_signatures
from policylake.llm.near_duplicates import find_near_duplicates, drop_near_duplicates
from policylake.llm.stars import EDGE_SCHEMA, find_component_roots
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    replace_words,
    sort_rows,
    prose,
    split_words,
)
from tests.support import NO_BROADCAST, settings


def shingles(text, shingle_size):
    words = tuple(split_words(ascii_lower(text)))
    return {
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def cluster_brute_force(rows, shingle_size, threshold_percent):
    shingle_sets = [(row[0], shingles(row[1], shingle_size)) for row in rows]
    roots = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingle_sets, 2):
        overlap = len(shingles_a & shingles_b)
        if (
            None not in (id_a, id_b)
            and 0
            < threshold_percent * (len(shingles_a) + len(shingles_b) - overlap)
            <= 100 * overlap
        ):
            min_root, max_root = sorted((roots[id_a], roots[id_b]))
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return sort_rows(
        (n, len(shingle_set), roots[n], roots[n] == n)
        for n, shingle_set in shingle_sets
    )


def make_near_duplicate_corpus():
    """Build copies near the threshold, a chain of small edits, and texts sharing a long footer."""
    texts = [replace_words(prose(1, 100), n, n % 5) for n in range(120)]
    texts += [prose(2, 100)]
    for n in range(25):
        texts.append(replace_words(texts[-1], 200 + n, 2))
    texts += [f"{prose(300 + n // 2, 30)} {n % 2} {prose(3, 150)}" for n in range(40)]
    texts += [
        prose(4).upper(),
        prose(4).replace(" ", "\n\t"),
        "two words",
        "Two  WORDS",
        "two",
    ]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


def test_matches_brute_force_on_edge_cases_and_transitive_duplicates(spark):
    rows = [
        *make_near_duplicate_corpus(),
        *EDGE_CASE_ROWS,
        (9100, replace_words(LONG_TEXT, 1, 50)),
        (9101, prose(9010)),
    ]
    rows += [(8000, prose(9008)), (9200, replace_words(prose(9009), 1, 1))]
    actual = find_near_duplicates(documents(spark, rows), 3, 0.85).collect()
    assert sort_rows(actual) == cluster_brute_force(rows, 3, 85)


def test_finds_duplicates_across_slices_of_large_candidate_group(spark):
    rows = make_near_duplicate_corpus()
    with settings(spark, NO_BROADCAST):
        actual = find_near_duplicates(
            documents(spark, rows), 3, 0.85, slice_documents=4
        ).collect()
    assert sort_rows(actual) == cluster_brute_force(rows, 3, 85)


def test_shared_passage_alone_does_not_trigger_cross_slice_comparison(
    spark, monkeypatch
):
    cross_slice_counts = []
    original_across_slices = module._across_slices

    def spy_across_slices(members, slice_size):
        cross_slice_counts.append(members.count())
        return original_across_slices(members, slice_size)

    monkeypatch.setattr(module, "_across_slices", spy_across_slices)
    rows = [(n, f"{prose(n, 25)} {prose(-1, 100)}") for n in range(2, 1500)]
    assert (
        find_near_duplicates(documents(spark, rows), 3, 0.85)
        .filter("NOT kept")
        .isEmpty()
    )
    assert cross_slice_counts == [0]


def test_keeps_one_document_per_cluster_with_inclusive_threshold(spark):
    words = prose(1, 104, vocabulary=10**9).split()
    texts = {
        3: " ".join(words),
        2: " ".join(words[:84]),
        4: " ".join(words[21:]),
        5: None,
    }
    docs_df = documents(spark, [*texts.items(), (2, texts[2]), (None, texts[3])])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(doc_id, *CONFLICTING_COLUMN_NAMES) for doc_id in (2, 4, 5, None)]
    assert (
        sort_rows(deduped_df.select("doc_id", *CONFLICTING_COLUMN_NAMES).collect())
        == expected
    )


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    paired_texts = [
        f"a{n} b{n} c{n} {prefix}{n} {prefix * 2}{n}"
        for n in range(4000)
        for prefix in "xy"
    ]
    signatures = compute_signatures(
        *compute_shingle_sets(pa.array(paired_texts), 1), permutations=16
    )
    matches = signatures[0::2] == signatures[1::2]
    similarity = 3 / 7
    assert matches[:, :16].mean() == pytest.approx(similarity, abs=0.01)
    assert matches[:, 16:].mean() == pytest.approx(similarity, abs=0.01)
    assert matches.mean(axis=1).var() < 0.95 * similarity * (1 - similarity) / 32


@pytest.mark.parametrize("similarity", [0.8, 0.85, 1.0])
def test_banding_meets_target_false_negative_rate(similarity):
    permutations, rows_per_band = Banding.to_find(similarity, 1e-5, rows=6)
    assert (1 - similarity**rows_per_band) ** (
        2 * permutations // rows_per_band
    ) <= 1e-5


def test_finds_component_roots_for_chains_and_hubs_split_across_tasks(spark):
    nodes = random.Random(1).sample(range(60), 60)
    edges = [*zip(nodes, nodes[1:]), *((999, n) for n in range(100, 300)), (7000, 7000)]
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA).repartition(4)
    actual = dict(find_component_roots(edges_df, links_at_once=16).collect())
    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 300), 999], 100
    )

"""Tests for Stupid Backoff scoring, checked against in-memory n-gram counts."""

import math
from collections import Counter

import pytest

from policylake.llm.language_model import FAN_OUT, ShufflePlan, score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, documents, prose, split_words

# The score of "a b c x" given the n-gram counts of "a b d b c".
EXPECTED_SCORE = (1 / 5) * (1 / 1) * (0.4 * 1 / 2) * (0.4**3 / 6)


def count_ngrams(words, order):
    """Count n-grams up to the given order. The empty n-gram holds the total word count."""
    ends = range(1, len(words) + 1)
    return Counter(
        words[end - n : end] for end in ends for n in range(min(end, order) + 1)
    )


def compute_reference_scores(texts, order):
    texts = [tuple(split_words(ascii_lower(text))) for text in texts]
    counts_per_doc = [count_ngrams(words, order) for words in texts]
    corpus_counts = Counter()
    for doc_counts in counts_per_doc:
        corpus_counts.update(doc_counts)
    for words, doc_counts in zip(texts, counts_per_doc):

        def score_ngram(ngram):
            if not ngram:
                return 1 / (corpus_counts[()] - doc_counts[()] + 1)
            if leave_one_out_count := corpus_counts[ngram] - doc_counts[ngram]:
                return leave_one_out_count / (
                    corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]
                )
            return 0.4 * score_ngram(ngram[1:])

        ends = range(1, len(words) + 1)
        yield len(words), sum(
            math.log10(score_ngram(words[max(end - order, 0) : end])) for end in ends
        )


@pytest.mark.parametrize(
    ("order", "layout"),
    [
        (3, {}),
        (4, {"block_bytes": 500, "partition_words": 3000, "rounds": 3}),
        (3, {"block_bytes": 500, "partition_words": 100, "rounds": 1, "fan_out": 3}),
    ],
    ids=["default", "small blocks", "two relays"],
)
def test_scores_do_not_depend_on_blocks_partitions_or_rounds(spark, order, layout):
    rows = [
        (n, prose(n, n % 50, vocabulary=12).replace("w1", "W1", 1)) for n in range(150)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *((200 + n, "the same words in a third of all rows") for n in range(80)),
    ]
    actual = score_documents(documents(spark, rows), order, **layout).collect()
    expected = list(compute_reference_scores([row[1] for row in rows], order))
    expected_sizes = Counter((row[0], size) for row, (size, _) in zip(rows, expected))
    assert Counter(row[:2] for row in actual) == expected_sizes
    actual_scores = sorted((row.doc_id or -1, row.log10_score) for row in actual)
    expected_scores = sorted(
        (row[0] or -1, score) for row, (_, score) in zip(rows, expected)
    )
    assert [score for _, score in actual_scores] == pytest.approx(
        [score for _, score in expected_scores]
    )
    assert all((row.perplexity is None) == (row.n_words == 0) for row in actual)


def test_score_matches_hand_computed_value(spark):
    actual = min(
        score_documents(documents(spark, [(1, "a b c x"), (2, "a b d b c")])).collect()
    )
    assert actual == pytest.approx(
        (1, 4, math.log10(EXPECTED_SCORE), 4, 1, EXPECTED_SCORE ** (-1 / 4))
    )


def test_uses_only_counts_from_separate_corpus(spark):
    docs_df = documents(spark, [(1, "a b c x")] * 2)
    corpus_df = documents(spark, [(1, "a b d b c")])
    actual = score_documents(docs_df, corpus=corpus_df).collect()
    assert [row.log10_score for row in actual] == pytest.approx(
        [math.log10(EXPECTED_SCORE)] * 2
    )


def test_uses_separate_corpus_with_multi_hop_shuffle(spark):
    docs_df = documents(spark, [(1, "a b c x")] * 2)
    corpus_df = documents(spark, [(1, "a b d b c")])
    actual = score_documents(
        docs_df, corpus=corpus_df, partition_words=1, rounds=1, fan_out=2
    ).collect()
    assert [row.log10_score for row in actual] == pytest.approx(
        [math.log10(EXPECTED_SCORE)] * 2
    )


@pytest.mark.parametrize(
    ("partitions", "hops"), [(1, 1), (1536, 1), (1537, 2), (20_000_000, 3)]
)
def test_shuffle_plan_covers_all_partitions_with_bounded_fan_out(partitions, hops):
    plan = ShufflePlan.to_reach(partitions, rounds=3, most_fan_out=FAN_OUT)
    assert plan.hops == hops and plan.fan_out <= FAN_OUT
    while plan.hops:
        next_plan = plan.onward()
        assert (
            next_plan.bounds(plan.fan_out)[0]
            == plan.bounds(1)[0]
            == plan.bounds(0)[1] + 1
        )
        plan = next_plan
    assert plan.parts >= partitions
    assert (plan.bounds(0)[0], plan.bounds(plan.parts - 1)[1]) == (0, 2**64 - 1)

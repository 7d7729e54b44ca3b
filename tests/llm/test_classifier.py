"""Tests for the quality classifier: gradients, chunk coverage and training sample limits."""

import numpy as np
import pyarrow as pa
import pytest

from policylake.llm import classifier, network
from policylake.llm.network import (
    CHUNK_BYTES,
    CHUNK_OVERLAP,
    Network,
    chunk_texts,
    train,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose

# Synthetic low-quality text: all caps with exclamation marks, or a single repeated word.
LOW_QUALITY_TEXTS = [
    prose(n).upper().replace(" ", "!! ") if n % 2 else f"w{n} " * 70 for n in range(30)
]
ROWS = list(enumerate([*LOW_QUALITY_TEXTS, *map(prose, range(30, 90))]))


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def fitted(spark):
    labels = [(n, int(n >= len(LOW_QUALITY_TEXTS))) for n, _ in ROWS if n % 3]
    labels += [(None, 1), (9001, 1), (9006, 1), (9007, 1), (9004, None), (123456, 0)]
    docs_df = documents(spark, [*ROWS, *EDGE_CASE_ROWS])
    return classifier.fit_classifier(
        docs_df, create_labels_df(spark, labels), steps=150
    )


def test_classifies_unlabelled_documents_and_scores_edge_cases(spark, fitted):
    actual = classifier.classify(
        documents(spark, [*ROWS, *EDGE_CASE_ROWS]), fitted
    ).collect()
    assert sort_rows(row[:1] for row in actual) == sort_rows(
        row[:1] for row in [*ROWS, *EDGE_CASE_ROWS]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    rows_by_id = {row.doc_id: row for row in actual}
    assert [rows_by_id[n].predicted for n, _ in ROWS] == [
        int(n >= len(LOW_QUALITY_TEXTS)) for n, _ in ROWS
    ]
    assert rows_by_id[9001].score == pytest.approx(rows_by_id[9002].score)


def test_filter_preserves_columns_of_accepted_documents(spark, fitted):
    docs_df = documents(spark, ROWS)
    filtered_df = classifier.filter_by_classifier(docs_df, fitted)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        docs_df.filter(f"doc_id >= {len(LOW_QUALITY_TEXTS)}").collect()
    )


def test_detects_low_quality_text_after_long_clean_prefix(fitted):
    clean_text = prose(1, 3000)
    scores = fitted.probabilities(
        pa.array([clean_text, clean_text + " ".join(LOW_QUALITY_TEXTS * 20)])
    )
    assert scores[0] > 0.7 and scores[1] < 0.3


def test_training_sample_is_bounded_with_duplicate_ids(spark, monkeypatch):
    monkeypatch.setattr(classifier, "train", lambda texts, *_: list(map(len, texts)))
    docs_df = documents(spark, [(n % 20, prose(n, 500)) for n in range(60)])
    labels_df = create_labels_df(spark, [(n, n % 2) for n in range(20)])
    assert (
        classifier.fit_classifier(
            docs_df, labels_df, sample_documents=7, sample_chunks=3
        )
        == [3] * 7
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1, 1], 0.8), ([0], 1 / 3)]
)
def test_predicts_smoothed_prior_when_a_class_is_missing(labels, score):
    chunks, _ = chunk_texts(pa.array(["text"]))
    constant_model = train([chunks] * len(labels), np.array(labels), steps=5, seed=0)
    assert constant_model.probabilities(pa.array(["", prose(1)])) == pytest.approx(
        score
    )


@pytest.mark.parametrize("length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 240, 241, 256])
def test_chunks_overlap_and_cover_every_byte(length):
    data = bytes(range(length))
    chunks, counts = chunk_texts(pa.array([b"before", data, b"after"])[1:2])
    unpadded_chunks = [bytes(chunk[chunk < 256].tolist()) for chunk in chunks]
    assert list(counts) == [len(unpadded_chunks)] and all(
        chunk in data for chunk in unpadded_chunks
    )
    for start in range(length):
        assert any(
            data[start : start + CHUNK_OVERLAP] in chunk for chunk in unpadded_chunks
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained = network.train([], np.array([]), steps=0, seed=0)
    weights = Network(*(0.3 * rng.standard_normal(param.shape) for param in untrained))
    texts = pa.array([prose(1, 15), "again " * 15])
    labels = np.array([1.0, 0.0])

    def compute_loss(model):
        return -np.log(np.abs(1 - labels - model.probabilities(texts))).mean()

    for name, gradient in (
        weights.gradients(chunk_texts(texts)[0], labels)._asdict().items()
    ):
        step = 1e-7 * rng.standard_normal(gradient.shape)
        perturbed = weights._replace(**{name: getattr(weights, name) + step})
        assert compute_loss(perturbed) - compute_loss(weights) == pytest.approx(
            (gradient * step).sum(), rel=1e-2
        )

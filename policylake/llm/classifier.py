"""Document quality classification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Its few thousand weights are then
serialized in the task closure, so inference covers every byte of every text without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from policylake.llm.documents import (
    doc_id,
    document_key,
    limit_arrow_batch_size,
    text_or_empty,
)
from policylake.llm.network import CHUNK_BYTES, Network, chunk_texts, train
from policylake.llm.words import split_batches_by_bytes, slice_by_bytes, group_offsets

SAMPLE_DOCUMENTS = 8_000
SAMPLE_CHUNKS = 16
TRAINING_STEPS = 500
THRESHOLD = 0.3

_SAMPLE_SCHEMA = "key long, label int, chunks binary"


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_chunks: int = SAMPLE_CHUNKS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> Network:
    """Train a classifier on the 0/1 column ``label`` of ``labels``, joined on ``doc_id``.

    Samples up to ``sample_documents`` documents by hash, and up to ``sample_chunks`` evenly spaced
    chunks from each: at most 33 MB by default. Null ids and labels other than 0 and 1 are dropped,
    and conflicting labels resolve to 0. With no labelled documents every text scores 0.5, and with
    only one class every text gets the smoothed class prior.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid_labels = (
        labels.filter(col(label).isin(0, 1))
        .groupBy(doc_id())
        .agg(F.min(label).alias("label"))
    )
    sample_hash = xxhash64("doc_id", lit(seed))
    matched_labels = valid_labels.join(docs.select(doc_id()).distinct(), "doc_id")
    sampled_labels = broadcast(
        matched_labels.orderBy(sample_hash).limit(sample_documents)
    )
    texts = docs.select(doc_id(), document_key(), text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    texts = texts.select(
        xxhash64("doc_key").alias("key"), col("label").cast("int"), "text"
    )
    sample = texts.mapInArrow(
        partial(_sample_chunk_batches, sample_chunks), _SAMPLE_SCHEMA
    )
    # Duplicate ids can fan out in the join, so apply the limit again.
    rows = sample.orderBy("key").take(sample_documents)
    chunks = [
        np.frombuffer(row.chunks, np.int16).reshape(-1, CHUNK_BYTES) for row in rows
    ]
    return train(chunks, np.array([row.label for row in rows]), steps, seed)


def classify(
    docs: DataFrame, network: Network, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, the positive-class ``score`` and the ``predicted`` label for each row.

    ``predicted`` is 1 if the score is at least ``threshold``. The score depends only on the text,
    so null ids and duplicate rows are allowed. Texts are never truncated, and null is treated as
    empty. Other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select(doc_id(), _score_column(docs, network).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_classifier(
    docs: DataFrame, network: Network, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents for which ``classify`` predicts 1, preserving all columns."""
    return docs.filter(_score_column(docs, network) >= threshold)


def _score_column(docs: DataFrame, network: Network) -> Column:
    def predict_proba(texts: pa.Array) -> pa.Array:
        scores = [
            network.probabilities(texts[batch_slice])
            for batch_slice in slice_by_bytes(texts)
        ]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    limit_arrow_batch_size(docs.sparkSession)
    return arrow_udf(predict_proba, "double")(text_or_empty())


def _sample_chunk_batches(
    most_chunks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        chunks, counts = chunk_texts(batch["text"])
        indices_per_doc = (
            start + np.linspace(0, count - 1, min(count, most_chunks)).astype(int)
            for start, count in zip(group_offsets(counts), counts)
        )
        sampled = pa.array([chunks[indices].tobytes() for indices in indices_per_doc])
        yield batch.select(["key", "label"]).append_column("chunks", sampled)

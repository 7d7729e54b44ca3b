"""End-to-end pipeline tests: each stage's output is passed to the next stage."""

from collections import Counter

import corpus_pipeline
from policylake.llm.mixing import assign_cyclic_weights, plan_mix
from policylake.llm.queries import read_documents
from policylake.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
)

JUNK, COPY, NEAR_COPY, QUOTER = range(5001, 5005)


def count_doc_ids(df):
    return Counter(doc_id for (doc_id,) in df.select("doc_id").collect())


def add_edge_case_rows(docs):
    """Restore all edge-case rows, even if the previous stage modified or dropped them."""
    return docs.filter("doc_id < 9000").union(
        documents(docs.sparkSession, EDGE_CASE_ROWS)
    )


def test_pipeline_handles_injected_and_edge_case_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    corpus = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    high_quality_df = corpus.join(labels, "doc_id").filter("quality = 1")
    text = (
        high_quality_df.filter("size(split(text, '\\n')) > 8")
        .orderBy("doc_id")
        .first()
        .text
    )
    unique_line = " ".join(reversed(text.split()))
    # Synthetic rows: spam, a duplicate, a near-duplicate without line breaks, and a long quotation.
    injected_rows = [
        (JUNK, "BUY!! NOW!! " * 200),
        (COPY, text),
        (NEAR_COPY, replace_words(text.replace("\n", " "), 1, 1)),
        (QUOTER, f"{unique_line}\n{text}"),
    ]
    docs = documents(spark, [*(row[:4] for row in corpus.collect()), *injected_rows])
    outputs, current_df = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        current_df = outputs[name] = materialize(
            stage(spark, add_edge_case_rows(current_df), data_dir)
        )
        if name != "packing":
            assert current_df.dtypes == docs.dtypes
            assert current_df.select(
                *CONFLICTING_COLUMN_NAMES
            ).distinct().collect() == [tuple(CONFLICTING_COLUMN_NAMES)]

    id_counts = {
        name: count_doc_ids(df.filter("doc_id < 9000")) for name, df in outputs.items()
    }
    remaining_ids = [
        [doc_id for doc_id, _ in injected_rows if doc_id in counts]
        for counts in id_counts.values()
    ]
    assert remaining_ids[:3] == [
        [COPY, NEAR_COPY, QUOTER],
        [NEAR_COPY, QUOTER],
        [QUOTER],
    ]
    assert (
        outputs["near_dedup"].filter(f"doc_id = {QUOTER}").first().text == unique_line
    )
    assert set(count_doc_ids(high_quality_df)) <= set(id_counts["quality_classifier"])
    mix_input_df = add_edge_case_rows(outputs["near_dedup"])
    plan = plan_mix(
        mix_input_df, assign_cyclic_weights(mix_input_df, (3, 1, 2)), 1.5, 2
    ).filter("doc_id < 9000")
    assert id_counts["source_mix"] == Counter(
        dict(plan.select("doc_id", "copies").collect())
    )
    assert (
        count_doc_ids(outputs["packing"].filter("start = 0 AND doc_id < 9000"))
        == id_counts["source_mix"]
    )


def test_empty_corpus_produces_no_sequences(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []

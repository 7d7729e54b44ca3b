"""Tests for source mixing: targets, sample sizes and inclusion probabilities."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from policylake.llm.mixing import assign_cyclic_weights, resample_documents, plan_mix
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, split_words
from tests.support import NO_BROADCAST, settings


def make_rows_with_sizes(sizes_by_source):
    pairs = (
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    )
    return [(n, "w " * size, "en", source) for n, (source, size) in enumerate(pairs)]


def collect_mix_plan(docs_df, **options):
    return plan_mix(
        docs_df, assign_cyclic_weights(docs_df, (3, 1, 2)), 1.5, 2, **options
    ).toPandas()


def compute_reference_targets(source_sizes):
    source_names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[n % 3] for n, name in enumerate(source_names)}
    targets = {}
    while True:
        budget_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            name
            for name, weight in weights.items()
            if weight * budget_per_weight > 2 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: weight * budget_per_weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 2 * source_sizes[name]
            del weights[name]


@pytest.fixture(scope="module")
def sources():
    rng = random.Random(1)
    doc_counts = {
        "hot": 3000,
        "B": 900,
        "a": 30,
        "é": 800,
        "😀": 400,
        "￿": 500,
        None: 700,
        "z": 1,
    }
    return {
        name: [int(rng.lognormvariate(4, 1)) for _ in range(count)]
        for name, count in doc_counts.items()
    }


@pytest.fixture(scope="module")
def plan(spark, sources):
    return collect_mix_plan(documents(spark, make_rows_with_sizes(sources)))


def test_targets_are_capped_redistributed_and_approximately_met(plan, sources):
    targets = compute_reference_targets(
        {name: sum(sizes) for name, sizes in sources.items()}
    )
    for name, sizes in sources.items():
        source_pdf = plan[[source == name for source in plan.source]]
        assert sorted(source_pdf["size"]) == sorted(sizes) and set(
            source_pdf.source_size
        ) == {sum(sizes)}
        assert source_pdf.target.to_numpy() == pytest.approx(targets[name])
        assert (
            abs((source_pdf["size"] * source_pdf.copies).sum() - targets[name])
            <= max(sizes) / 4
        )
        full_epochs = targets[name] // sum(sizes)
        assert set(source_pdf.copies[source_pdf["size"] > 0]) <= {
            full_epochs,
            min(full_epochs + 1, 2),
        }


def test_sampling_depends_on_seed_but_not_partitioning(spark, plan, sources):
    with settings(spark, NO_BROADCAST):
        repartitioned_plan = collect_mix_plan(
            documents(spark, make_rows_with_sizes(sources)[::-1], partitions=7)
        )
    reseeded_plan = collect_mix_plan(
        documents(spark, make_rows_with_sizes(sources)), seed=1
    )
    copies = [
        dict(zip(pdf.doc_id, pdf.copies))
        for pdf in (plan, repartitioned_plan, reseeded_plan)
    ]
    assert copies[0] == copies[1] != copies[2]


def test_stratum_sample_has_fixed_size_and_matches_inclusion_probabilities(spark):
    docs_df = documents(spark, make_rows_with_sizes({"web": [32, 38] * 10_000}))
    plan_pdf = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, [1]), budget=0.4, max_epochs=1
    ).toPandas()
    assert plan_pdf.copies.sum() == pytest.approx(plan_pdf.inclusion.sum())
    means_by_size = plan_pdf.groupby("size")[["copies", "inclusion"]].mean()
    assert means_by_size.inclusion[38] / means_by_size.inclusion[32] == pytest.approx(
        38 / 32
    )
    assert np.allclose(means_by_size.copies, means_by_size.inclusion, atol=0.012)


def test_edge_case_rows_are_resampled_according_to_plan(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, "no weight", "en", "unlisted")])
    weights_df = spark.createDataFrame(
        [("web", 1.0), (None, 1.0)], "source string, weight double"
    )
    plan_rows = plan_mix(docs_df, weights_df, 1.5, 2).collect()
    expected_sizes = [
        (1, 2),
        *((row[0], len(split_words(row[1]))) for row in EDGE_CASE_ROWS),
    ]
    assert sort_rows((row.doc_id, row.size) for row in plan_rows) == sort_rows(
        expected_sizes
    )
    assert all(
        (row.copies == 0) == (row.size == 0 or row.source == "unlisted")
        for row in plan_rows
    )
    resampled_df = resample_documents(docs_df, weights_df, 1.5, 2)
    assert resampled_df.dtypes == docs_df.dtypes
    expected = ((row.doc_id, "size") for row in plan_rows for _ in range(row.copies))
    assert sort_rows(resampled_df.select("doc_id", "size").collect()) == sort_rows(
        expected
    )


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    docs_df = spark.range(10_050).selectExpr(
        "if(id < 10007, NULL, id) AS doc_id", "'two words' AS text", "'web' AS source"
    )
    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,)), 1.5, 2)
        plan_pdf = plan_df.withColumn("task", spark_partition_id()).toPandas()
    assert (len(plan_pdf), plan_pdf.doc_id.count()) == (10_050, 43)
    assert plan_pdf[plan_pdf.doc_id.isna()].copies.nunique() == 1
    assert plan_pdf.task.value_counts().max() < len(plan_pdf) / 4

"""Tests for queries without reference SQL, using brute force, error bounds or held-out data."""

import math
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from policylake.models import queries as models
from policylake.models.rating import fit_mean
from policylake.models.risk import predict_severity
from policylake.models.segments import FEATURE_COLUMNS
from policylake.quality import queries as quality
from policylake.reports import queries as reports
from policylake.sources.dataset import read_table
from policylake.statements import statement
from policylake.workflow.queries import run_scheduled_tasks
from tests.support import connect_duckdb, edit_distance


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_rows(data_dir, columns, source):
    return connect_duckdb(data_dir).sql(f"SELECT {columns} FROM {source}").fetchall()


def as_subquery(name):
    return f"({statement(name)})"


def test_fuzzy_matching_agrees_with_brute_force(spark, data_dir):
    blocks = defaultdict(list)
    customers = fetch_rows(
        data_dir,
        "customer_id, zip, first_name, last_name",
        as_subquery("book_customers"),
    )
    for customer_id, *name in customers:
        if all(name):
            blocks[name[0].upper(), name[1].upper()].append(
                (customer_id, name[2].upper())
            )
    matches = defaultdict(list)
    for block in blocks.values():
        for (customer_id, name), (other_id, other_name) in permutations(block, 2):
            if (distance := edit_distance(name, other_name)) <= 2:
                matches[customer_id].append((distance, other_id))
    expected = [
        (customer_id, min(candidates)[1], min(candidates)[0], len(candidates))
        for customer_id, candidates in matches.items()
    ]
    assert expected
    assert sorted(quality.match_customers_fuzzy(spark, data_dir).collect()) == sorted(
        expected
    )


def test_severity_quantile_rank_error_is_within_one_percent(spark, data_dir):
    closed_claims_sql = f"{as_subquery('book_claims')} WHERE is_closed GROUP BY ALL"
    costs_by_state = dict(
        fetch_rows(data_dir, "state, list(total_incurred)", closed_claims_sql)
    )
    estimates = reports.approx_severity_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(costs_by_state)
    for row in estimates:
        costs = costs_by_state[row.state]
        assert (row.closed_claims, row.max_severity) == (len(costs), max(costs))
        for probability, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in costs
            assert (
                sum(cost < value for cost in costs)
                <= (probability + 0.01) * len(costs) + 1
            )
            assert (
                sum(cost <= value for cost in costs)
                >= (probability - 0.01) * len(costs) - 1
            )


def test_benchmark_totals_match_actuals_by_state_and_policy_type(spark, data_dir):
    cells = reports.mix_adjusted_premium_benchmark(spark, data_dir).toPandas()
    valid_policies_sql = """policy_book
        WHERE annual_premium > 0 AND annual_premium <= 100000 AND state || policy_type IS NOT NULL
    """
    for dimension in ("state", "policy_type"):
        columns = f"upper(trim({dimension}, ' ')), sum(annual_premium)::DOUBLE"
        fitted = (
            (cells.policy_count * cells.benchmark_premium)
            .groupby(cells[dimension])
            .sum()
        )
        actual = dict(fetch_rows(data_dir, columns, f"{valid_policies_sql} GROUP BY 1"))
        assert fitted.to_dict() == pytest.approx(actual, rel=1e-9)
    assert np.allclose(cells.premium_index * cells.benchmark_premium, cells.avg_premium)


def test_scheduled_task_totals_match_streaming_results(spark, awkward_dir):
    summaries = {
        row.table_name: row for row in run_scheduled_tasks(spark, awkward_dir).collect()
    }
    [policy_totals] = fetch_rows(
        awkward_dir, "count(*), sum(annual_premium)", as_subquery("stream_policies")
    )
    [claim_totals] = fetch_rows(
        awkward_dir, "count(*), sum(total_incurred)", as_subquery("stream_claims")
    )
    for table, totals in (
        ("policies", policy_totals),
        ("claims", claim_totals),
        ("fact_claim", claim_totals),
    ):
        assert (summaries[table].row_count, summaries[table].amount_total) == totals
    assert summaries["dim_policy"].row_count == policy_totals[0]
    assert not spark.streams.active


def test_severity_model_beats_mean_baseline_on_held_out_claims(spark, large_dir):
    training_sql = f"{as_subquery('book_claims')} WHERE is_closed AND incident_date < '{models.SEVERITY_CUTOFF}'"
    [(training_mean,)] = fetch_rows(
        large_dir, "avg(ln(1 + total_incurred))", training_sql
    )
    scored = models.predict_claim_severity(spark, large_dir).toPandas()
    actual = np.log1p(scored.actual_severity.astype(float))
    error = np.linalg.norm(np.log1p(scored.predicted_severity) - actual)
    assert error <= 0.8 * np.linalg.norm(training_mean - actual)


def test_held_out_amounts_do_not_leak_into_severity_model(spark, awkward_dir):
    claims = read_table(spark, awkward_dir, "claim_book")
    policies = read_table(spark, awkward_dir, "policy_book")
    cutoff = claims.agg(F.max("incident_date")).first()[0]
    perturbed_amount = col("total_incurred") * when(
        col("incident_date") >= cutoff, 2
    ).otherwise(1)
    baseline_predictions, perturbed_predictions = (
        dict(predict_severity(df, policies, cutoff).drop("actual_severity").collect())
        for df in (claims, claims.withColumn("total_incurred", perturbed_amount))
    )
    assert baseline_predictions and baseline_predictions == pytest.approx(
        perturbed_predictions
    )


def test_rare_level_of_high_cardinality_feature_gets_regularized_effect(spark):
    common_df = spark.range(12_000).selectExpr(
        "string(id % 1200) AS city", "0.0D AS cost"
    )
    rare_df = spark.range(3).selectExpr("'last' AS city", "1.0D AS cost")
    training_df = common_df.union(rare_df).withColumn(
        "cost", col("cost") + length("city") % 2
    )
    model = fit_mean(training_df, col("cost"), ["city"], [])
    cities = spark.createDataFrame([("last",), ("unseen",)], ["city"])
    scores = dict(model.with_score(cities).collect())
    assert scores["unseen"] == model.base
    assert 0.3 < (scores["last"] - model.base) / (1 - model.base) < 1


def test_cancellation_model_auc_and_calibration_on_held_out_policies(spark, large_dir):
    scored = models.predict_policy_cancellation(spark, large_dir).toPandas()
    positive_ranks = scored.cancel_probability.rank()[scored.cancelled == 1]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scored) - len(positive_ranks)
    )
    assert auc >= 0.65
    assert scored.cancel_probability.mean() == pytest.approx(
        scored.cancelled.mean(), abs=0.06
    )


def test_mistyped_premiums_are_flagged_as_anomalies(spark, large_dir):
    scored = models.score_premium_anomalies(spark, large_dir).toPandas()
    premium = scored.annual_premium.astype(float)
    assert np.allclose(
        scored.anomaly_score, np.abs(np.log(premium / scored.expected_premium))
    )
    assert (scored.is_anomaly == (scored.anomaly_score > math.log(5))).all()
    baseline_scores = np.abs(np.log(premium / premium.median()))
    assert scored.anomaly_score.median() <= 0.7 * baseline_scores.median()
    assert scored.is_anomaly.mean() <= 0.05
    assert scored.is_anomaly[premium > 100_000].mean() >= 0.9


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_root, scale):
    customers = models.cluster_customers(spark, f"{data_root}/{scale}").toPandas()
    features = np.log1p(customers[list(FEATURE_COLUMNS)].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), customers.segment].sum()
        <= 0.4 * features.size
    )


@pytest.mark.parametrize(
    ("query", "column", "highest"),
    [
        (models.predict_claim_severity, "predicted_severity", 1e10),
        (models.predict_policy_cancellation, "cancel_probability", 1),
        (models.score_premium_anomalies, "expected_premium", 1e10),
        (models.cluster_customers, "segment", 4),
    ],
)
def test_model_scores_stay_in_range_on_edge_case_rows(
    spark, awkward_dir, query, column, highest
):
    scores = query(spark, awkward_dir).toPandas()[column]
    assert len(scores) and scores.between(0, highest).all()

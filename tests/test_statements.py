"""Test that each query with a SQL equivalent exactly matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from policylake.statements import get_statement_names
from tests.awkward import write_dataset
from tests.support import NO_BROADCAST, discover_queries, assert_matches_sql, settings

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if name in get_statement_names()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    data_dirs = {
        "sf0.001": f"{data_root}/sf0.001",
        "awkward": awkward_dir,
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }

    def compare(name, dataset):
        assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, data_dirs[dataset]), name, data_dirs[dataset]
        )

    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    selected_cases = [item.callspec.params for item in tests]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["dataset"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("dataset", ["sf0.001", "awkward", "empty"])
def test_query_matches_sql(comparisons, name, dataset):
    comparisons[name, dataset].result()


@pytest.mark.parametrize(
    "name", ["load_fact_claim", "secure_fact_claim", "claims_with_policy_as_of"]
)
def test_query_matches_sql_with_broadcast_disabled(spark, awkward_dir, name):
    session = spark.newSession()
    with settings(session, NO_BROADCAST):
        assert_matches_sql(
            QUERIES_WITH_SQL[name](session, awkward_dir), name, awkward_dir
        )

"""Test helpers for discovering queries, comparing results with SQL and inspecting query plans."""

import importlib
from collections import Counter
from concurrent.futures import wait
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb

from policylake.session import in_background
from policylake.sources.dataset import SCHEMAS, table_path
from policylake.statements import statement

PACKAGES = "governance ingest models plans quality reports streaming workflow".split()
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def discover_queries():
    modules = [
        importlib.import_module(f"policylake.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if getattr(function, "__module__", None) == module.__name__
        and not name.startswith("_")
    }


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def to_row_multiset(table):
    """Return a Counter of an Arrow table's rows, with floats rounded to nine significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return f"{value:.9g}"
        return repr(value) if isinstance(value, list) else value

    columns = (column.to_pylist() for column in table.columns)
    return Counter(tuple(map(normalize, row)) for row in zip(*columns))


def assert_same_rows(actual, expected):
    assert actual.column_names == expected.column_names
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    unexpected = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert not unexpected and not missing, f"unexpected {unexpected}\nmissing {missing}"


def assert_matches_sql(result_df, query_name, data_dir):
    expected = connect_duckdb(data_dir).sql(statement(query_name)).to_arrow_table()
    assert_same_rows(result_df.toArrow(), expected)


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(df):
    """Run a query and return its final physical plan."""
    df.collect()
    return get_physical_plan(df)


def count_shuffled_rows(df):
    """Run a query and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_records = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_records + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return the shuffle bytes written across all of its Spark jobs."""

    def list_shuffle_files():
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    # Spark deletes the files of unreferenced shuffles, so poll their sizes while the action runs.
    existing_files = list_shuffle_files()
    sizes = {}
    is_done = False
    with in_background(spark, action) as (future,):
        while not is_done:
            is_done = bool(wait([future], timeout=0.05).done)
            for path in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        future.result()
    return sum(sizes.values())


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]

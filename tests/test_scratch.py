"""Test scratch directory locations and scoped cleanup of intermediate results."""

import subprocess
import sys
from pathlib import Path

import pytest

from policylake.scratch import materialize, new_scratch_path, scratch_scope
from policylake.session import run_together


@pytest.fixture
def session(spark, tmp_path):
    """Return a session with ``tmp_path`` as its shared checkpoint directory."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path
    assert first_path.startswith(spark.sparkContext.getCheckpointDir())


def test_configured_checkpoint_dir_takes_precedence(session, tmp_path):
    df = materialize(session.range(3))
    assert all(str(tmp_path) in path for path in df.inputFiles())


def test_scratch_scope_removes_only_its_own_files_on_failure(session, tmp_path):
    outer_df = materialize(session.range(3))
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(ZeroDivisionError), scratch_scope(session):
        run_together(
            session, lambda: materialize(outer_df), lambda: materialize(outer_df)
        )
        assert len(set(tmp_path.rglob("*"))) > len(paths_before)
        raise ZeroDivisionError
    assert set(tmp_path.rglob("*")) == paths_before
    assert outer_df.count() == 3


def test_process_removes_only_its_own_scratch_dir_on_exit(tmp_path):
    (tmp_path / "someone else's").write_text("stays")
    script = f"""
from policylake.scratch import materialize
from policylake.session import build_session
spark = build_session("local[1]", {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
assert materialize(spark.range(3)).count() == 3
spark.stop()
"""
    subprocess.run(
        [sys.executable, "-c", script], check=True, cwd=Path(__file__).parents[1]
    )
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "someone else's"
    ]

"""Tests that the reports' physical plans scale to large tables."""

import re

import pytest

from tests.support import discover_queries, get_physical_plan


def test_cursor_filter_is_pushed_down_to_scan(spark, awkward_dir):
    plan = get_physical_plan(
        discover_queries()["preview_pending_rows"](spark, awkward_dir)
    )
    assert "GreaterThan(load_timestamp" in plan and "TakeOrderedAndProject" in plan

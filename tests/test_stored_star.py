"""Test reports and access rules on the stored star schema, which uses surrogate keys."""

import pytest

from policylake.governance import access
from policylake.governance.access import ADMIN
from policylake.schemas import USER_REGION_MAP
from tests.rows import values


def test_revoke_removes_all_matching_rows_and_preserves_others(spark, warehouse):
    retained_rows = [
        ("kim", None),
        ("kim", " EAST"),
        (None, "EAST"),
        ("lee", "EAST"),
        ("lee", "EAST"),
    ]
    table = warehouse.table(access.REGIONS_TABLE)
    table.open_with(
        spark.createDataFrame([*retained_rows, *[("Kim", "east")] * 2], USER_REGION_MAP)
    )
    for _ in range(2):
        access.revoke(warehouse, "KIM", [ADMIN], ["East"])
        assert values(table.read(), *table.schema.names) == sorted(
            retained_rows, key=repr
        )

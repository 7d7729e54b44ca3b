"""Test stored tables for atomic, idempotent batch writes and readable version history."""

import pytest
from pyspark.sql.functions import expr, lit

from policylake.filesystem import FileSystem, build_numbered_path
from policylake.schemas import FACT_CLAIM, LONG, schema
from policylake.sources.catalog import SHARED_TABLES, register_layers
from policylake.sources.dataset import read_table
from policylake.sources.tables import AppendTable, KeyedTable
from tests.rows import append_raw_batch, policy, values
from tests.support import settings, count_shuffled_rows

KEY_VALUE_SCHEMA = schema(k=LONG, v=LONG)


def create_key_value_df(spark, key_range, value):
    return (
        spark.range(key_range.start, key_range.stop, 1, 1)
        .toDF("k")
        .withColumn("v", lit(value))
    )


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["k"], compact_after=3
    )


def test_append_is_idempotent_per_batch(spark, tmp_path):
    log = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert log.read().isEmpty()
    for batch_id in ("a", "b", "a"):
        log.append(create_key_value_df(spark, range(2), 1), batch_id)
    assert values(log.read(), "k") == [0, 0, 1, 1]


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.upsert(create_key_value_df(spark, range(2), 1), "first")
    failing_expr = expr("if(k = 3, raise_error('lost'), 2)")
    failing_df = spark.range(0, 4, 1, 4).toDF("k").withColumn("v", failing_expr)
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, "second")
    assert dict(table.read().collect()) == {0: 1, 1: 1}
    table.upsert(create_key_value_df(spark, range(1, 3), 2), "second")
    assert dict(table.read().collect()) == {0: 1, 1: 2, 2: 2}


def test_replayed_batch_does_not_overwrite_newer_data(spark, table):
    for batch_id, value in (("first", 1), ("second", 2), ("first", 1)):
        table.upsert(create_key_value_df(spark, range(1), value), batch_id)
    assert values(table.read(), "v") == [2]
    assert (table.version_before("first"), table.version_before("third")) == (0, 2)


def test_compaction_keeps_every_version_readable(spark, table):
    table.open_with(create_key_value_df(spark, range(6), 0))
    for version in range(1, 5):
        table.upsert(
            create_key_value_df(spark, range(version, 6), version), f"batch-{version}"
        )
    for version in range(5):
        assert dict(table.read(version).collect()) == {
            k: min(k, version) for k in range(6)
        }
    input_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert input_dirs == {"0000000003-compacted", "0000000004-batch-4"}
    assert values(
        table.upserted_rows(after=2).select("version").distinct(), "version"
    ) == [3, 4]


def test_small_upserts_do_not_rewrite_large_table(spark, table):
    table.open_with(create_key_value_df(spark, range(100_000), 0))
    for version in range(1, 4):
        table.upsert(
            create_key_value_df(spark, range(version, 4), version), f"batch-{version}"
        )
    assert not any("compacted" in path for path in table.read().inputFiles())
    assert dict(table.changed_rows(after=1).collect()) == {2: 2, 3: 3}


def test_minor_compaction_limits_change_dirs_and_preserves_versions(spark, table):
    table.open_with(create_key_value_df(spark, range(100_000), 0))
    for version in range(1, 9):
        table.upsert(
            create_key_value_df(spark, range(version, 10), version), f"batch-{version}"
        )
        assert len(table.folders().changes) < 3
    for version in (2, 3, 6, 8):
        expected = {k: min(k, version) for k in range(10)}
        assert dict(table.read(version).filter("k < 10").collect()) == expected
    assert table.read().count() == 100_000


def test_file_listing_does_not_grow_with_batch_count(spark, tmp_path, monkeypatch):
    listed_entries = []
    original_names_in = FileSystem.names_in

    def record_listing(fs, folder):
        listed_entries.extend(names := original_names_in(fs, folder))
        return names

    def count_listed_entries(num_batches):
        path = tmp_path / str(num_batches)
        for version in range(1, num_batches + 1):
            (path / "upserts/batches" / build_numbered_path(version, "past")).mkdir(
                parents=True
            )
        table = KeyedTable(spark, str(path), KEY_VALUE_SCHEMA, ["k"])
        table.replace(create_key_value_df(spark, range(2), 0))
        listed_entries.clear()
        table.upsert(create_key_value_df(spark, range(1), 1), "next")
        assert (
            dict(table.read().collect()) == {0: 1, 1: 0}
            and table.version() == num_batches + 2
        )
        return len(listed_entries)

    monkeypatch.setattr(FileSystem, "names_in", record_listing)
    assert count_listed_entries(10_080) <= count_listed_entries(80) + 10


def test_small_key_lookup_does_not_shuffle_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"])
    table.open_with(create_key_value_df(spark, range(100_000), 0))
    table.upsert(create_key_value_df(spark, range(2_000), 1), "pending")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert table.read_needs_shuffle(1)
        matched_df = table.read_having(
            create_key_value_df(spark, range(1999, 2001), 0), "k"
        )
        assert dict(matched_df.collect()) == {1999: 1, 2000: 0}
        assert count_shuffled_rows(matched_df) < 2_100
        assert count_shuffled_rows(table.read().groupBy("v").count()) > 100_000


def test_adopted_source_files_are_not_modified(spark, tmp_path, table):
    source_dir = tmp_path / "book"
    create_key_value_df(spark, range(2), 0).to(KEY_VALUE_SCHEMA).write.parquet(
        str(source_dir)
    )
    original_files = {path: path.read_bytes() for path in source_dir.iterdir()}
    table.adopt(str(source_dir))
    table.open_with(create_key_value_df(spark, range(9), 9))
    table.upsert(create_key_value_df(spark, range(1), 5), "change")
    table.compact()
    assert dict(table.read().collect()) == {0: 5, 1: 0}
    assert {path: path.read_bytes() for path in source_dir.iterdir()} == original_files


def test_register_layers_syncs_catalog_with_warehouse(spark, warehouse):
    register_layers(warehouse, "test_")
    assert [spark.catalog.tableExists(f"test_{name}") for name in SHARED_TABLES] == [
        True
    ] * 10
    assert spark.table("test_raw.policies_raw").isEmpty()
    append_raw_batch(warehouse, "first", [policy("P1")])
    register_layers(warehouse, "test_")
    assert values(
        spark.sql("SELECT * FROM test_raw.policies_raw"), "policy_number"
    ) == ["P1"]
    assert spark.table("test_curated.fact_claim").schema == FACT_CLAIM


def test_batch_stream_and_catalog_reads_include_adopted_and_appended_rows(
    spark, warehouse, awkward_dir, tmp_path
):
    warehouse.adopt(awkward_dir)
    append_raw_batch(warehouse, "first", [policy("P1")])
    raw_table = warehouse.log("raw.policies_raw")
    writer = raw_table.stream().writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/copy", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    register_layers(warehouse, "adopted_")
    expected_count = read_table(spark, awkward_dir, "policies_raw").count() + 1
    assert raw_table.read().count() == expected_count
    assert spark.read.parquet(f"{tmp_path}/copy").count() == expected_count
    assert spark.table("adopted_raw.policies_raw").count() == expected_count


def test_tables_registered_empty_can_be_populated(spark, warehouse, awkward_dir):
    register_layers(warehouse, "early_")
    warehouse.move_in(awkward_dir)
    register_layers(warehouse, "early_")
    assert spark.table("early_validated.policies").count() == 160

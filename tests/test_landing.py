"""Ingestion tests using files on disk. All content, including malformed lines, is synthetic."""

import gzip

import pytest

from policylake.ingest.landing import (
    MalformedDeliveryError,
    land_folder,
    read_landed_files,
    create_landing_task,
)
from policylake.plans.feeds import CLAIMS, POLICIES
from policylake.schemas import STAGED_LINES
from policylake.sources.deliveries import write_files
from policylake.sources.tables import KeyedTable
from policylake.sources.warehouse import Warehouse
from tests.rows import DAY_1, DAY_2, values
from tests.support import settings


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def ingest_and_read(warehouse, feed, source_dir, load_timestamp=DAY_1, **options):
    create_landing_task(
        warehouse, feed, str(source_dir), lambda: load_timestamp, **options
    ).drain()
    return warehouse.log(feed.raw_table).read()


def get_quarantined_lines(warehouse):
    lines = warehouse.log("quarantine.malformed_lines").read()
    return values(lines, "file_name", "line_no", "reason")


def test_maps_columns_by_each_file_header(warehouse, inbox):
    (inbox / "a +%.csv").write_bytes(
        b"\xef\xbb\xbfpolicy_number,zip\r\nP1,01000\r\n\r\nP2\r\n"
    )
    (inbox / "b.csv.gz").write_bytes(
        gzip.compress(b'ZIP,extra,"Policy_Number",zip\nNULL,x,P3,9\n')
    )
    raw_df = ingest_and_read(warehouse, POLICIES, inbox)
    assert values(raw_df, "policy_number", "zip", "city", "file_name") == [
        ("P1", "01000", None, "a +%.csv"),
        ("P3", None, None, "b.csv.gz"),
    ]
    assert get_quarantined_lines(warehouse) == [("a +%.csv", 4, "FIELD_COUNT")]


def test_ingests_each_file_exactly_once(warehouse, inbox):
    (inbox / "a.json").write_text("{}\n{}\n{\n")
    ingest_and_read(warehouse, CLAIMS, inbox)
    (inbox / "b.json").write_text("[1]")
    ingest_and_read(warehouse, CLAIMS, inbox, DAY_2)
    ingested = values(
        ingest_and_read(warehouse, CLAIMS, inbox, DAY_2), "raw_data", "load_timestamp"
    )
    assert ingested == [("[1]", DAY_2), ("{}", DAY_1), ("{}", DAY_1)]
    assert get_quarantined_lines(warehouse) == [("a.json", 3, "BAD_JSON")]


@pytest.mark.parametrize(("feed", "header"), [(POLICIES, "zip\n"), (CLAIMS, "")])
def test_deduplicates_files_by_name_and_content_across_directories(
    warehouse, inbox, feed, header
):
    def get_outcomes(delivery_no):
        files = read_landed_files(warehouse, feed).filter(
            f"delivery_no = {delivery_no}"
        )
        return values(files, "file_name", "outcome", "landed_rows", "malformed_lines")

    text = f'{header}1\n2\n2\n1\n"\n'
    for source_dir in (inbox, inbox / "copy", inbox.parent / "elsewhere"):
        source_dir.mkdir(exist_ok=True)
        (source_dir / "a").write_text(text)
    (inbox.parent / "elsewhere" / "b").write_text(text)
    assert ingest_and_read(warehouse, feed, inbox).count() == 4
    assert get_outcomes(1) == [("a", "LANDED", 4, 1), ("a", "SKIPPED", 0, 0)]
    for _ in range(2):
        land_folder(warehouse, feed, str(inbox.parent / "elsewhere"), DAY_2)
    assert get_outcomes(2) == [("a", "SKIPPED", 0, 0), ("b", "LANDED", 4, 1)]

    (inbox / "a").write_text(f'{header}2\n1\n1\n2\n"\n')
    assert ingest_and_read(warehouse, feed, inbox).count() == 12
    assert get_outcomes(3) == [("a", "CHANGED", 4, 1)]


@pytest.mark.parametrize("step", [(KeyedTable, "upsert"), (Warehouse, "log")])
def test_failed_ingestion_recovers_without_data_loss_or_duplicates(
    warehouse, inbox, monkeypatch, step
):
    (inbox / "a.json").write_text("1\n{\n")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(*step, lambda *_: 1 / 0)
        land_folder(warehouse, CLAIMS, str(inbox), DAY_1)
    (inbox / "b.json").write_text("2\n")
    land_folder(warehouse, CLAIMS, str(inbox), DAY_1)
    assert values(warehouse.log(CLAIMS.raw_table).read(), "raw_data") == ["1", "2"]
    assert get_quarantined_lines(warehouse) == [("a.json", 2, "BAD_JSON")]


@pytest.mark.parametrize(("feed", "column"), [(POLICIES, "zip"), (CLAIMS, "raw_data")])
def test_preserves_long_and_non_ascii_file_names(
    spark, warehouse, tmp_path, feed, column
):
    names = ["保険" * 9 + ".json", "請求\t/%" * 400, "*" * 80, "~" + "0" * 64, ""]
    texts = ["zip", "1", "2"] if feed is POLICIES else ["1", "", "2"]
    lines = [(name, *line) for name in names for line in enumerate(texts, 1)]
    staged_df = spark.createDataFrame(lines, STAGED_LINES)
    delivery_dir = str(tmp_path / "delivered")
    write_files(staged_df, delivery_dir, feed is POLICIES, lines_per_part=2)
    land_folder(warehouse, feed, delivery_dir, DAY_1)
    ingested = values(warehouse.log(feed.raw_table).read(), "file_name", column)
    assert sorted(ingested) == sorted((name, text) for name in names for text in "12")


def test_strict_mode_rejects_malformed_file_until_fixed(warehouse, inbox):
    (inbox / "a.csv").write_text('policy_number\nP1\n"P2\n')
    with pytest.raises(MalformedDeliveryError, match="a.csv, line 3: UNCLOSED_QUOTE"):
        ingest_and_read(warehouse, POLICIES, inbox, strict=True)
    assert warehouse.log(POLICIES.raw_table).read().isEmpty()
    (inbox / "a.csv").write_text('policy_number\nP1\n"P2"\n')
    assert values(
        ingest_and_read(warehouse, POLICIES, inbox, strict=True), "policy_number"
    ) == ["P1", "P2"]


def make_long_csv_lines():
    return [
        "zip,policy_number",
        *(f"{n},P{n}" + "," * (n % 250 == 0) for n in range(2, 1001)),
    ]


def assert_long_file_ingested(warehouse, raw_df):
    valid = {(str(n), f"P{n}") for n in range(2, 1001) if n % 250}
    malformed = [("long.csv", n, "FIELD_COUNT") for n in (250, 500, 750, 1000)]
    assert set(values(raw_df, "zip", "policy_number")) == valid
    assert raw_df.count() == 995
    assert sorted(get_quarantined_lines(warehouse)) == malformed


def test_preserves_line_numbers_across_input_splits(spark, warehouse, inbox):
    (inbox / "long.csv").write_text("\n".join(make_long_csv_lines()))
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, split_conf):
        raw_df = ingest_and_read(warehouse, POLICIES, inbox)
    assert len(raw_df.inputFiles()) > 5
    assert_long_file_ingested(warehouse, raw_df)


def test_preserves_line_numbers_across_part_files(spark, warehouse, tmp_path):
    lines = [("long.csv", *line) for line in enumerate(make_long_csv_lines(), 1)]
    staged_df = spark.createDataFrame(lines, STAGED_LINES)
    write_files(staged_df, str(tmp_path / "parts"), has_header=True, lines_per_part=300)
    assert len(list(tmp_path.glob("parts/*/*/part-*"))) == 4
    assert_long_file_ingested(
        warehouse, ingest_and_read(warehouse, POLICIES, tmp_path / "parts")
    )

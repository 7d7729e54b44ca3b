"""Test writing staged lines to delivery files."""

from policylake import schemas
from policylake.filesystem import FileSystem
from policylake.ingest.staging import deliver_staged_files
from policylake.plans.feeds import CLAIMS
from policylake.sources.dataset import table_path
from policylake.sources.deliveries import number_lines, read_folder
from tests.rows import document, values


def test_delivery_is_compressed_and_preserves_all_lines(spark, tmp_path):
    lines = [
        ("claims.json", line_number, document(f"C{line_number}"))
        for line_number in range(1, 501)
    ]
    staged_df = spark.createDataFrame(lines, schemas.STAGED_LINES)
    staged_df.write.parquet(table_path(str(tmp_path), "claim_stage"))
    delivery_dir = deliver_staged_files(spark, str(tmp_path), CLAIMS)
    delivered_df = number_lines(read_folder(spark, delivery_dir, None)).lines
    assert values(delivered_df, *staged_df.columns) == sorted(lines, key=repr)
    assert (
        FileSystem(spark, delivery_dir).size(delivery_dir)
        < sum(len(text) for *_, text in lines) / 4
    )

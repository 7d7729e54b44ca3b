"""Fixture for a dataset with empty corpus tables."""

import pyarrow.parquet as pq
import pytest

from policylake.sources.dataset import table_path


@pytest.fixture(scope="session")
def empty_corpus_dir(data_root, tmp_path_factory):
    dataset_dir = str(tmp_path_factory.mktemp("empty_corpus"))
    for name in ("documents", "labels", "embeddings"):
        schema = pq.read_schema(table_path(f"{data_root}/sf0.001", name))
        pq.write_table(schema.empty_table(), table_path(dataset_dir, name))
    return dataset_dir

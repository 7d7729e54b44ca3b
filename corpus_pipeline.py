"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory. All stages
except the last preserve the input columns, regardless of their names. Every stage processes the
full document text and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from policylake.llm import classifier, lines, mixing, near_duplicates, queries
from policylake.scratch import new_scratch_path, scratch_scope
from policylake.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the dataset's labels and drop documents scoring below 0.3.

    Null text is scored as an empty string. Other nulls have no effect, and duplicate rows get the
    same result.
    """
    return classifier.filter_by_classifier(
        docs, queries.fit_quality_classifier(spark, docs, sf_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, keeping the first, and drop documents that lose all words.

    Documents with null or empty text are kept, null IDs sort first, and duplicate rows get the
    same result.
    """
    return lines.drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (five-word shingles, 0.8 similarity threshold).

    Rows with no words or a null ID are kept, and duplicate rows are reduced to one.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights, using each at most twice.

    Null is treated as a separate source, rows with no words are dropped, and duplicate rows are
    sampled together.
    """
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.resample_documents(
        docs, weights, queries.MIX_BUDGET, queries.MAX_EPOCHS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 1,024-token sequences, returning one row per chunk with its IDs.

    A document sampled twice is packed twice. Null text produces only the end-of-document token.
    """
    return queries.build_training_sequences(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output as Parquet."""
    df = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, df, sf_dir).write.parquet(stage_path)
        df = spark.read.parquet(stage_path)
    return df


def main() -> None:
    """Pack a dataset's documents into a new Parquet folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "dataset", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.dataset).write.parquet(options.output)


if __name__ == "__main__":
    main()

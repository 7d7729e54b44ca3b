"""Corpus jobs that run on a dataset directory with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from policylake.llm import (
    classifier,
    language_model,
    licenses,
    lines,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality_rules,
    secrets,
)
from policylake.llm.network import Network
from policylake.llm.secret_rules import GENERIC_RULES
from policylake.operators.sizing import rebalance_scan
from policylake.sources.dataset import table_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
FOLDS = 5
DEDUP_SHINGLE_WORDS = 3
DEDUP_SIMILARITY = 0.85
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if its files are not splittable."""
    return rebalance_scan(spark.read.parquet(table_path(data_dir, "documents")))


def held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out fold, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def fit_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> Network:
    """Fit the classifier on the dataset's quality labels, excluding the held-out fold."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return classifier.fit_classifier(docs, labels.filter(~held_out()))


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents, one row per piece. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.pack_documents(docs, tokenizer_file, END_OF_DOCUMENT)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line passages, keeping first occurrences, and report what was removed."""
    return lines.dedupe_lines(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix 1.5 times the corpus size, with the number of words ``taken`` per document."""
    docs = read_documents(spark, data_dir)
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    plan = mixing.plan_mix(docs, weights, MIX_BUDGET, MAX_EPOCHS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and highest containment score.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover verbatim matches only.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches = col("matches")
    verbatim_matches = F.filter(matches, lambda match: match["verbatim"])
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(verbatim_matches).cast("long").alias("n_base"),
        array_min(verbatim_matches["start"]).alias("first_word"),
        array_max(verbatim_matches["start"]).alias("last_word"),
        format_labels(verbatim_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["containment"]), lit(0.0)).alias("score"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, formatted as ``kind:start:end``.

    Spans matched by the generic rules are also summarised as counts per kind and a SHA-256 digest.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return secrets.scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return language_model.score_documents(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    docs = read_documents(spark, data_dir)
    scores = classifier.classify(docs, fit_quality_classifier(spark, docs, data_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a 0.85 similarity threshold."""
    docs = read_documents(spark, data_dir)
    return near_duplicates.find_near_duplicates(
        docs, DEDUP_SHINGLE_WORDS, DEDUP_SIMILARITY
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    return quality_rules.apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_measures", ",").alias("failed_measures"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the 1,024-token sequences."""
    checksum = crc32("ids").alias("ids_crc32")
    return build_training_sequences(read_documents(spark, data_dir)).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.nearest_neighbours(queries, vectors, NUM_NEIGHBOURS)

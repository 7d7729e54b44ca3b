"""Quality rules whose thresholds adapt to each language and source.

Measures are computed once per document and aggregated into quantile sketches per language and
source. Tukey's outer fences are derived from the quartiles and joined back to the documents. Unlike
a fixed percentile cutoff, a fence rejects nothing in a source with no low-quality outliers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from policylake.llm import sketches
from policylake.llm.documents import (
    WORD_PATTERN,
    doc_id,
    limit_arrow_batch_size,
    text_or_empty,
)
from policylake.llm.words import (
    TokenizedTexts,
    split_batches_by_bytes,
    split_words,
    utf8_bytes,
)
from policylake.operators.joins import skew_safe_join
from policylake.operators.salting import salted_lookup_join
from policylake.scratch import materialize

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
FENCE_WIDTH = 3.0
MIN_DOCUMENTS = 30

_GROUP_COLUMNS = ["lang", "source"]
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


class Measure(NamedTuple):
    """A ratio of two counts that indicates poor quality when high, or also low if ``two_sided``.

    ``least_spread`` is a floor on the interquartile range, for groups with very little variation.
    """

    name: str
    amount: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.amount, self.per)


MEASURES = (
    Measure("word_length", "word_chars", "n_words", least_spread=0.6, two_sided=True),
    Measure("symbols", "n_symbols", "n_words", least_spread=0.03),
    Measure("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.12),
    Measure("repeated_words", "n_repeat_words", "n_words", least_spread=0.06),
)


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source`` and the counts used by the measures.

    ``word_chars`` counts code points in words, ``n_lines`` counts lines containing a word,
    ``n_dup_lines`` counts those that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by a word 5-gram that occurs more than once in the text.
    """
    limit_arrow_batch_size(docs.sparkSession)
    group_cols = [col(name).cast("string") for name in _GROUP_COLUMNS]
    schema = ", ".join(
        [
            "doc_id long, lang string, source string",
            *(f"{n} long" for n in _COUNT_COLUMNS),
        ]
    )
    return docs.select(doc_id(), *group_cols, text_or_empty().alias("text")).mapInArrow(
        _compute_text_counts, schema
    )


def sketch_measures(
    counts_df: DataFrame, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``measure`` from documents with words."""
    values = [
        struct(lit(m.name).alias("measure"), m.value().alias("value")) for m in measures
    ]
    values_df = counts_df.select(*_GROUP_COLUMNS, inline(array(*values)))
    return sketches.build_sketch(values_df, [*_GROUP_COLUMNS, "measure"], "value")


def compute_thresholds(
    sketches_df: DataFrame,
    measures: Sequence[Measure] = MEASURES,
    fence_width: float = FENCE_WIDTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Compute ``limits`` (``low`` and ``high`` for each measure) per ``lang`` and ``source``.

    A group with fewer than ``min_documents`` falls back to the merged sketch for its language, or
    to the corpus-wide sketch if the language also has too few documents.
    """

    def estimate_quartiles(name: str, *group_cols: str) -> DataFrame:
        keys = [*group_cols, "measure"]
        quantiles_df = sketches.estimate_quantiles(
            sketches.merge(sketches_df, keys), keys, {"q1": 0.25, "q3": 0.75}
        )
        has_enough_docs = col("count") >= (min_documents if group_cols else 0)
        return quantiles_df.select(
            *keys, when(has_enough_docs, struct("q1", "q3")).alias(name)
        )

    def build_limits(measure: Measure) -> Column:
        quartiles = coalesce("own", "language", "corpus")
        margin = fence_width * greatest(
            quartiles["q3"] - quartiles["q1"], lit(measure.least_spread)
        )
        bounds = {
            "low": quartiles["q1"] - margin if measure.two_sided else 0.0,
            "high": quartiles["q3"] + margin,
        }
        is_measure = col("measure") == measure.name
        fields = [
            F.max(when(is_measure, limit)).alias(name) for name, limit in bounds.items()
        ]
        return struct(*fields).alias(measure.name)

    quartiles_df = skew_safe_join(
        estimate_quartiles("own", *_GROUP_COLUMNS),
        estimate_quartiles("language", "lang"),
        ["lang", "measure"],
    )
    quartiles_df = skew_safe_join(
        quartiles_df, broadcast(estimate_quartiles("corpus")), ["measure"]
    )
    return quartiles_df.groupBy(*_GROUP_COLUMNS).agg(
        struct(*map(build_limits, measures)).alias("limits")
    )


def apply_quality_rules(
    docs: DataFrame,
    measures: Sequence[Measure] = MEASURES,
    fence_width: float = FENCE_WIDTH,
    min_documents: int = MIN_DOCUMENTS,
    earlier_sketches: DataFrame | None = None,
) -> DataFrame:
    """Return ``measure_documents`` rows with ``base_failed``, ``failed_measures`` and ``kept``.

    ``base_failed`` flags documents that fail the source-independent rules: fewer than ten words, or
    more than 20% repeated words. A document is kept if it passes those rules and every measure is
    within its limits (inclusive). ``earlier_sketches``, from ``sketch_measures``, are merged in.

    Texts are never truncated; null and empty texts have no words and fail. A null language or
    source forms its own group. Ids are passed through and may be null, and duplicate rows are
    counted separately. Other columns are ignored, and empty input returns no rows.
    """
    counts_df = materialize(measure_documents(docs))
    sketches_df = materialize(sketch_measures(counts_df, measures))
    if earlier_sketches is not None:
        sketches_df = sketches_df.unionByName(earlier_sketches)
    limits_df = materialize(
        compute_thresholds(sketches_df, measures, fence_width, min_documents)
    )

    def flag_outlier(measure: Measure) -> Column:
        limit = col("limits")[measure.name]
        return when(~measure.value().between(limit["low"], limit["high"]), measure.name)

    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    failure_cols = {
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
        "failed_measures": array_compact(array(*map(flag_outlier, measures))),
    }
    result_df = salted_lookup_join(
        counts_df, limits_df, _GROUP_COLUMNS, salt_by=["doc_id", *_COUNT_COLUMNS]
    )
    result_df = result_df.withColumns(failure_cols).drop("limits")
    return result_df.withColumn(
        "kept", ~col("base_failed") & (size("failed_measures") == 0)
    )


def _compute_text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    byte_values = np.arange(256)
    is_symbol = np.isin(byte_values, list(SYMBOLS))
    is_space_or_continuation = np.isin(byte_values, list(WHITE_SPACE)) | (
        byte_values >> 6 == 0b10
    )
    for batch in split_batches_by_bytes(batches):
        data, offsets = utf8_bytes(batch["text"])
        words = split_words(batch["text"])
        n_skipped_bytes, n_symbols = (
            np.diff(np.searchsorted(np.flatnonzero(byte_mask.take(data)), offsets))
            for byte_mask in (is_space_or_continuation, is_symbol)
        )
        word_chars = np.diff(offsets) - n_skipped_bytes
        counts = (
            words.counts,
            word_chars,
            n_symbols,
            *_lines(batch["text"]),
            _count_repeated_words(words),
        )
        passthrough_cols = {name: batch[name] for name in ("doc_id", *_GROUP_COLUMNS)}
        yield pa.record_batch(passthrough_cols | dict(zip(_COUNT_COLUMNS, counts)))


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct = np.bincount(
        np.unique(text_indices << 32 | line_codes) >> 32, minlength=len(texts)
    )
    return n_lines, n_lines - n_distinct


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    *_, ngram_hashes = words.ngrams(REPEAT_WINDOW)
    text_indices = words.owners()
    ngram_hashes = ngram_hashes + text_indices.astype(np.uint64)
    ends = np.flatnonzero(words.places() >= REPEAT_WINDOW - 1)
    ends = ends[np.argsort(ngram_hashes[ends])]
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[ends]) == 0)
    repeated_ends = ends[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    is_repeated = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_ends - offset] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.counts))

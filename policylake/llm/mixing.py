"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target word count is first filled with full epochs, i.e. guaranteed copies of all its
documents. The remainder is sampled without replacement. Documents are stratified by length with a
fixed sample size per stratum, so the sample preserves the source's length distribution and lands
near the target. Within a stratum, longer documents have a higher inclusion probability. Documents
are sorted by random odds divided by inclusion odds, and those with the smallest ratios are sampled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from policylake.llm.documents import (
    WORD_PATTERN,
    document_key,
    text_or_empty,
    join_document_results,
)
from policylake.llm.expressions import index_range
from policylake.operators.joins import skew_safe_join
from policylake.operators.numbering import number_rows
from policylake.operators.salting import salted_lookup_join
from policylake.scratch import materialize

CLASSES_PER_DOUBLING = 4
_STRATUM_COLUMNS = ["source", "length_class"]


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in code point order, nulls last."""
    source = col("source").cast("string")
    sources = docs.select(
        struct(source.isNull().alias("last"), source.alias("name")).alias("by")
    )
    numbered = number_rows(sources.distinct(), "by", "number", start=0)
    weight = lit([float(weight) for weight in cycle])[
        (col("number") % len(cycle)).cast("int")
    ]
    return numbered.select(col("by.name").alias("source"), weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: int, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    A total of ``budget`` times the corpus word count is allocated to sources by their ``weight`` in
    ``weights``. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources. ``inclusion`` is the probability that a row gets one extra
    copy on top of the guaranteed ones.

    Null is treated as a regular source, and sources without a weight get no allocation. Null and
    empty texts have size 0 and are never sampled; long texts are never truncated. Rows with the
    same id (including null), text and source are sampled as one unit. Sampling and tie-breaking
    depend only on those three columns and ``seed``. Other columns are ignored, and empty input
    returns no rows.
    """
    return _explode_units(_draw_sample(docs, weights, budget, max_epochs, seed)).select(
        "doc_key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "inclusion",
    )


def resample_documents(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: int, seed: int = 0
) -> DataFrame:
    """Return as many copies of each document as ``plan_mix`` assigns, keeping all columns."""
    sampled = _draw_sample(docs, weights, budget, max_epochs, seed).filter("copies > 0")
    rows = join_document_results(
        docs, materialize(sampled.select("doc_key", "copies")), "inner", "source"
    )
    return rows.select("row", explode(index_range(col("copies")))).select("row.*")


def _draw_sample(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget cannot be negative, and at least one epoch must be allowed."
        )
    units = materialize(_build_sampling_units(docs))
    words = col("words").cast("decimal(19,0)")
    strata = materialize(
        units.groupBy(*_STRATUM_COLUMNS).agg(
            count("*").alias("class_units"),
            F.sum("words").alias("class_words"),
            F.sum(words * words).cast("double").alias("class_squares"),
        )
    )
    strata = skew_safe_join(
        strata, _compute_source_targets(strata, weights, budget, max_epochs), ["source"]
    )
    schema = f"{strata.schema.toDDL()}, certain_copies long, sample_size long"
    allocations = strata.groupBy("source").applyInArrow(
        _allocate_strata, schema.replace(" NOT NULL", "")
    )
    units = salted_lookup_join(
        units, materialize(allocations), _STRATUM_COLUMNS, salt_by=["doc_key"]
    )
    in_sample = (col("rank") <= col("sample_size")).cast("long")
    copies = when(col("size") > 0, col("certain_copies") + in_sample).otherwise(0)
    return _with_pareto_rank(units, seed).withColumn("copies", copies)


def _build_sampling_units(docs: DataFrame) -> DataFrame:
    """Build one sampling unit per distinct document, counting words across its duplicate rows."""
    doc_sizes = docs.select(
        document_key("source"),
        col("source").cast("string"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    units = doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows"))
    units = units.withColumn("words", col("size") * col("rows"))
    length_class = coalesce(floor(log2("words") * CLASSES_PER_DOUBLING), lit(-1))
    return units.withColumn("length_class", length_class)


def _explode_units(units: DataFrame) -> DataFrame:
    """Explode each unit into its n rows, in sqrt(n) chunks so no single task generates them all."""
    n_rows = col("rows")
    chunk_size = ceil(sqrt("rows"))
    chunks = units.withColumn(
        "first_row", explode(sequence(lit(0), n_rows - 1, chunk_size))
    )
    row_offsets = index_range(least(chunk_size, n_rows - col("first_row")))
    return chunks.repartition("doc_key", "first_row").withColumn(
        "repeat", explode(row_offsets)
    )


def _compute_source_targets(
    classes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight increase until the uncapped sources use up the remaining budget.
    """
    sizes = classes.groupBy("source").agg(F.sum("class_words").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("decimal(28,12)").alias("weight")
    )
    sources = materialize(skew_safe_join(sizes, weights, ["source"]))
    weight = greatest("weight", lit(0))
    cap = col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or float(next_level) <= level:
            break
        level = float(next_level)
    return sources.select(
        "source", "source_size", least(weight * level, cap).alias("target")
    )


def _allocate_strata(classes: pa.Table) -> pa.Table:
    """Compute one source's guaranteed copies and the sample size of each of its length strata.

    Strata are processed longest first, so shorter ones can compensate for the rounding error.
    """
    classes = classes.sort_by([("length_class", "descending")])
    rows = classes.to_pylist()
    available_words = rows[0]["source_size"]
    copies, target_words = divmod(rows[0]["target"], available_words or 1)
    sizes = []
    for row in rows:
        n_units = row["class_units"]
        n_words = row["class_words"]
        sum_squares = row["class_squares"]
        size, expected_words = (
            _compute_sample_size(
                n_units, n_words, sum_squares, target_words, available_words
            )
            if n_words
            else (0, 0)
        )
        sizes.append(size)
        target_words = target_words - expected_words
        available_words = available_words - n_words
    classes = classes.append_column(
        "certain_copies", pa.array([int(copies)] * len(rows))
    )
    return classes.append_column("sample_size", pa.array(sizes, pa.int64()))


def _compute_sample_size(
    n_units: int,
    n_words: int,
    sum_squares: float,
    target_words: float,
    available_words: int,
) -> tuple[int, float]:
    """Return the sample size and expected word count for a stratum's share of ``target_words``."""
    length_bias = sum_squares * n_units / n_words - n_words

    def expected_words(size: int) -> float:
        return (size * n_words + min(size, n_units - size) * length_bias) / n_units

    def unrecoverable_error(size: int) -> float:
        remainder = target_words - expected_words(size)
        return max(0.0, -remainder, remainder - (available_words - n_words))

    quota = n_words * min(max(target_words / available_words, 0.0), 1.0)
    exact_size = n_units * max(
        quota / (n_words + length_bias), (quota - length_bias) / (n_words - length_bias)
    )
    candidate_sizes = math.floor(exact_size), min(math.ceil(exact_size), n_units)
    size = min(
        candidate_sizes,
        key=lambda size: (unrecoverable_error(size), abs(size - exact_size)),
    )
    return size, expected_words(size)


def _with_pareto_rank(units: DataFrame, seed: int) -> DataFrame:
    """Add each unit's ``inclusion`` probability and its Pareto ``rank`` within the stratum.

    A stratum's probabilities sum to its sample size. They are proportional to length for sampling
    rates up to one half. Above that, the length bias is reduced so that none exceeds 1.
    """
    rate = col("sample_size") / col("class_units")
    mean_words = col("class_words") / col("class_units")
    relative_deviation = coalesce(try_divide("words", mean_words) - 1, lit(0.0))
    inclusion = rate + least(rate, 1 - rate) * relative_deviation
    uniform = (shiftrightunsigned(xxhash64("doc_key", lit(seed)), 12) + 0.5) / 2.0**52
    # Scaling by the stratum's odds preserves order and makes the sort key near-uniform on [0, 1].
    odds_ratio = _odds(uniform) / _odds(inclusion) * _odds(rate)
    sort_key = when((rate > 0) & (rate < 1), odds_ratio / (1 + odds_ratio)).otherwise(
        uniform
    )
    return _rank_within_strata(
        units.withColumns({"inclusion": inclusion, "order": sort_key})
    )


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)


def _rank_within_strata(units: DataFrame) -> DataFrame:
    """Rank by ``order``, splitting an n-row stratum into sqrt(n) cells so no task sorts it all."""
    cell_keys = [*_STRATUM_COLUMNS, "cell"]
    units = units.withColumn("cell", floor(col("order") * sqrt("class_units")))
    running_count = F.sum("count").over(
        Window.partitionBy(*_STRATUM_COLUMNS).orderBy("cell")
    )
    cell_offsets = (
        units.groupBy(*cell_keys)
        .count()
        .select(*cell_keys, (running_count - col("count")).alias("before"))
    )
    rank_in_cell = row_number().over(
        Window.partitionBy("cell").orderBy("order", "doc_key")
    )
    cell_offsets = cell_offsets.select(struct(*cell_keys).alias("cell"), "before")
    units = units.withColumn("cell", struct(*cell_keys)).join(cell_offsets, "cell")
    return units.withColumn("rank", col("before") + rank_in_cell)

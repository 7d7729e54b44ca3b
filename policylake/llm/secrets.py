"""Secret scanning with a trigram inverted index, using only built-in Spark functions.

Each rule's pattern is compiled to a Boolean query over trigrams. Intersections and unions of their
posting lists give the rule's candidate documents, and the pattern runs only on those. A rule with
no required trigrams runs on every document.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from policylake.llm.documents import document_key, join_on_doc_key, text_or_empty
from policylake.llm.expressions import (
    bind_once,
    index_range,
    create_literal_df,
    array_or_empty,
)
from policylake.llm.secret_rules import FORMAT_RULES, GENERIC_RULES, SecretRule
from policylake.llm.trigrams import MATCH_ALL, TrigramQuery, build_trigram_query
from policylake.scratch import materialize

# Index texts in chunks so that the cost of extracting a trigram is independent of text length.
PIECE_BYTES = 4096


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build postings with one row per ``trigram`` (three bytes of lowercased text) and ``doc_key``.

    Persist the full index to reuse it as rules change. Pass ``trigrams`` to index only a subset.
    """
    texts = docs.select(
        document_key(), lower(text_or_empty()).cast("binary").alias("bytes")
    )
    chunks = _slice_bytes(texts, "bytes", step=PIECE_BYTES)
    postings = _slice_bytes(chunks, "trigram", step=1)
    return (
        postings if trigrams is None else _filter_postings(postings, trigrams)
    ).distinct()


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = (*GENERIC_RULES, *FORMAT_RULES),
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, each with a ``kind``, ``start`` and ``end``.

    Offsets are zero-based code points, with exclusive ends. Secrets are sorted by start, then by
    their order in ``rules``; matches from different rules may overlap. ``index`` is the stored
    output of ``build_trigram_index`` for ``docs``. If omitted, only the required postings are built.

    Texts are never truncated; null and empty texts have no secrets. Rows with null or duplicate
    ids each get the secrets found in their own text. Other columns are ignored, and empty input
    returns no rows.
    """
    if not rules:
        raise ValueError("Give at least one rule.")
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    if trigrams := set().union(*(query.trigrams() for query in queries)):
        postings = (
            build_trigram_index(docs, trigrams)
            if index is None
            else _filter_postings(index, trigrams)
        )
        texts = join_on_doc_key(
            texts, materialize(_find_candidate_rules(postings, queries)), "left"
        )

    def match_rule(rule_index: int) -> Column:
        matches = _extract_matches(rules[rule_index], rule_index)
        if queries[rule_index] == MATCH_ALL:
            return matches
        return array_or_empty(
            when(array_contains("candidate_for", rule_index), matches)
        )

    all_matches = concat(*map(match_rule, range(len(rules))))
    spans = _compute_match_spans(
        texts.select("doc_key", inline(all_matches)).distinct()
    )
    sorted_spans = sort_array(collect_list(struct("start", "rule", "end", "kind")))
    secrets = transform(
        sorted_spans,
        lambda span: struct(*(span[f].alias(f) for f in ("kind", "start", "end"))),
    )
    secrets_df = spans.groupBy("doc_key").agg(secrets.alias("secrets"))
    result_df = join_on_doc_key(docs.select(document_key()), secrets_df, "left")
    return result_df.select(
        "doc_key.doc_id", array_or_empty("secrets").alias("secrets")
    )


def _slice_bytes(df: DataFrame, output_col: str, step: int) -> DataFrame:
    """Explode ``bytes`` into slices that start every ``step`` bytes and overlap by two bytes."""
    offsets_df = df.withColumn("start", explode(index_range(length("bytes") - 2, step)))
    return offsets_df.select(
        "doc_key", substring("bytes", col("start") + 1, step + 2).alias(output_col)
    )


def _filter_postings(postings: DataFrame, trigrams: Collection[str]) -> DataFrame:
    rows = [{"trigram": trigram} for trigram in sorted(trigrams)]
    trigrams_df = create_literal_df(postings.sparkSession, rows, "trigram string")
    trigrams_df = trigrams_df.select(col("trigram").cast("binary"))
    return postings.join(broadcast(trigrams_df), "trigram", "left_semi")


def _find_candidate_rules(
    postings: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Return candidate documents, with the indices of rules that may match in ``candidate_for``.

    Postings are grouped by document, so a common trigram's posting list never lands in one task.
    """

    def build_predicate(query: TrigramQuery | str) -> Column:
        if isinstance(query, str):
            return array_contains("trigrams", query)
        return reduce(
            operator.and_ if query.needs_all else operator.or_,
            map(build_predicate, query.terms),
        )

    trigrams = collect_set(col("trigram").cast("string")).alias("trigrams")
    rule_indices = [
        when(build_predicate(query), i)
        for i, query in enumerate(queries)
        if query != MATCH_ALL
    ]
    candidate_for = array_compact(array(*rule_indices)).alias("candidate_for")
    candidates = (
        postings.groupBy("doc_key").agg(trigrams).select("doc_key", candidate_for)
    )
    return candidates.filter(size("candidate_for") > 0)


def _extract_matches(rule: SecretRule, rule_index: int) -> Column:
    """Extract the rule's matches from ``text``, with the length of each and of the gap before it."""
    pattern = lit(rule.pattern)

    def build_match_structs(full_matches: Column) -> Column:
        parts = arrays_zip(
            full_matches.alias("whole"),
            regexp_extract_all("text", pattern, rule.group).alias("group"),
            split("text", pattern).alias("gap"),
        ).cast("array<struct<whole string, group string, gap string>>")
        match_structs = transform(
            F.slice(parts, 1, size(full_matches)),
            lambda part, ordinal: struct(
                lit(rule_index).alias("rule"),
                lit(rule.kind).alias("kind"),
                ordinal.alias("ordinal"),
                length(part["gap"]).alias("gap"),
                length(part["whole"]).alias("length"),
                (length(part["group"]) >= rule.least_length).alias("passes"),
            ),
        )
        return array_or_empty(when(size(full_matches) > 0, match_structs))

    return bind_once(regexp_extract_all("text", pattern, 0), build_match_structs)


def _compute_match_spans(matches: DataFrame) -> DataFrame:
    """Derive match offsets, which Spark does not return, from a running sum of gaps and lengths."""
    window = Window.partitionBy("doc_key", "rule").orderBy("ordinal")
    offsets_df = matches.withColumn(
        "end", F.sum(col("gap") + col("length")).over(window)
    )
    return offsets_df.filter("passes").withColumn("start", col("end") - col("length"))

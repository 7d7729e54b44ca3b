"""License scans by an exact set-similarity join, in built-in functions only.

Texts are cut into blocks of words that overlap by the length of the longest template, so that any
passage of that length lies whole in one block. A block matches a template if it contains the
``threshold`` share of the template's distinct words. Candidates come from the filters of PPJoin
(Xiao, Wang, Lin and Yu, 2008), none of which loses a match. With words ordered from rare to common
over the whole corpus, and an overlap of ``needed`` words required:

- prefix: the block holds one of the template's ``size - needed + 1`` rarest words;
- length: the block holds at least ``needed`` words that occur in templates;
- position: from the shared word on, both sides still have ``needed`` words.

Words that occur in no template cannot add to an overlap and are dropped while a text is read. The
templates are a list that the caller holds in memory, and are broadcast. No text is shuffled.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    broadcast,
    col,
    collect_set,
    exists,
    explode,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from policylake.llm.documents import document_key, join_on_doc_key, text_or_empty
from policylake.llm.expressions import (
    bind_once,
    index_range,
    typed_literal,
    create_literal_df,
    array_or_empty,
)
from policylake.llm.license_texts import NOTICES, PHRASES, LicenseTemplate
from policylake.scratch import materialize

# Runs of ASCII letters and digits, and of anything beyond ASCII.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
THRESHOLD = 0.9
BLOCK_STRIDE = 48

_PREFIX_SCHEMA = (
    "rank int, template_rest int, needed int, template int, label string, verbatim boolean, "
    "wording array<string>, template_ranks array<int>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (*PHRASES, *NOTICES),
    threshold: float = THRESHOLD,
    stride: int = BLOCK_STRIDE,
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words`` and its ``matches``, in order of their start.

    A match has a ``start`` in words from 0, the ``template``'s index, its ``label``, whether it is
    ``verbatim``, and the ``containment``. A verbatim template matches at each place where its words
    stand in a row, any other at the start of each block that contains it. A block starts every
    ``stride`` words. Only A to Z are lower-cased.

    Texts of any length are scanned whole; null and empty ones have no words and no matches. Rows
    with null or repeated ids each get the matches of their own text. Other columns are ignored,
    and an empty table gives no rows.
    """
    wordings = [_tokenize(template.text) for template in templates]
    if not wordings or not all(wordings) or not 0 < threshold <= 1 or stride < 1:
        raise ValueError(
            "Give templates with words, a threshold in (0, 1] and a positive stride."
        )
    vocabulary = sorted({word for wording in wordings for word in wording})
    blocks = materialize(
        _build_blocks(docs, vocabulary, stride, max(map(len, wordings)) - 1)
    )
    order = _sort_by_block_frequency(blocks, vocabulary)
    pairs = _find_similar_pairs(
        blocks, order, _build_prefix_index(templates, order, threshold)
    )

    starts = when(col("verbatim"), _find_verbatim_offsets(stride)).otherwise(
        array(lit(0))
    )
    placed = pairs.withColumn("place", explode(starts))
    start = (col("block_start") + col("place")).cast("long").alias("start")
    match = struct(start, "template", "label", "verbatim", "containment")
    found = placed.groupBy("doc_key").agg(
        sort_array(collect_set(match)).alias("matches")
    )
    rows = join_on_doc_key(blocks.filter("block_start = 0"), found, "left")
    return rows.select(
        "doc_key.doc_id", "n_words", array_or_empty("matches").alias("matches")
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(LICENSE_WORD_PATTERN, text.encode().lower().decode())


def _build_blocks(
    docs: DataFrame, vocabulary: list[str], stride: int, overlap: int
) -> DataFrame:
    """Each block's ``hits``: the words that occur in templates, with their place in the block."""

    def folded(word: Column) -> Column:
        # ``lower`` is fast but folds more than A to Z, so it serves for ASCII words only.
        plain = when(octet_length(word) == F.length(word), lower(word))
        if all(map(str.isascii, vocabulary)):
            return plain
        return plain.otherwise(
            translate(word, string.ascii_uppercase, string.ascii_lowercase)
        )

    def cut(words: Column) -> Column:
        def block(start: Column) -> Column:
            places = index_range(least(size(words) - start, lit(stride + overlap)))
            hits = transform(
                F.filter(places, lambda at: words[start + at].isin(vocabulary)),
                lambda at: struct(at.alias("at"), words[start + at].alias("word")),
            )
            n_words = size(words).cast("long").alias("n_words")
            return struct(n_words, start.alias("block_start"), hits.alias("hits"))

        return transform(index_range(greatest(size(words), lit(1)), stride), block)

    words = transform(
        regexp_extract_all(text_or_empty(), lit(LICENSE_WORD_PATTERN), 0), folded
    )
    cuts = docs.select(document_key(), bind_once(words, cut).alias("blocks"))
    blocks = cuts.select("doc_key", inline_outer("blocks"))
    return blocks.filter("block_start = 0 OR size(hits) > 0")


def _sort_by_block_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """The templates' words by the number of blocks that hold them."""
    words = blocks.select(explode(array_distinct("hits.word")).alias("word"))
    frequency = dict(words.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: frequency.get(word, 0))


def _build_prefix_index(
    templates: Sequence[LicenseTemplate], order: list[str], threshold: float
) -> list[dict]:
    """One entry for each word in the prefix of each template."""
    rank_of = {word: rank for rank, word in enumerate(order)}
    entries = []
    for number, (label, text, verbatim) in enumerate(templates):
        wording = _tokenize(text)
        ranks = sorted({rank_of[word] for word in wording})
        needed = (
            len(ranks) if verbatim else math.ceil(Fraction(str(threshold)) * len(ranks))
        )
        template = {
            "needed": needed,
            "template": number,
            "label": label,
            "verbatim": verbatim,
            "wording": wording,
            "template_ranks": ranks,
        }
        for place, rank in enumerate(ranks[: len(ranks) - needed + 1]):
            entries.append(
                {"rank": rank, "template_rest": len(ranks) - place, **template}
            )
    return entries


def _find_similar_pairs(
    blocks: DataFrame, order: list[str], prefixes: list[dict]
) -> DataFrame:
    """Every block and template whose overlap is as needed, once, with its ``containment``."""
    prefix_words = sorted({order[entry["rank"]] for entry in prefixes})
    probing = blocks.filter(exists("hits.word", lambda word: word.isin(prefix_words)))
    words_by_rank = typed_literal(order, "array<string>")
    ranks = transform(
        array_distinct("hits.word"),
        lambda word: (array_position(words_by_rank, word) - 1).cast("int"),
    )
    probes = probing.withColumn("ranks", sort_array(ranks))
    probes = probes.select("*", posexplode_outer("ranks").alias("position", "rank"))

    needed = col("needed")
    block_size = size("ranks")
    long_enough = block_size >= needed
    early_enough = least(block_size - col("position"), "template_rest") >= needed
    index = broadcast(create_literal_df(blocks.sparkSession, prefixes, _PREFIX_SCHEMA))
    candidates = probes.join(index, "rank").filter(long_enough & early_enough)

    shared = array_intersect("ranks", "template_ranks")
    verified = candidates.filter(
        (size(shared) >= needed) & (array_min(shared) == col("rank"))
    )
    return verified.withColumn("containment", size(shared) / size("template_ranks"))


def _find_verbatim_offsets(stride: int) -> Column:
    """Where the wording starts in the block, leaving the overlap to the next block."""
    hits, length = col("hits"), size("wording")

    def starts_here(hit: Column, i: Column) -> Column:
        unbroken = get(hits, i + length - 1)["at"] == hit["at"] + length - 1
        same_words = F.slice(hits, i + 1, length)["word"] == col("wording")
        return (hit["at"] < stride) & unbroken & same_words

    return F.filter(hits, starts_here)["at"]

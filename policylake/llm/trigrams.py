"""Build boolean trigram queries that every match of a regular expression satisfies (Cox, 2012).

Queries operate on lowercase ASCII. They can produce false positives but never false negatives:
unsupported syntax is treated as matching anything.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

# A subpattern with more alternatives than this is treated as matching anything.
MAX_ALTERNATIVES = 12

# Syntax that differs between Java, which runs the patterns, and Python, which analyzes them:
# nested and intersected classes, flags other than i, m and s, and the escapes \v and \0.
_AMBIGUOUS_SYNTAX = re.compile(
    r"\[\^?\]|\[(?:\\.|[^\]\\])*(?:\[|&&)|\(\?[ims-]*[aduxLU]|\\[v0-9]"
)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR of ``terms``, each a trigram or a nested query."""

    needs_all: bool
    terms: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return a prefilter query for ``pattern``, or ``MATCH_ALL`` if none can be derived."""
    if _AMBIGUOUS_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _analyze_sequence(regex_syntax.parse(pattern)).required()
    except re.error:
        return MATCH_ALL


@dataclass(frozen=True)
class _RegexInfo:
    """Analysis of a subpattern: every match has a prefix in ``heads`` and a suffix in ``tails``.

    If ``exact`` is true, both sets contain the complete matching strings.
    """

    heads: frozenset[str]
    tails: frozenset[str]
    exact: bool
    query: TrigramQuery = MATCH_ALL

    def required(self) -> TrigramQuery:
        return _and_queries(
            self.query, _alternatives_query(self.heads), _alternatives_query(self.tails)
        )


_EMPTY_STRING = _RegexInfo(frozenset({""}), frozenset({""}), exact=True)
_ANY_STRING = _RegexInfo(frozenset({""}), frozenset({""}), exact=False)


def _and_queries(*queries: TrigramQuery) -> TrigramQuery:
    return TrigramQuery(
        True, frozenset().union(*(q.terms if q.needs_all else {q} for q in queries))
    )


def _or_queries(*queries: TrigramQuery) -> TrigramQuery:
    if MATCH_ALL in queries:
        return MATCH_ALL
    return (
        queries[0]
        if len(set(queries)) == 1
        else TrigramQuery(False, frozenset(queries))
    )


def _alternatives_query(alternatives: frozenset[str]) -> TrigramQuery:
    """Build the query for texts that contain at least one of ``alternatives``."""
    trigrams = (
        frozenset(text[i : i + 3] for i in range(len(text) - 2))
        for text in alternatives
    )
    return _or_queries(*(TrigramQuery(True, terms) for terms in trigrams))


def _limit_alternatives(alternatives: set[str]) -> frozenset[str]:
    return frozenset(alternatives if len(alternatives) <= MAX_ALTERNATIVES else {""})


def _analyze_sequence(nodes) -> _RegexInfo:
    return reduce(
        _analyze_concatenation,
        (_analyze_node(str(opcode), value) for opcode, value in nodes),
        _EMPTY_STRING,
    )


def _analyze_node(opcode: str, value) -> _RegexInfo:
    match opcode:
        case "LITERAL":
            return _analyze_char_class([(opcode, value)])
        case "IN":
            return _analyze_char_class(value)
        case "SUBPATTERN":
            return _analyze_sequence(value[-1])
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            return _analyze_repetition(
                _analyze_sequence(value[2]), least=value[0], most=value[1]
            )
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return _EMPTY_STRING
    return _ANY_STRING


def _analyze_char_class(members) -> _RegexInfo:
    chars = set()
    for opcode, value in members:
        if str(opcode) not in ("LITERAL", "RANGE"):
            return _ANY_STRING
        first, last = value if str(opcode) == "RANGE" else (value, value)
        if last > 0x7F:
            return _ANY_STRING
        chars.update(chr(code).lower() for code in range(first, last + 1))
    alternatives = _limit_alternatives(chars)
    return _RegexInfo(alternatives, alternatives, exact=alternatives == chars)


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    prefixes = {prefix for branch in branches for prefix in branch.heads}
    suffixes = {suffix for branch in branches for suffix in branch.tails}
    if all(branch.exact for branch in branches) and len(prefixes) <= MAX_ALTERNATIVES:
        return _RegexInfo(frozenset(prefixes), frozenset(suffixes), exact=True)
    return _make_inexact(
        prefixes, suffixes, _or_queries(*(branch.required() for branch in branches))
    )


def _analyze_repetition(subpattern: _RegexInfo, least: int, most: int) -> _RegexInfo:
    if least == 0:
        return (
            _analyze_alternation([subpattern, _EMPTY_STRING])
            if most == 1
            else _ANY_STRING
        )
    repeated = reduce(_analyze_concatenation, [subpattern] * min(least, 3))
    return (
        repeated
        if least == most <= 3
        else _make_inexact(repeated.heads, repeated.tails, repeated.required())
    )


def _analyze_concatenation(left: _RegexInfo, right: _RegexInfo) -> _RegexInfo:
    cross_product = frozenset(
        suffix + prefix for suffix in left.tails for prefix in right.heads
    )
    if len(cross_product) > MAX_ALTERNATIVES:
        return _make_inexact(
            left.heads, right.tails, _and_queries(left.required(), right.required())
        )
    if left.exact and right.exact:
        return _RegexInfo(cross_product, cross_product, exact=True)
    query = _and_queries(
        left.required(), right.required(), _alternatives_query(cross_product)
    )
    prefixes = cross_product if left.exact else left.heads
    suffixes = cross_product if right.exact else right.tails
    return _make_inexact(prefixes, suffixes, query)


def _make_inexact(prefixes, suffixes, query: TrigramQuery) -> _RegexInfo:
    """Truncate prefixes and suffixes to two characters, enough for trigrams spanning a boundary."""
    prefixes, suffixes = {prefix[:2] for prefix in prefixes}, {
        suffix[-2:] for suffix in suffixes
    }
    return _RegexInfo(
        _limit_alternatives(prefixes),
        _limit_alternatives(suffixes),
        exact=False,
        query=query,
    )

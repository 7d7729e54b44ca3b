"""Tests comparing secret scans with a brute-force regex scan. All credentials here are fake."""

import random
import re

import pytest
from pyspark.sql.functions import col

from policylake.llm.secret_rules import FORMAT_RULES, GENERIC_RULES
from policylake.llm.secrets import PIECE_BYTES, scan_secrets, build_trigram_index
from policylake.llm.trigrams import MATCH_ALL, build_trigram_query
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, sort_rows

RULES = (*GENERIC_RULES, *FORMAT_RULES)

# Fake test values: one for each kind of secret, plus some near misses.
SAMPLES = [
    "PassWord = 'made-up-value'",
    "token=token: abcdefgh",
    "apikey:short",
    'API_KEY": "' + "0f" * 14,
    "toKen=abcdefgh",
    "AKIA" + "X" * 16,
    "AKIA" + "X" * 15,
    "ab" * 12,
    "ab" * 11,
    "-----BEGIN MADE UP PRIVATE KEY-----",
    "eyJ" + "x" * 9 + ".eyJ" + "y" * 9 + "." + "z" * 9,
    "db://nobody:made-up@example.com",
    "ghp_" + "x" * 36,
    "xoxb-" + "x" * 12,
    "AIza" + "x" * 35,
    "sk_live_" + "x" * 24,
    "é😀İ",
]


def find_reference_secrets(text):
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.least_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_secrets(docs, **options):
    rows = scan_secrets(docs, **options).collect()
    return sort_rows((row.doc_id, list(map(tuple, row.secrets))) for row in rows)


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, term) for term in query.terms
    )


def test_indexed_scan_finds_all_secrets_with_code_point_offsets(spark):
    rng = random.Random(1)
    texts = (
        rng.choice(["", " ", "\n"]).join(rng.sample(SAMPLES, 4)) for _ in range(150)
    )
    chunk_boundary_texts = (" " * (PIECE_BYTES - n) + SAMPLES[5] for n in range(5))
    rows = [
        *enumerate([*texts, *chunk_boundary_texts, f"{LONG_TEXT} {SAMPLES[0]}"]),
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (None, SAMPLES[5]),
        (7, SAMPLES[0]),
        (7, SAMPLES[0]),
        (8000, "token=abcdef " * 5000),
    ]
    actual = collect_secrets(documents(spark, rows))
    assert actual == sort_rows((row[0], find_reference_secrets(row[1])) for row in rows)
    assert {span[0] for _, spans in actual for span in spans} == {
        rule.kind for rule in RULES
    }


def test_only_candidates_from_stored_index_are_verified(spark):
    docs = documents(spark, [(n, f"{SAMPLES[5]} {SAMPLES[7]}") for n in (1, 2)])
    index = build_trigram_index(docs).filter(col("doc_key.doc_id") == 1)
    access_span = ("access", 0, 20)
    hex_span = ("hex", 21, 45)
    assert collect_secrets(docs, index=index) == [
        (1, [access_span, hex_span]),
        (2, [hex_span]),
    ]


def test_only_rule_without_literals_requires_full_scan():
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in RULES}
    assert [kind for kind, query in queries.items() if query == MATCH_ALL] == ["hex"]
    assert queries["access"].trigrams() == {"aki", "kia"}
    assert not matches_query("a passage on the api", queries["assign"])


@pytest.mark.parametrize(
    "pattern", [r"abc[d[e]]", r"abc[a-z&&[^b]]", r"(?iu)abc", r"abc\p{L}", "a.c"]
)
def test_unsupported_pattern_falls_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_queries_have_no_false_negatives_on_random_patterns():
    rng = random.Random(2)

    def generate_pattern(depth):
        atoms = ["a", "b", "C", "ab", "bCa", "[ab]", "[^a]", ".", "(?=a)b"]
        if depth:
            first, second, third = (generate_pattern(depth - 1) for _ in range(3))
            atoms += [f"({first})", f"(?:{second}|{third})"] * 2
        quantifiers = ["", "", "", "", "?", "+", "*", "{2}", "{2,5}", "{4}"]
        return "".join(
            rng.choice(atoms) + rng.choice(quantifiers)
            for _ in range(rng.randint(1, 4))
        )

    texts = ["".join(rng.choices("abC", k=rng.randrange(11))) for _ in range(300)]
    num_selective = 0
    for _ in range(500):
        regex = re.compile(generate_pattern(1))
        query = build_trigram_query(regex.pattern)
        num_selective += query != MATCH_ALL
        assert all(
            matches_query(text, query) for text in filter(regex.search, texts)
        ), regex
    assert num_selective > 100

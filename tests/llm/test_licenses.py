"""Tests for license scanning, checked against brute-force matching of every template and block."""

import random
import re

import pytest

from policylake.llm.license_texts import NOTICES, PHRASES, LicenseTemplate
from policylake.llm.licenses import BLOCK_STRIDE, scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    sort_rows,
    prose,
)


def tokenize_license_text(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_reference_matches(
    text, templates=(*PHRASES, *NOTICES), threshold_percent=90, stride=BLOCK_STRIDE
):
    words = tokenize_license_text(text)
    tokenized_templates = [
        tokenize_license_text(template.text) for template in templates
    ]
    block_size = stride + max(map(len, tokenized_templates)) - 1
    matches = []
    for template_index, ((label, _, verbatim), template_words) in enumerate(
        zip(templates, tokenized_templates)
    ):
        for start in range(0, len(words), 1 if verbatim else stride):
            if verbatim:
                containment = float(
                    words[start : start + len(template_words)] == template_words
                )
            else:
                containment = len(
                    set(template_words) & set(words[start : start + block_size])
                ) / len(set(template_words))
            if round(100 * containment, 6) >= threshold_percent:
                matches.append((start, template_index, label, verbatim, containment))
    return len(words), sorted(matches)


def collect_license_matches(docs_df, *options):
    rows = scan_licenses(docs_df, *options).collect()
    return sort_rows(
        (row.doc_id, row.n_words, list(map(tuple, row.matches))) for row in rows
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    vocabulary = [*"abcdefghijklmnop", "é", "É", "Ké", "K"]
    weights = [1 / rank for rank in range(2, len(vocabulary) + 2)]

    def generate_text(num_words):
        return "".join(
            w + rng.choice(" ,\n_")
            for w in rng.choices(vocabulary, weights, k=num_words)
        )

    templates = [
        LicenseTemplate(f"t{n}", generate_text(rng.randint(1, 9)), n % 3 == 0)
        for n in range(15)
    ]
    templates += [
        LicenseTemplate("twice", "a a", verbatim=True),
        LicenseTemplate("accents", "ké É"),
    ]
    rows = [
        (
            n,
            (
                generate_text(rng.randrange(60)).upper()
                if n % 5 == 0
                else generate_text(40)
            ),
        )
        for n in range(80)
    ]
    expected = [
        (n, *find_reference_matches(text, templates, percent, stride=5))
        for n, text in rows
    ]
    assert collect_license_matches(
        documents(spark, rows), templates, percent / 100, 5
    ) == sort_rows(expected)


def test_phrase_matches_once_across_block_boundaries(spark):
    rows = [
        (n, "x " * n + "ALL rights,\nReserved. cc é by")
        for n in range(2 * BLOCK_STRIDE + 5)
    ]
    for doc_id, _, matches in collect_license_matches(documents(spark, rows)):
        assert [(match[0], match[2]) for match in matches] == [(doc_id, "reserved")]


def test_labels_reworded_notice_but_not_edge_case_rows(spark):
    reworded_notice = (
        "Permission is hereby granted, free of cost, to any person obtaining a copy of this "
        "software and associated documentation files"
    )
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{prose(1)} {reworded_notice}"),
        (2, f"{LONG_TEXT} CC-BY"),
        (None, "cc by"),
    ]
    actual = collect_license_matches(documents(spark, rows))
    assert actual == sort_rows(
        (row[0], *find_reference_matches(row[1])) for row in rows
    )
    labels = {(doc_id, match[2]) for doc_id, _, matches in actual for match in matches}
    assert labels == {(1, "mit"), (2, "cc-by"), (None, "cc-by")}

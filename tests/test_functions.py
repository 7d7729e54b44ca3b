"""Edge case tests for the column functions. The malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, expr, isnotnull, lit

from policylake.functions import flags
from policylake.functions.delimited import (
    split_fields_sql,
    has_unclosed_quote_sql,
    unquote_sql,
    parse_field_sql,
)
from policylake.functions.hashes import content
from policylake.functions.masks import mask_address, mask_contact, mask_ssn
from policylake.functions.parsing import amount_sql, date_sql, timestamp_sql
from policylake.functions.ratios import percentage, ratio
from policylake.functions.text import code, digits, is_blank
from policylake.functions.times import timestamp_literal
from policylake.operators.projection import extract_json_strings, with_json_document
from policylake.schemas import MONEY_TOTAL
from tests.support import settings


def assert_column_mapping(spark, column, expected):
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(input_df.select("text", column).collect()) == expected


def test_parses_amounts(spark):
    valid = {
        " 1,200.50 ": "1200.50",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "0.00499999999999999999999999999999999999999999": "0.00",
        "+.5": "0.50",
        "5.": "5.00",
        "12E-1": "1.20",
        "0e99": "0.00",
        "1e-999999999": "0.00",
        "9999999999.994": "9999999999.99",
    }
    invalid = [None, "", ".", "$5", "5 USD", "NaN", "1.2.3", "\t5", "5\n", "٥"]
    too_large = ["9999999999.995", "1e999999999"]
    expected = {text: Decimal(amount) for text, amount in valid.items()}
    assert_column_mapping(
        spark, expr(amount_sql("text")), expected | dict.fromkeys(invalid + too_large)
    )


def test_parses_dates(spark):
    valid = [
        "2024-02-29",
        " 2/29/2024 ",
        "02/29/2024",
        "29-fEB-2024",
        "2024-02-29T23:30-05:00",
    ]
    invalid = [
        None,
        "",
        "2025",
        "2025-02-30",
        "2025-2-3",
        "2/30/2025",
        "2/3/25",
        "0000-01-01",
    ]
    invalid += [f"2025-08-14{suffix}" for suffix in (" approx", "Z", "T24:00", "\n")]
    invalid += ["3-February-2025"]
    expected = dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(invalid)
    assert_column_mapping(spark, expr(date_sql("text")), expected)


def test_timestamps_ignore_session_time_zone(spark):
    expected = {
        "2025-03-09": datetime(2025, 3, 9),
        " 2025-03-09 02:30 ": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:15+09:00": datetime(2025, 3, 9, 2, 30, 15),
        "2025-03-09T02:30:15.9999999Z": datetime(2025, 3, 9, 2, 30, 15, 999999),
        **dict.fromkeys(
            ["09:30:00", "3/9/2025", "2025-03-09T02", "2025-03-09T02:30:60", None]
        ),
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_column_mapping(spark, expr(timestamp_sql("text")), expected)
        assert_column_mapping(
            spark,
            timestamp_literal(datetime(2025, 3, 9, 2, 30)),
            {"": datetime(2025, 3, 9, 2, 30)},
        )


def test_only_spaces_count_as_padding(spark):
    expected_codes = {" tx ": "TX", "\ttx": "\tTX", "straße": "STRASSE", None: None}
    expected_blank = {None: True, "": True, "  ": True, "\t": False, "n/a": False}
    assert_column_mapping(spark, code("text"), expected_codes)
    assert_column_mapping(spark, is_blank("text"), expected_blank)
    assert_column_mapping(
        spark, digits("text"), {"(555) 01-٥": "55501", "n/a": "", None: None}
    )


def test_boundary_premiums_are_not_flagged_as_anomalies(spark):
    premiums = spark.sql(
        "SELECT explode(array(-0.01, 0, 100000, 100000.01, NULL)) annual_premium"
    )
    flagged = [row[0] for row in premiums.select(flags.has_premium_anomaly()).collect()]
    assert flagged == [True, False, False, True, False]


def test_masking_preserves_nulls_and_masks_empty_strings(spark):
    text = col("text")
    expected = {
        "000-00-1234": "XXX-XX-1234",
        "12": "XXX-XX-12",
        "-": "XXX-XX-",
        None: None,
    }
    assert_column_mapping(spark, mask_ssn(text), expected)
    assert_column_mapping(spark, mask_contact(text), {"": "***MASKED***", None: None})
    assert_column_mapping(
        spark, mask_address(text), {"1 Main St": "***MASKED ADDRESS***", None: None}
    )


def test_ratio_is_exact_near_rounding_boundary(spark):
    rng = random.Random(1)
    divisors = [-8, -2, 2, 3, 7, 8]
    pairs = [
        (Decimal(rng.randint(-999, 999)) / 100, rng.choice(divisors))
        for _ in range(200)
    ]
    pairs += [
        (Decimal("49999999999999.99"), 10**16),
        (Decimal("50000000000000.00"), 10**16),
    ]
    df = spark.createDataFrame(pairs, "a decimal(22,2), b long")
    for a, b, quotient in df.select("*", ratio("a", "b", MONEY_TOTAL)).collect():
        assert quotient == (a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_percentage_is_null_for_zero_denominator(spark):
    percentages = spark.range(1).select(
        percentage(lit(1), lit(32)), percentage("id", "id")
    )
    assert tuple(percentages.first()) == (Decimal("3.13"), None)


@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
def test_csv_fields_round_trip(spark, quoting):
    rng = random.Random(2)
    alphabet = 'ab,"\\é' + (" \t" if quoting == csv.QUOTE_ALL else "")
    expected = {}
    for _ in range(300):
        num_fields = rng.randint(2, 5)
        fields = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 5)))
            for _ in range(num_fields)
        ]
        line = io.StringIO()
        csv.writer(line, quoting=quoting, lineterminator="").writerow(fields)
        expected[line.getvalue()] = fields
    unquoted_fields = f"transform({split_fields_sql('text')}, f -> {unquote_sql('f')})"
    assert_column_mapping(spark, expr(unquoted_fields), expected)


def test_field_padding_and_null_tokens(spark):
    expected = {
        ' a b\t, " c " ,5" pipe': ["a b", " c ", '5" pipe'],
        ',"",NULL, "null",Null': [None, None, None, None, "Null"],
        '"' + 'x "" ' * 20_000 + '"': ['x " ' * 20_000],
    }
    assert_column_mapping(
        spark,
        expr(f"transform({split_fields_sql('text')}, f -> {parse_field_sql('f')})"),
        expected,
    )


def test_detects_unclosed_quotes(spark):
    unclosed = ['a,"b', 'a, "b"",c', '"']
    closed = ['a,b"c', '"a,",', '""']
    expected = dict.fromkeys(unclosed, True) | dict.fromkeys(closed, False)
    assert_column_mapping(
        spark, expr(has_unclosed_quote_sql(split_fields_sql("text"))), expected
    )


def test_document_requires_exactly_one_strict_json_value(spark):
    valid = ['{"a": 1}', ' {"a": 1}\t', "[]", "null", '"text"', '{"a": 1, "A": 2}']
    malformed = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}{}',
        "1,2",
        "",
        '{"a": 1,}',
        "{'a': 1}",
    ]
    malformed += [
        '{"a": NaN}',
        '{"a": 1, "\\u0061": 2}',
        '[{"a": 1, "a": 1}]',
        '{"a": "cut',
    ]
    input_df = spark.createDataFrame(
        [(text,) for text in valid + malformed], "text string"
    )
    parsed = with_json_document(input_df, "text").select("text", isnotnull("document"))
    assert dict(parsed.collect()) == dict.fromkeys(valid, True) | dict.fromkeys(
        malformed, False
    )


def test_extracts_json_values_as_strings(spark):
    text = '{"a": {"b": 7, "c": null, "d": "null", "e": true, "f": [1], "g": 1}, "h": "flat"}'
    documents = with_json_document(
        spark.createDataFrame([(text,)], "text string"), "text"
    )
    (extracted,) = documents.select(
        extract_json_strings([*(f"a.{key}" for key in "bcdefG"), "h.b"])
    ).first()
    assert extracted == (("7", None, "null", "true", "[1]", None), None)


def test_content_distinguishes_nulls_empty_strings_and_column_position(spark):
    pairs = [("x", None), (None, "x"), ("x", ""), ("", "x"), (None, None)]
    df = spark.createDataFrame(pairs, "a string, b string")
    assert df.select(content(["a", "b"])).distinct().count() == len(pairs)

"""Test report values and column types against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from policylake import schemas
from policylake.plans import feeds
from policylake.plans import queries as plans
from policylake.plans.feeds import POLICIES
from policylake.plans.star import DerivedStar
from policylake.quality import delivered
from policylake.reports import customers, history, kpis, notices, premiums
from policylake.streaming import queries as streaming
from tests.awkward import write_dataset
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_claim_row,
    policy,
    create_raw_claims_df,
    create_raw_policies_df,
)

CONTACT = {
    "email": "u@example.com",
    "phone": "555 010 0000",
    "zip": "01000",
    "ssn": "900-00-0000",
}
TYPE_NAMES = {
    "s": "string",
    "n": "bigint",
    "i": "int",
    "f": "double",
    "b": "boolean",
    "d": "date",
    "t": "timestamp_ntz",
    "%": "decimal(5,2)",
    "$": "decimal(12,2)",
    "±": "decimal(13,2)",
    "Σ": "decimal(22,2)",
}


def assert_report(report, type_codes, *expected_rows):
    """Assert that a report has the expected column types and rows, ignoring row order.

    ``type_codes`` has one ``TYPE_NAMES`` key per column. Each expected row is a string of
    space-separated values, with ``-`` for null.
    """
    assert [dtype for _, dtype in report.dtypes] == [
        TYPE_NAMES[code] for code in type_codes
    ]
    rows = (
        " ".join("-" if v is None else str(v) for v in row) for row in report.collect()
    )
    assert sorted(row.replace(" 00:00:00", "") for row in rows) == sorted(expected_rows)


def policy_book(spark, *rows):
    typed_df = feeds.parse_raw_policies(create_raw_policies_df(spark, *rows)).select(
        *schemas.POLICIES.names
    )
    return spark.createDataFrame(typed_df.toArrow(), typed_df.schema)


def claim_book(spark, *rows):
    typed_df = feeds.typed_claims(create_raw_claims_df(spark, *rows)).select(
        *schemas.CLAIMS.names
    )
    return spark.createDataFrame(typed_df.toArrow(), typed_df.schema)


@pytest.fixture(scope="module")
def star(spark):
    empty_claims_df = claim_book(spark)

    def build_star(policies, claims=()):
        policy_rows = (
            policy(f"P{n}") | fields for n, fields in enumerate(policies, start=1)
        )
        claims_df = claim_book(spark, *claims) if claims else empty_claims_df
        return DerivedStar(policy_book(spark, *policy_rows), claims_df)

    return build_star


def make_customer_policy(
    customer_id, policy_type, start="2026-01-01", end="2027-01-01", **fields
):
    term = {"effective_date": str(start), "expiration_date": end}
    return {"customer_id": customer_id, "policy_type": policy_type} | term | fields


def test_contact_quality_counts_missing_but_not_malformed_data(star):
    policies = [CONTACT, CONTACT | {"phone": "n/a"}]
    policies += [CONTACT | {"zip": " ", "agency_region": " east"}]
    policies += [{"agent_id": "A2", "agency_name": " Two "}, {"agent_id": None}]
    report = kpis.agent_contact_quality(star(policies))
    assert_report(report, "sssnn%", "A1 - EAST 3 1 33.33", "A2 Two - 1 1 100.00")


def test_validity_uses_latest_state_and_counts_each_invalid_policy_once(star):
    policies = [
        {"state": "NY", "annual_premium": "100000.01", "expiration_date": "2026-01-01"},
        {"state": "tx", "annual_premium": "100000.00"},
        {"customer_id": "U2"},
    ]
    report = kpis.policy_validity_by_state(star(policies))
    assert_report(report, "snnnn%", "TX 2 1 1 1 50.00", "- 1 0 0 0 0.00")


def test_coverage_counts_policy_with_multiple_claims_once(star):
    claims = [
        make_claim_row("C1"),
        make_claim_row("C2"),
        make_claim_row("C3"),
        make_claim_row("C4", "P4"),
    ]
    active_policies = [{"policy_status": " Active"}] * 3
    assert_report(
        kpis.claim_coverage(star([*active_policies, {}], claims)), "nn%", "3 1 33.33"
    )
    assert_report(kpis.claim_coverage(star([{}], claims)), "nn%", "0 0 -")


def test_city_benchmark_uses_policy_weighted_state_average(star):
    city_premiums = [
        ("TX", "Alton", "100"),
        ("TX", "Alton", "100.01"),
        ("TX", None, "400"),
    ]
    city_premiums += [("CA", "Bry", "7"), (None, "Alton", "9")]
    policies = [
        {
            "customer_id": premium,
            "state": state,
            "city": city,
            "annual_premium": premium,
        }
        for state, city, premium in city_premiums
    ]
    assert_report(
        kpis.city_premium_benchmark(star(policies)),
        "ss$$±s",
        "TX Alton 100.01 200.00 -100.00 BELOW_STATE_AVG",
        "TX - 400.00 200.00 200.00 ABOVE_STATE_AVG",
        "CA Bry 7.00 7.00 0.00 EQUAL_STATE_AVG",
    )


def test_top_cities_breaks_ties_alphabetically(star):
    costs = [
        ("A", 9),
        ("A", 10),
        ("B", 8),
        ("C", 7),
        ("D", 6),
        ("F", 5),
        ("E", 5),
        (None, 99),
    ]
    claims = [
        make_claim_row(
            f"C{n}",
            status="paid",
            total_incurred=cost,
            address={"state": "tx", "city": city},
        )
        for n, (city, cost) in enumerate(costs)
    ]
    claims.append(
        make_claim_row("open", total_incurred=99, address={"state": "TX", "city": "F"})
    )
    expected = (
        "TX A 9.50 1",
        "TX B 8.00 2",
        "TX C 7.00 3",
        "TX D 6.00 4",
        "TX E 5.00 5",
    )
    assert_report(kpis.top_cities_by_severity(star([{}], claims)), "ss$i", *expected)


def test_cross_sell_is_per_region_and_concurrent_only_when_terms_overlap(star):
    policies = [
        make_customer_policy("U1", "auto"),
        make_customer_policy("U1", "HOME", agent_id="A2", agency_region="WEST"),
    ]
    policies += [
        make_customer_policy("U2", "AUTO"),
        make_customer_policy("U2", "home", "2027-01-01", "2028-01-01"),
    ]
    policies += [
        make_customer_policy("U3", "AUTO"),
        make_customer_policy("U3", "HOME", "2026-12-31", agency_region="EAST"),
    ]
    star_schema = star(policies)
    assert_report(
        kpis.cross_sell(star_schema), "snn%", "EAST 3 2 66.67", "WEST 1 0 0.00"
    )
    assert_report(
        customers.compute_concurrent_cross_sell(star_schema),
        "snn%",
        "EAST 3 1 33.33",
        "WEST 1 0 0.00",
    )


def test_attachment_requires_second_policy_within_1_to_30_days(star):
    start_offsets = [
        (f"U{gap}", days) for gap in (0, 1, 2, 30, 31) for days in (0, gap)
    ]
    policies = [
        make_customer_policy(customer, "AUTO", date(2026, 1, 1) + timedelta(days))
        for customer, days in start_offsets
    ]
    assert_report(kpis.attachment_rate(star(policies)), "nn%", "5 3 60.00")
    assert_report(kpis.attachment_rate(star([])), "nn%", "0 - -")


def test_new_customer_attachment_requires_different_policy_type(star):
    policies = [
        make_customer_policy("old", "AUTO"),
        make_customer_policy("old", "HOME", "2026-01-05"),
    ]
    policies += [
        make_customer_policy("same", "AUTO", "2026-01-02"),
        make_customer_policy("same", "AUTO", "2026-01-05"),
    ]
    policies += [
        make_customer_policy("other", "AUTO", "2026-01-02"),
        make_customer_policy("other", "HOME", "2026-02-01"),
    ]
    report = customers.compute_new_customer_attachment(star(policies), date(2026, 7, 1))
    assert_report(report, "nn%", "2 1 50.00")


def test_claim_only_segment_requires_former_policyholder_in_star_but_not_in_raw_data(
    spark,
):
    policies = [policy("P1"), policy("P2", customer_id="U2")]
    claims = [
        make_claim_row("C1"),
        make_claim_row("C2", customer_id="former"),
        make_claim_row("C3", customer_id="stranger"),
    ]
    former_customers_df = spark.createDataFrame(
        [("former",), ("gone",)], ["customer_id"]
    )
    star_schema = DerivedStar(
        policy_book(spark, *policies), claim_book(spark, *claims), former_customers_df
    )
    common_segments = ("BOTH_POLICY_AND_CLAIM 1", "POLICY_ONLY 1")
    assert_report(
        kpis.customer_segments(star_schema), "sn", *common_segments, "CLAIM_ONLY 1"
    )
    raw_dfs = create_raw_policies_df(spark, *policies), create_raw_claims_df(
        spark, *claims
    )
    assert_report(
        delivered.count_customer_segments(*raw_dfs),
        "sn",
        *common_segments,
        "CLAIM_ONLY 2",
    )


def test_delivered_quality_uses_latest_row_even_if_invalid(spark):
    raw_df = create_raw_policies_df(
        spark,
        policy("P1", **CONTACT),
        policy("P1", DAY_2, **CONTACT | {"email": "u@example", "annual_premium": "-5"}),
        policy(
            "P2", **CONTACT | {"phone": "12", "zip": "1000", "annual_premium": "n/a"}
        ),
        policy("P3", **CONTACT | {"effective_date": "2026-02-30"}),
    )
    assert_report(
        delivered.compute_contact_quality(raw_df), "snnnnnn%", "A1 3 1 1 0 1 2 66.67"
    )
    assert_report(
        delivered.compute_policy_validity(raw_df), "snnnnn%", "- 3 1 1 1 2 66.67"
    )
    assert_report(
        delivered.count_rule_failures(POLICIES, feeds.apply_policy_rules(raw_df)),
        "sdsnnn%",
        "policies 2026-01-01 email 4 1 0 25.00",
        "policies 2026-01-01 premium 4 2 1 50.00",
        "policies 2026-01-01 term 4 1 1 25.00",
    )


def test_history_skips_unchanged_rows_and_claims_join_policy_as_of_notice(spark):
    policies_df = policy_book(spark, policy("P1", policy_status="active"))
    loads_df = policy_book(
        spark, policy("P1", DAY_2, policy_status="ACTIVE"), policy("P1", DAY_3)
    )
    assert_report(
        history.build_policy_versions(policies_df, loads_df),
        "siss$stt",
        "P1 1 U1 A1 100.00 ACTIVE 2026-01-01 2026-01-03",
        "P1 2 U1 A1 100.00 - 2026-01-03 -",
    )
    notice_dates = ("2025-12-31", "2026-01-02", "2026-01-03")
    claims_df = claim_book(
        spark,
        *(
            make_claim_row(f"C{n}", fnol_datetime=day)
            for n, day in enumerate(notice_dates)
        ),
    )
    assert_report(
        history.get_policies_as_of_notice(claims_df, policies_df, loads_df),
        "sstt$sb",
        "C0 P1 2025-12-31 - - - False",
        "C1 P1 2026-01-02 2026-01-02 100.00 ACTIVE True",
        "C2 P1 2026-01-03 2026-01-03 100.00 - False",
    )


def test_development_triangle_applies_claim_from_first_valuation_after_load(spark):
    amounts = {"total_incurred": 30, "total_paid": 30}
    closed_claim = make_claim_row(
        "C1", loaded=datetime(2026, 2, 1), status="closed", **amounts
    )
    loads_df = claim_book(spark, closed_claim, make_claim_row("C2", loaded=DAY_2))
    assert_report(
        history.build_development_triangle(
            claim_book(spark, make_claim_row("C1")),
            loads_df,
            date(2026, 1, 1),
            date(2026, 3, 1),
        ),
        "ddnnΣΣ",
        "2026-01-01 2026-01-01 1 0 10.00 0.00",
        "2026-02-01 2026-01-01 2 0 20.00 0.00",
        "2026-03-01 2026-01-01 2 1 40.00 30.00",
    )


def test_premium_is_counted_once_for_policy_with_multiple_claims(star):
    policies = [
        make_customer_policy("U1", "AUTO"),
        make_customer_policy("U2", "HOME", agency_region="E", annual_premium="300"),
    ]
    star_schema = star(policies, [make_claim_row("C1"), make_claim_row("C2")])
    auto = "1 100.00 2 20.00 20.00"
    home = "1 300.00 0 0.00 0.00"
    total = "2 400.00 2 20.00 5.00"
    by_region = (
        f"REGION_TYPE E AUTO {auto}",
        f"REGION_TYPE E HOME {home}",
        f"REGION E - {total}",
    )
    overall = (f"TYPE - AUTO {auto}", f"TYPE - HOME {home}", f"TOTAL - - {total}")
    assert_report(
        premiums.compute_loss_ratios(star_schema), "sssnΣnΣΣ", *by_region, *overall
    )
    assert_report(
        premiums.build_agent_scorecards(star_schema),
        "ssn%nΣnΣi",
        "A1 E 2 100.00 2 400.00 2 20.00 1",
    )
    assert_report(
        premiums.compute_agent_results(star_schema),
        "sssnn%nΣ",
        "A1 - E 2 2 100.00 2 20.00",
    )


def test_earned_premium_is_prorated_daily(spark):
    policy_fields = make_customer_policy(
        "U1", "AUTO", "2025-12-22", annual_premium="730"
    )
    policies_df = policy_book(spark, policy("P1", **policy_fields))
    as_of = date(2026, 2, 6)
    claims_df = claim_book(spark, make_claim_row("C1", total_incurred=18))
    assert_report(
        premiums.compute_earned_premiums(policies_df, as_of),
        "dsnnΣ",
        "2025-12-01 AUTO 1 10 20.00",
        "2026-01-01 AUTO 1 31 62.00",
        "2026-02-01 AUTO 1 5 10.00",
    )
    assert_report(
        premiums.compute_accident_year_results(policies_df, claims_df, as_of),
        "isΣΣnΣΣ$Σ",
        "2025 AUTO 0.03 20.00 0 0.00 0.00 - 0.00",
        "2026 AUTO 0.10 72.00 1 18.00 1000.00 18.00 25.00",
    )


def test_renewal_must_start_within_30_days_of_expiration(spark):
    terms = [
        make_customer_policy(customer, "AUTO", "2025-01-01", "2026-01-01")
        for customer in ("U1", "U2", "U3")
    ]
    terms += [
        make_customer_policy("U1", "AUTO", "2026-01-31"),
        make_customer_policy("U2", "AUTO", "2026-02-01"),
    ]
    terms += [make_customer_policy("U3", "HOME")]
    policies_df = policy_book(
        spark, *(policy(f"P{n}") | term for n, term in enumerate(terms))
    )
    report = customers.compute_renewal_rates(policies_df, date(2026, 6, 1))
    assert_report(report, "dsnn%", "2026-01-01 AUTO 3 1 33.33")


def test_refund_uses_earliest_cancellation_within_term(spark):
    policies_df = policy_book(
        spark, *(policy(f"P{n}", annual_premium="730") for n in range(1, 5))
    )
    cancellations = [
        ("P1", date(2026, 12, 2)),
        ("P1", date(2026, 12, 20)),
        ("P1", None),
    ]
    cancellations += [
        ("P2", date(2025, 5, 5)),
        ("P3", date(2027, 1, 1)),
        ("p4", date(2026, 12, 2)),
    ]
    rows = [(n, *notice, DAY_1) for n, notice in enumerate(cancellations)]
    report = notices.compute_refunds(
        policies_df, spark.createDataFrame(rows, schemas.POLICY_CANCELLATIONS)
    )
    assert_report(
        report, "dsnnnΣ", "2026-01-01 - 1 1 0 730.00", "2026-12-01 - 1 0 0 60.00"
    )


def test_retention_follows_renewal_chains(spark):
    terms = {
        f"P{n}": (f"{2010 + n}-01-01", f"{2011 + n}-01-01", 100 + n % 3)
        for n in range(5)
    }
    terms |= {
        "lone": ("2010-01-01", "2011-01-01", 100),
        "rival": ("2011-01-01", "2099-01-01", 1),
    }
    policies = (
        policy(
            policy_number,
            **make_customer_policy(
                "U1", "AUTO", start, end, annual_premium=str(premium)
            ),
        )
        for policy_number, (start, end, premium) in terms.items()
    )
    links = [("rival", "P0"), *((f"P{n + 1}", f"P{n}") for n in range(4))]
    links += [
        ("P1", "P0"),
        ("P0", "P4"),
        ("lone", "lone"),
        ("unknown", "lone"),
        ("P2", None),
    ]
    rows = [(n, *link, DAY_1) for n, link in enumerate(links)]
    renewals_df = spark.createDataFrame(rows, schemas.POLICY_RENEWALS)
    assert_report(
        notices.compute_retention(
            policy_book(spark, *policies), renewals_df, date(2026, 1, 1)
        ),
        "sinn%%",
        "AUTO 1 2 1 50.00 100.00",
        "AUTO 2 1 1 100.00 100.00",
        "AUTO 3 1 1 100.00 0.00",
        "AUTO 4 1 1 100.00 100.00",
        "AUTO 5 1 0 0.00 -",
    )


def test_operational_queries_report_pending_rows(spark, tmp_path):
    existing_policies = (
        policy_book(spark, policy("P1"), policy("P2")).toArrow().to_pylist()
    )
    policies = [
        policy("P1", DAY_2, annual_premium="70"),
        policy("P2", DAY_2),
        policy(None, DAY_2),
    ]
    claims = [make_claim_row("C1", loaded=DAY_1), make_claim_row("C2", "P9", DAY_3)]
    tables = {
        "policy_book": existing_policies,
        "policies_raw": policies,
        "claims_raw": claims,
    }
    data_dir = write_dataset(tmp_path, tables)
    expected_checks = ("policies policies.csv 3 2", "claims claims.json 2 1")
    assert_report(plans.check_feeds_in_sql(spark, data_dir), "ssnn", *expected_checks)
    latest_claim = f"{claims[1]['raw_data']} claims.json 2026-01-03"
    assert_report(
        streaming.preview_pending_claims(spark, data_dir), "sst", latest_claim
    )
    expected_changes = (
        "policies P1 UPDATE -30.00 2026-01-02",
        "claims C1 INSERT 10.00 2026-01-01",
    )
    assert_report(
        streaming.pending_validated_changes(spark, data_dir), "sss±t", *expected_changes
    )

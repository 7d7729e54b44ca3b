"""Premium reports: earned premium, loss ratios, benchmarks and agent performance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping_id,
    least,
    lit,
    year,
    zeroifnull,
)

from policylake.functions.aggregates import sum_money, sum_columns
from policylake.functions.flags import MAX_PREMIUM
from policylake.functions.ratios import percentage, ratio
from policylake.functions.text import codes
from policylake.operators.balancing import with_balanced_rate
from policylake.operators.intervals import split_by_month
from policylake.operators.merge import union_by_name
from policylake.operators.ranking import with_descending_rank
from policylake.plans.star import Star, with_claim_totals, with_region
from policylake.schemas import MONEY_TOTAL
from policylake.scratch import materialize

DAYS_PER_YEAR = 365


def _claim_aggregates() -> list[Column]:
    return [
        zeroifnull(F.sum("claim_count")).alias("claim_count"),
        sum_money("incurred").alias("incurred"),
    ]


def compute_loss_ratios(star: Star) -> DataFrame:
    """Return loss ratios by agency region and line, with subtotals for each and a grand total."""
    levels = lit(["REGION_TYPE", "REGION", "TYPE", "TOTAL"])
    group_columns = ("agency_region", "policy_type")
    group_totals = (
        with_claim_totals(star, with_region(star, star.typed_facts))
        .groupBy(*group_columns)
        .agg(
            count("*").alias("policy_count"),
            *sum_columns("annual_premium"),
            *_claim_aggregates(),
        )
    )
    totals = group_totals.cube(*group_columns).agg(
        levels[grouping_id().cast("int")].alias("level"),
        *sum_columns("policy_count"),
        sum_money("annual_premium").alias("premium"),
        *_claim_aggregates(),
    )
    loss_ratio = percentage("incurred", "premium", MONEY_TOTAL).alias("loss_ratio_pct")
    return totals.select("level", *totals.drop("level").columns, loss_ratio)


def build_agent_scorecards(star: Star) -> DataFrame:
    """Return each agent's policy, contact quality and claim metrics, and regional premium rank."""
    per_agent = (
        with_claim_totals(star, star.fact_policy)
        .groupBy("agent_key")
        .agg(
            count("*").alias("total_policies"),
            percentage(F.sum("invalid_contact_flag"), count("*")).alias(
                "invalid_policy_pct"
            ),
            count_distinct("customer_key").alias("customers"),
            F.sum("annual_premium").alias("premium"),
            *_claim_aggregates(),
        )
    )
    metric_columns = per_agent.columns[1:]
    scorecards = per_agent.join(star.dim_agent, "agent_key").select(
        "agent_id", "agency_region", *metric_columns
    )
    return with_descending_rank(
        materialize(scorecards),
        ["agency_region"],
        "premium",
        "premium_rank",
        band_width=1_000,
    )


def compute_agent_results(star: Star) -> DataFrame:
    """Return the agent contact quality KPI with each agent's claim count and incurred losses."""
    per_agent = (
        with_claim_totals(star, star.fact_policy)
        .groupBy("agent_key")
        .agg(
            count("*").alias("total_policies"),
            F.sum("invalid_contact_flag").alias("invalid_policies"),
            percentage(F.sum("invalid_contact_flag"), count("*")).alias(
                "invalid_policy_pct"
            ),
            *_claim_aggregates(),
        )
        .withColumnRenamed("incurred", "total_incurred")
    )
    agent_columns = ("agent_id", "agency_name", "agency_region")
    return per_agent.join(star.dim_agent, "agent_key").select(
        *agent_columns, *per_agent.columns[1:]
    )


def _compute_monthly_earnings(policies: DataFrame, as_of: date) -> DataFrame:
    """Return exposure days and premium days before ``as_of``, by ``month_start``, line and term.

    Policies with the same line and term are aggregated before the term is split into months.
    """
    earned_until = least("expiration_date", lit(as_of)).alias("earned_until")
    term_totals = policies.groupBy(
        *codes("policy_type"), "effective_date", earned_until
    ).agg(count("*").alias("policies"), *sum_columns("annual_premium"))
    return split_by_month(term_totals, "effective_date", "earned_until").withColumns(
        {
            "exposure_days": col("policies") * col("days"),
            "premium_days": col("annual_premium") * col("days"),
        }
    )


def _days_to_years(days: Column) -> Column:
    return ratio(days, lit(DAYS_PER_YEAR), MONEY_TOTAL)


def compute_earned_premiums(policies: DataFrame, as_of: date) -> DataFrame:
    """Prorate annual premiums over the days covered before ``as_of``, by month and line."""
    return (
        _compute_monthly_earnings(policies, as_of)
        .groupBy("month_start", "policy_type")
        .agg(
            F.sum("policies").alias("policies_in_force"),
            *sum_columns("exposure_days"),
            _days_to_years(F.sum("premium_days")).alias("earned_premium"),
        )
    )


def compute_accident_year_results(
    policies: DataFrame, claims: DataFrame, as_of: date
) -> DataFrame:
    """Compare incurred losses with earned premium by accident year and line of business.

    Using annual premium would understate the loss ratio of a growing book, whose recent policies
    have had little time to produce claims. Claims on unknown policies are excluded.
    """
    earnings = _compute_monthly_earnings(policies, as_of).withColumn(
        "accident_year", year("month_start")
    )
    losses = (
        claims.filter(col("incident_date") < as_of)
        .groupBy("policy_number", year("incident_date").alias("accident_year"))
        .agg(count("*").alias("claim_count"), F.sum("total_incurred").alias("incurred"))
        .join(policies.select("policy_number", *codes("policy_type")), "policy_number")
    )
    yearly_totals = (
        union_by_name([earnings, losses])
        .groupBy("accident_year", "policy_type")
        .agg(
            _days_to_years(zeroifnull(F.sum("exposure_days"))).alias("exposure_years"),
            _days_to_years(zeroifnull(F.sum("premium_days"))).alias("earned_premium"),
            *_claim_aggregates(),
        )
    )
    return yearly_totals.withColumns(
        {
            "claim_frequency_pct": percentage(
                "claim_count", "exposure_years", MONEY_TOTAL
            ),
            "avg_severity": ratio("incurred", "claim_count"),
            "loss_ratio_pct": percentage("incurred", "earned_premium", MONEY_TOTAL),
        }
    )


def compute_mix_adjusted_benchmarks(policies: DataFrame) -> DataFrame:
    """Benchmark the mean premium per state and line against a state factor times a line factor.

    An unadjusted state mean mostly reflects the state's product mix. The factors follow the balance
    principle of minimum-bias ratemaking (Bailey, 1963). Out-of-range premiums are excluded.
    """
    premium = col("annual_premium")
    rating_cells = (
        policies.filter((premium > 0) & (premium <= MAX_PREMIUM))
        .dropna(subset=["state", "policy_type"])
        .groupBy(*codes("state", "policy_type"))
        .agg(
            count("*").alias("policy_count"),
            F.sum(premium).cast("double").alias("premium"),
        )
    )
    fitted = with_balanced_rate(
        rating_cells, "state", "policy_type", "policy_count", "premium"
    )
    avg_premium = col("premium") / col("policy_count")
    return fitted.select(
        "state",
        "policy_type",
        "policy_count",
        avg_premium.alias("avg_premium"),
        col("rate").alias("benchmark_premium"),
        (avg_premium / col("rate")).alias("premium_index"),
    )

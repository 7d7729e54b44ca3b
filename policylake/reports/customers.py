"""Customer behaviour reports: policy holdings, cross-sell, coverage lapses and renewals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_append,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    sort_array,
    struct,
    trunc,
    when,
)

from policylake.functions.aggregates import sum_where, sum_columns
from policylake.functions.flags import is_active_policy, is_closed_claim
from policylake.functions.ratios import percentage
from policylake.functions.text import code, codes
from policylake.functions.times import within_days_after
from policylake.operators.intervals import merge_ranges, flag_range_overlap
from policylake.plans.star import Star, with_region


def build_customer_overviews(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate policy and claim metrics per customer, including claimants without a policy."""
    policy_metrics = policies.groupBy("customer_id").agg(
        count("*").alias("policy_count"),
        count_if(is_active_policy()).alias("active_policies"),
        F.sum(when(is_active_policy(), col("annual_premium"))).alias("active_premium"),
        count_distinct(code("policy_type")).alias("lines_held"),
        F.min("effective_date").alias("first_policy_date"),
    )
    claim_metrics = claims.groupBy("customer_id").agg(
        count("*").alias("claim_count"),
        count_if(is_closed_claim()).alias("closed_claims"),
        F.sum("total_incurred").alias("total_incurred"),
        F.sum("total_paid").alias("total_paid"),
        F.max("incident_date").alias("last_incident_date"),
    )
    return policy_metrics.join(claim_metrics, "customer_id", "full").fillna(0)


def compute_concurrent_cross_sell(
    star: Star, lines: tuple[str, ...] = ("AUTO", "HOME")
) -> DataFrame:
    """Compute each agency region's share of customers who held all ``lines`` there concurrently."""
    customers = flag_range_overlap(
        with_region(star, star.typed_facts),
        ["agency_region", "customer_key"],
        "effective_date",
        "expiration_date",
        kinds=[col("policy_type") == line for line in lines],
        name="concurrent",
    )
    return customers.groupBy("agency_region").agg(
        count("*").alias("total_customers"),
        count_if("concurrent").alias("concurrent_customers"),
        percentage(count_if("concurrent"), count("*")).alias("concurrent_pct"),
    )


def compute_new_customer_attachment(
    star: Star, as_of: date, lookback_months: int = 6, attachment_days: int = 30
) -> DataFrame:
    """Compute the share of new customers who add another line within ``attachment_days``.

    A customer is new if their first policy took effect in the last ``lookback_months``.
    """
    first_policy_date = F.min("line_since").over(Window.partitionBy("customer_key"))
    is_added_line = isnotnull("policy_type") & within_days_after(
        "line_since", "first_day", attachment_days
    )
    return (
        star.typed_facts.filter(col("effective_date") <= as_of)
        .groupBy("customer_key", "policy_type")
        .agg(F.min("effective_date").alias("line_since"))
        .withColumn("first_day", first_policy_date)
        .filter(col("first_day") > add_months(lit(as_of), -lookback_months))
        .groupBy("customer_key")
        .agg(F.max(is_added_line).alias("attached"))
        .agg(
            count("*").alias("new_customers"),
            count_if("attached").alias("attached_customers"),
        )
        .withColumn("attachment_pct", percentage("attached_customers", "new_customers"))
    )


def compute_line_affinity(policies: DataFrame) -> DataFrame:
    """Compute the cross-sell rate and lift for each ordered pair of lines of business.

    Customers are pre-aggregated by combination of lines, so pairs are generated for the few
    combinations rather than for each customer. A null wildcard is appended to every combination
    so that the same aggregation also produces the co-occurrence matrix's marginal totals.
    """
    lines = sort_array(collect_set(code("policy_type")))
    combinations = (
        policies.dropna(subset="policy_type")
        .groupBy("customer_id")
        .agg(array_append(lines, lit(None)).alias("lines"))
        .groupBy("lines")
        .count()
    )
    cooccurrences = (
        combinations.withColumn("held_type", explode("lines"))
        .withColumn("other_type", explode("lines"))
        .groupBy("held_type", "other_type")
        .agg(F.sum("count").alias("both_holders"))
        .withColumn(
            "holders", F.max("both_holders").over(Window.partitionBy("held_type"))
        )
    )
    cross_sell_rate = col("both_holders") / col("holders")
    marginal_rate = when(isnull("held_type"), cross_sell_rate)
    baseline_rate = F.max(marginal_rate).over(Window.partitionBy("other_type"))
    return cooccurrences.select(
        "held_type",
        "other_type",
        "holders",
        "both_holders",
        percentage("both_holders", "holders").alias("cross_sell_pct"),
        (cross_sell_rate / baseline_rate).alias("lift"),
    ).filter(col("held_type") != col("other_type"))


def build_coverage_periods(policies: DataFrame) -> DataFrame:
    """Build continuous coverage periods per customer and line, with the lapse before each one."""
    group_keys = ["customer_id", "policy_type"]
    terms = policies.select(
        "customer_id",
        *codes("policy_type"),
        col("effective_date").alias("spell_start"),
        col("expiration_date").alias("spell_end"),
    )
    previous_end = lag("spell_end").over(
        Window.partitionBy(*group_keys).orderBy("spell_start")
    )
    return (
        merge_ranges(terms, group_keys, "spell_start", "spell_end")
        .withColumnRenamed("ranges", "policy_count")
        .withColumn("lapse_days", datediff("spell_start", previous_end))
    )


def compute_renewal_rates(
    policies: DataFrame, as_of: date, grace_days: int = 30
) -> DataFrame:
    """Compute the share of expiring policies that were renewed, by expiry month and line.

    A policy is renewed if another of the same customer and line starts on its expiration date or
    within ``grace_days`` after it. Only policies whose grace period is over by ``as_of`` count.
    Start and end events are aggregated per customer, line and day to avoid a self-join.
    """
    start = col("effective_date")
    end = col("expiration_date")
    events = array(
        struct(start.alias("day"), lit(1).alias("starts"), lit(0).alias("ends")),
        struct(end.alias("day"), lit(0).alias("starts"), lit(1).alias("ends")),
    )
    daily_counts = (
        policies.filter(start < end)
        .select("customer_id", *codes("policy_type"), inline(events))
        .groupBy("customer_id", "policy_type", "day")
        .agg(*sum_columns("starts", "ends"))
    )
    lookahead_window = Window.partitionBy("customer_id", "policy_type").orderBy(
        desc("day")
    )
    next_start = F.min(when(col("starts") > 0, col("day"))).over(lookahead_window)
    return (
        daily_counts.withColumn("is_renewed", datediff(next_start, "day") <= grace_days)
        .filter((col("ends") > 0) & (date_add("day", grace_days) < as_of))
        .groupBy(trunc("day", "month").alias("expiry_month"), "policy_type")
        .agg(
            F.sum("ends").alias("expiring_policies"),
            sum_where(col("is_renewed"), "ends").alias("renewed_policies"),
        )
        .withColumn("renewal_pct", percentage("renewed_policies", "expiring_policies"))
    )

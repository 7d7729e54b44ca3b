"""The eight KPIs as persistent catalog views, for analysts in other sessions.

The catalog stores views as SQL text, so the ``kpis`` reports are reimplemented here in SQL over the
registered curated tables. As in ``kpis``, facts are pre-aggregated by dimension key before joining.
"""

from __future__ import annotations

from policylake.functions.ratios import ratio_sql
from policylake.schemas import MONEY_CHANGE, PERCENT
from policylake.sources.catalog import create_or_alter_view, register_layers
from policylake.sources.warehouse import Warehouse


def _percentage_sql(numerator: str, denominator: str) -> str:
    return ratio_sql(f"100 * {numerator}", denominator, PERCENT)


# ``$star`` is a placeholder for the curated database name.
VIEWS = {
    "kpi_agent_contact_quality": f"""
        SELECT agent_id, agency_name, agency_region, total_policies, invalid_policies,
            {_percentage_sql("invalid_policies", "total_policies")} AS invalid_policy_pct
        FROM (
            SELECT agent_key, count(*) AS total_policies,
                sum(invalid_contact_flag) AS invalid_policies
            FROM $star.fact_policy GROUP BY agent_key
        ) JOIN $star.dim_agent USING (agent_key)
    """,
    "kpi_policy_validity_by_state": f"""
        SELECT state, sum(policies) AS total_policies, sum(anomalous) AS premium_anomaly_count,
            sum(bad_terms) AS invalid_term_count, sum(invalid) AS invalid_policy_count,
            {_percentage_sql("sum(invalid)", "sum(policies)")} AS invalid_policy_pct
        FROM (
            SELECT customer_key, count(*) AS policies, sum(premium_anomaly_flag) AS anomalous,
                sum(invalid_term_flag) AS bad_terms,
                sum(greatest(premium_anomaly_flag, invalid_term_flag)) AS invalid
            FROM $star.fact_policy GROUP BY customer_key
        ) JOIN $star.dim_customer USING (customer_key)
        GROUP BY state
    """,
    "kpi_claim_coverage": f"""
        SELECT count(*) AS total_active_policies, count(claimed) AS active_policies_with_claim,
            {_percentage_sql("count(claimed)", "count(*)")} AS matching_coverage_pct
        FROM $star.fact_policy
        LEFT JOIN (SELECT DISTINCT policy_number AS claimed FROM $star.fact_claim)
            ON claimed = policy_number
        WHERE active_flag = 1
    """,
    "kpi_city_premium_benchmark": f"""
        WITH cities AS (
            SELECT state, city, CAST(sum(policies) AS DECIMAL(14, 0)) AS policies,
                CAST(sum(premium) AS DECIMAL(22, 2)) AS premium
            FROM (
                SELECT customer_key, count(*) AS policies, sum(annual_premium) AS premium
                FROM $star.fact_policy GROUP BY customer_key
            ) JOIN $star.dim_customer USING (customer_key)
            GROUP BY state, city
        ), states AS (
            SELECT state, CAST(sum(policies) AS DECIMAL(14, 0)) AS state_policies,
                CAST(sum(premium) AS DECIMAL(22, 2)) AS state_premium
            FROM cities GROUP BY state
        )
        SELECT state, city, {ratio_sql("premium", "policies")} AS city_avg_premium,
            {ratio_sql("state_premium", "state_policies")} AS state_avg_premium,
            {ratio_sql("excess", "policies * state_policies", MONEY_CHANGE)}
                AS premium_diff_from_state_avg,
            CASE WHEN excess > 0 THEN 'ABOVE_STATE_AVG' WHEN excess < 0 THEN 'BELOW_STATE_AVG'
                ELSE 'EQUAL_STATE_AVG' END AS comparison_to_state_avg
        FROM (
            SELECT *, premium * state_policies - state_premium * policies AS excess
            FROM cities JOIN states USING (state)
        )
    """,
    "kpi_top_cities_by_severity": f"""
        WITH cities AS (
            SELECT state, city, sum(claim_severity) AS cost, count(claim_severity) AS claims
            FROM $star.fact_claim
            WHERE closed_claim_flag = 1 AND state IS NOT NULL AND city IS NOT NULL
            GROUP BY state, city
        )
        SELECT state, city, {ratio_sql("cost", "claims")} AS avg_closed_claim_severity, city_rank
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY state ORDER BY try_divide(cost, claims) DESC, city
            ) AS city_rank
            FROM cities
        )
        WHERE city_rank <= 5
    """,
    "kpi_cross_sell": f"""
        WITH sales AS (
            SELECT agent_key, customer_key, count_if(policy_type = 'AUTO') AS autos,
                count_if(policy_type = 'HOME') AS homes
            FROM $star.fact_policy JOIN $star.dim_policy USING (policy_key)
            GROUP BY agent_key, customer_key
        )
        SELECT agency_region, count(*) AS total_customers,
            count_if(has_both) AS auto_home_cross_sell_customers,
            {_percentage_sql("count_if(has_both)", "count(*)")} AS auto_home_cross_sell_pct
        FROM (
            SELECT agency_region, least(sum(autos), sum(homes)) > 0 AS has_both
            FROM sales JOIN $star.dim_agent USING (agent_key)
            GROUP BY agency_region, customer_key
        )
        GROUP BY agency_region
    """,
    "kpi_attachment_rate": f"""
        WITH starts AS (
            SELECT customer_key, datediff(began, min(began) OVER (PARTITION BY customer_key)) AS age
            FROM (SELECT DISTINCT customer_key, effective_date AS began FROM $star.fact_policy)
        )
        SELECT count(*) AS total_customers, sum(follows) AS customers_attached_within_30_days,
            {_percentage_sql("sum(follows)", "count(*)")} AS attachment_rate_30_days_pct
        FROM (SELECT int(max(age BETWEEN 1 AND 30)) AS follows FROM starts GROUP BY customer_key)
    """,
    "kpi_customer_segments": """
        SELECT elt(roles, 'POLICY_ONLY', 'CLAIM_ONLY', 'BOTH_POLICY_AND_CLAIM') AS customer_segment,
            count(*) AS customer_count
        FROM (
            SELECT bit_or(role) AS roles
            FROM (
                SELECT customer_key, 1 AS role FROM $star.fact_policy
                UNION ALL SELECT customer_key, 2 FROM $star.fact_claim
            )
            WHERE customer_key IS NOT NULL
            GROUP BY customer_key
        )
        GROUP BY roles
    """,
}


def publish(warehouse: Warehouse, prefix: str = "") -> list[str]:
    """Register the warehouse layers and create the KPI views in the curated database.

    Returns the qualified view names. This only needs to run once: the views store no data, and
    each load keeps the tables' catalog entries up to date.
    """
    register_layers(warehouse, prefix)
    database = f"{prefix}curated"
    for name, query in VIEWS.items():
        create_or_alter_view(
            warehouse.spark, f"{database}.{name}", query.replace("$star", database)
        )
    return [f"{database}.{name}" for name in VIEWS]

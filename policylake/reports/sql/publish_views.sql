SELECT * FROM (VALUES
    ('kpi_agent_contact_quality',
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM kpi_agent_contact_quality)),
        (SELECT count(*) FROM kpi_agent_contact_quality)),
    ('kpi_policy_validity_by_state',
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM kpi_policy_validity_by_state)),
        (SELECT count(*) FROM kpi_policy_validity_by_state)),
    ('kpi_claim_coverage',
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM kpi_claim_coverage)),
        (SELECT count(*) FROM kpi_claim_coverage)),
    ('kpi_city_premium_benchmark',
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM kpi_city_premium_benchmark)),
        (SELECT count(*) FROM kpi_city_premium_benchmark)),
    ('kpi_top_cities_by_severity',
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM kpi_top_cities_by_severity)),
        (SELECT count(*) FROM kpi_top_cities_by_severity)),
    ('kpi_cross_sell',
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM kpi_cross_sell)),
        (SELECT count(*) FROM kpi_cross_sell)),
    ('kpi_attachment_rate',
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM kpi_attachment_rate)),
        (SELECT count(*) FROM kpi_attachment_rate)),
    ('kpi_customer_segments',
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM kpi_customer_segments)),
        (SELECT count(*) FROM kpi_customer_segments))
) AS views (view_name, column_names, row_count)

-- Each user's kind of access and mapped regions.
SELECT upper(user_name) AS user_name,
    CASE
        WHEN bool_or(role_name IN ('R_ADMIN', 'R_ANALYTICS')) THEN 'ALL'
        WHEN bool_or(role_name = 'R_REGIONAL_ANALYST') THEN 'REGIONAL'
        ELSE 'NONE'
    END AS access_level,
    bool_or(role_name = 'R_ADMIN') IS TRUE AS sees_clear_values,
    list_distinct(list(upper(agency_region))) AS regions
FROM (SELECT * FROM user_roles UNION ALL BY NAME SELECT * FROM user_region_map)
WHERE user_name IS NOT NULL
GROUP BY ALL

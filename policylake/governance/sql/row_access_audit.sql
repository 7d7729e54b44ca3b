SELECT user_name, access_level, sees_clear_values,
    (SELECT count(DISTINCT agency_region) FROM policies_per_user p WHERE p.user_name = u.user_name)
        AS visible_regions,
    (SELECT count(*) FROM policies_per_user p WHERE p.user_name = u.user_name) AS visible_policies,
    (SELECT count(*) FROM claims_per_user c WHERE c.user_name = u.user_name) AS visible_claims
FROM user_access u

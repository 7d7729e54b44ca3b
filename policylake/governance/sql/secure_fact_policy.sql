SELECT viewer, policy_number, annual_premium, effective_date, expiration_date, COLUMNS('_flag$'),
    source_file, load_timestamp
FROM unnest(['insight_02', 'analyst_03', 'visitor_01']) AS viewers (viewer)
JOIN policies_per_user ON user_name = upper(viewer)

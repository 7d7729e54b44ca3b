-- Every typed policy row with the rules that it fails.
SELECT *, concat_ws(',',
    if(policy_number IS NULL OR customer_id IS NULL, 'required', NULL),
    if(NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'),
        'email', NULL),
    if(NOT regexp_full_match(ssn, '[0-9-]+'), 'ssn', NULL),
    if(annual_premium > 0, NULL, 'premium'),
    if(effective_date < expiration_date, NULL, 'term')
) AS failed_rules
FROM type_policies

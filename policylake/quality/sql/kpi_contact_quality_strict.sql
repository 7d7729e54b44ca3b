WITH checked AS (
    SELECT agent_id,
        regexp_full_match(coalesce(email, ''), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
            AS email_ok,
        regexp_full_match(coalesce(phone, ''), '\D*(\d\D*){10}') AS phone_ok,
        regexp_full_match(coalesce(ssn, ''), '\D*(\d\D*){9}') AS ssn_ok,
        regexp_full_match(coalesce(zip, ''), ' *\d{5} *') AS zip_ok
    FROM last_delivered_policies
)
SELECT agent_id, count(*) AS total_policies,
    count(*) FILTER (NOT email_ok) AS bad_email, count(*) FILTER (NOT phone_ok) AS bad_phone,
    count(*) FILTER (NOT ssn_ok) AS bad_ssn, count(*) FILTER (NOT zip_ok) AS bad_zip,
    count(*) FILTER (NOT (email_ok AND phone_ok AND ssn_ok AND zip_ok)) AS invalid_policies,
    (round(10000 * invalid_policies / total_policies) / 100)::DECIMAL(5, 2) AS invalid_policy_pct
FROM checked
GROUP BY agent_id

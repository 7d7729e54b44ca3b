-- What each text in a date field of either feed means as a day.
SELECT text, CASE
    WHEN trim(text, ' ') LIKE '%0000' AND moment IS NULL THEN NULL
    WHEN regexp_full_match(text, ' *\d\d?/\d\d?/\d{4} *') THEN try_strptime(text, '%m/%d/%Y')
    WHEN regexp_full_match(text, ' *\d\d?-[A-Za-z]{3}-\d{4} *') THEN try_strptime(text, '%d-%b-%Y')
    ELSE moment
END::DATE AS day
FROM timestamp_readings

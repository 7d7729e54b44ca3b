SELECT *
FROM claims_raw
WHERE load_timestamp > TIMESTAMP '2026-01-01'
ORDER BY load_timestamp DESC, file_name DESC, raw_data DESC
LIMIT 10

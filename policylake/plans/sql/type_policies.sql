SELECT
    r.* EXCLUDE (file_name, load_timestamp)
        REPLACE (e.day AS effective_date, x.day AS expiration_date, a.amount AS annual_premium),
    r.file_name AS source_file,
    r.load_timestamp
FROM policies_raw r
LEFT JOIN date_readings e ON e.text = r.effective_date
LEFT JOIN date_readings x ON x.text = r.expiration_date
LEFT JOIN amount_readings a ON a.text = r.annual_premium

SELECT c.* REPLACE (
    d.day AS incident_date, t.moment AS fnol_datetime,
    i.amount AS total_incurred, p.amount AS total_paid
)
FROM claim_texts c
LEFT JOIN date_readings d ON d.text = c.incident_date
LEFT JOIN timestamp_readings t ON t.text = c.fnol_datetime
LEFT JOIN amount_readings i ON i.text = c.total_incurred
LEFT JOIN amount_readings p ON p.text = c.total_paid

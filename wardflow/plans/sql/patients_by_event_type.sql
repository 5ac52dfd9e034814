SELECT ward_name, event_type, count(*) AS event_count, count(DISTINCT patient_id) AS unique_patients
FROM silver GROUP BY ward_name, event_type

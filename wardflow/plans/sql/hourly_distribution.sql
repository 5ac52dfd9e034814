SELECT event_hour, count(*) AS event_count, count(*) FILTER (WHERE event_type = 'ADT_A01') AS admissions
FROM silver WHERE event_ts IS NOT NULL GROUP BY event_hour

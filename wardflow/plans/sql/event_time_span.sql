SELECT ward_name, event_type, count(*) AS event_count, min(event_ts) AS first_event, max(event_ts) AS last_event
FROM silver GROUP BY ward_name, event_type

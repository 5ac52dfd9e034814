SELECT s.ward_id, count(*) AS event_count, min(s.event_ts) AS first_seen, max(s.event_ts) AS last_seen
FROM silver s
WHERE s.ward_id IS NOT NULL AND s.ward_id NOT IN (SELECT ward_id FROM wards)
GROUP BY s.ward_id

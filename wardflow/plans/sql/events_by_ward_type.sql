SELECT s.ward_name, w.ward_type, s.event_type, count(*) AS event_count
FROM silver s LEFT JOIN wards w ON s.ward_id = w.ward_id
GROUP BY s.ward_name, w.ward_type, s.event_type

SELECT ward_name, event_type, count(*) AS event_count,
       count(*) FILTER (WHERE is_late_arrival) AS late_arrivals
FROM silver GROUP BY ward_name, event_type

SELECT t.total_events, t.emergency_events,
       ((2000 * t.emergency_events + t.total_events) // (2 * t.total_events)) / 10.0 AS emergency_share_pct,
       h.busiest_hour
FROM (SELECT count(*) AS total_events,
             count(*) FILTER (WHERE priority = 'emergency') AS emergency_events FROM silver) t,
     (SELECT CAST(arg_max(event_hour, n * 100 - event_hour) AS INTEGER) AS busiest_hour
      FROM (SELECT event_hour, count(*) AS n FROM silver WHERE event_hour IS NOT NULL GROUP BY event_hour)) h

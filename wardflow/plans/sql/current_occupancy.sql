SELECT ward_id, ward_name, total_admits, total_discharges, occupied_beds, total_beds,
       pct_t / 10.0 AS occupancy_percent,
       CASE WHEN pct_t IS NULL THEN NULL WHEN pct_t >= 950 THEN 'critical'
            WHEN pct_t >= 850 THEN 'warning' WHEN pct_t >= 700 THEN 'elevated' ELSE 'normal' END AS status
FROM (
    SELECT t.*, (2000 * occupied_beds + total_beds) // (2 * total_beds) AS pct_t
    FROM (
        SELECT a.ward_id, coalesce(w.ward_name, a.min_name) AS ward_name, a.total_admits, a.total_discharges,
               CASE WHEN w.total_beds IS NOT NULL
                    THEN CAST(least(greatest(a.total_admits - a.total_discharges, 0), w.total_beds) AS BIGINT)
               END AS occupied_beds,
               w.total_beds
        FROM (
            SELECT ward_id,
                   CAST(count(*) FILTER (WHERE event_type = 'ADT_A01') AS BIGINT) AS total_admits,
                   CAST(count(*) FILTER (WHERE event_type = 'ADT_A03') AS BIGINT) AS total_discharges,
                   min(ward_name) AS min_name
            FROM silver WHERE ward_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ward_id
        ) a LEFT JOIN wards w ON a.ward_id = w.ward_id
    ) t
)

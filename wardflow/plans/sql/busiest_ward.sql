SELECT ward_id, ward_name, avg_t / 10.0 AS avg_occupancy
FROM (
    SELECT ward_id, min(ward_name) AS ward_name,
           (2 * sum(CAST(round(occupancy_percent * 10) AS BIGINT)) + count(*)) // (2 * count(*)) AS avg_t
    FROM hourly
    WHERE occupancy_percent IS NOT NULL AND snapshot_hour >= TIMESTAMP '2026-03-25 00:00:00'
    GROUP BY ward_id
)
ORDER BY avg_t DESC, ward_name ASC, ward_id ASC
LIMIT 1

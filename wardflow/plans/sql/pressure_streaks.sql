SELECT ward_id, min(ward_name) AS ward_name, min(report_date) AS streak_start, max(report_date) AS streak_end,
       count(*) AS consecutive_days,
       ((2 * sum(CAST(round(avg_occupancy_percent * 10) AS BIGINT)) + count(*)) // (2 * count(*))) / 10.0 AS avg_occ
FROM (
    SELECT *, i - row_number() OVER (PARTITION BY ward_id ORDER BY report_date) AS island
    FROM (SELECT *, row_number() OVER (PARTITION BY ward_id ORDER BY report_date) AS i FROM daily)
    WHERE avg_occupancy_percent >= 70
)
GROUP BY ward_id, island
HAVING count(*) >= 3

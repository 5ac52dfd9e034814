SELECT ward_id, min(ward_name) AS ward_name, max(peak_occupancy_percent) AS highest_peak,
       min(min_occupancy_percent) AS lowest_trough,
       (max(CAST(round(peak_occupancy_percent * 10) AS BIGINT))
        - min(CAST(round(min_occupancy_percent * 10) AS BIGINT))) / 10.0 AS range_pct,
       ((2 * sum(CAST(round(avg_occupancy_percent * 10) AS BIGINT)) + count(*)) // (2 * count(*))) / 10.0
           AS avg_daily_occ
FROM daily WHERE report_date >= DATE '2026-03-02'
GROUP BY ward_id

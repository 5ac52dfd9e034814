SELECT ward_id, ward_name, report_date, avg_occupancy_percent,
       ((2 * s3 + n3) // (2 * n3)) / 10.0 AS moving_avg_3d,
       (t - lag(t) OVER (PARTITION BY ward_id ORDER BY report_date)) / 10.0 AS day_over_day_change
FROM (
    SELECT *, CAST(round(avg_occupancy_percent * 10) AS BIGINT) AS t,
           sum(CAST(round(avg_occupancy_percent * 10) AS BIGINT)) OVER w AS s3,
           count(*) OVER w AS n3
    FROM daily
    WINDOW w AS (PARTITION BY ward_id ORDER BY report_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)

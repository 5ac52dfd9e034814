, wk AS (
    SELECT ward_id, min(ward_name) AS ward_name, CAST(year(report_date) AS INTEGER) AS year,
           CAST(strftime(report_date, '%W') AS INTEGER) AS week_num,
           max(peak_occupancy_percent) AS this_week_peak,
           ((2 * sum(CAST(round(avg_occupancy_percent * 10) AS BIGINT)) + count(*)) // (2 * count(*))) / 10.0
               AS weekly_avg,
           CAST(sum(sla_breach_hours) AS BIGINT) AS this_week_breaches
    FROM daily GROUP BY ward_id, year(report_date), strftime(report_date, '%W')
)
SELECT c.ward_id, c.ward_name, c.year, c.week_num, c.this_week_peak, c.weekly_avg,
       p.this_week_peak AS last_week_peak,
       (CAST(round(c.this_week_peak * 10) AS BIGINT)
        - CAST(round(coalesce(p.this_week_peak, c.this_week_peak) * 10) AS BIGINT)) / 10.0 AS peak_change,
       c.this_week_breaches, coalesce(p.this_week_breaches, 0) AS last_week_breaches
FROM wk c LEFT JOIN wk p ON c.ward_id = p.ward_id AND c.year = p.year AND c.week_num = p.week_num + 1

SELECT ward_id, CAST(snapshot_hour AS DATE) AS report_date, max(occupancy_percent) AS peak_occupancy_percent,
       CAST(arg_min(hour(snapshot_hour), (-round(occupancy_percent * 10), snapshot_hour)) AS INTEGER)
           AS peak_occupancy_hour
FROM hourly WHERE occupancy_percent IS NOT NULL
GROUP BY ward_id, CAST(snapshot_hour AS DATE)

SELECT report_date, count(*) AS wards, avg(avg_occupancy_percent) AS mean_avg_occupancy,
       avg(peak_occupancy_percent) AS mean_peak_occupancy
FROM daily GROUP BY report_date

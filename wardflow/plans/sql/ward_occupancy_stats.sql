SELECT ward_id, min(ward_name) AS ward_name,
       sum(CAST(round(occupancy_percent * 10) AS BIGINT)) / count(*) / 10.0 AS avg_occupancy,
       max(occupancy_percent) AS max_occupancy, count(*) AS hours
FROM hourly WHERE occupancy_percent IS NOT NULL GROUP BY ward_id

SELECT h.ward_id, min(w.ward_name) AS ward_name, CAST(dayofweek(h.snapshot_hour) AS INTEGER) AS day_num,
       dayname(h.snapshot_hour) AS day_name,
       ((2 * 10 * sum(h.admits_count) + count(h.admits_count)) // (2 * count(h.admits_count))) / 10.0
           AS avg_hourly_admits,
       CAST(sum(h.admits_count) AS BIGINT) AS total_admits
FROM hourly h JOIN wards w ON h.ward_id = w.ward_id
WHERE h.snapshot_hour >= TIMESTAMP '2026-03-02 00:00:00'
GROUP BY h.ward_id, dayofweek(h.snapshot_hour), dayname(h.snapshot_hour)

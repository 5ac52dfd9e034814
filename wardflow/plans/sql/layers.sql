-- Bronze, silver, hourly and current occupancy over the source tables, as
-- DuckDB common table expressions. Percent tenths are rounded half away from
-- zero with integer arithmetic: (2 * 1000 * occupied + beds) // (2 * beds).
raw AS (
    SELECT message_id, event_type, patient_id, ward_id, ward_name, bed_id, "timestamp",
           diagnosis_category, age_group, priority, transfer_from_ward, transfer_from_bed,
           landing_file AS source_file,
           CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingestion_timestamp,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN coalesce(try_strptime(replace("timestamp", 'T', ' '), '%Y-%m-%d %H:%M:%S.%f'),
                              try_strptime(replace("timestamp", 'T', ' '), '%Y-%m-%d %H:%M:%S'))
           END AS event_ts
    FROM adt_events
),
bronze AS (
    SELECT * EXCLUDE (event_ts), CAST(event_ts AS DATE) AS event_date, event_ts
    FROM raw
    WHERE message_id IS NOT NULL AND patient_id IS NOT NULL AND event_type IS NOT NULL
),
vocab AS (
    SELECT upper(trim(ward_name, ' ')) AS k, min(ward_name) AS standard_name
    FROM wards WHERE ward_name IS NOT NULL GROUP BY 1
),
passed AS (
    SELECT b.* REPLACE (coalesce(v.standard_name, b.ward_name) AS ward_name)
    FROM bronze b LEFT JOIN vocab v ON upper(trim(b.ward_name, ' ')) = v.k
    WHERE b.event_type IN ('ADT_A01', 'ADT_A02', 'ADT_A03')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id
                                 ORDER BY event_ts DESC NULLS LAST, message_id DESC) AS rn
    FROM passed WHERE event_type = 'ADT_A01'
),
silver_rows AS (
    SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
    UNION ALL
    SELECT * FROM passed WHERE event_type <> 'ADT_A01'
),
silver AS (
    SELECT *,
           coalesce(CAST(floor(epoch(ingestion_timestamp)) AS BIGINT)
                    - CAST(floor(epoch(event_ts)) AS BIGINT) > 86400, false) AS is_late_arrival,
           CAST(hour(event_ts) AS INTEGER) AS event_hour
    FROM silver_rows
),
counts AS (
    SELECT ward_id, date_trunc('hour', event_ts) AS snapshot_hour,
           CAST(count(*) FILTER (WHERE event_type = 'ADT_A01') AS BIGINT) AS admits_count,
           CAST(count(*) FILTER (WHERE event_type = 'ADT_A03') AS BIGINT) AS discharges_count,
           CAST(count(*) FILTER (WHERE event_type = 'ADT_A02') AS BIGINT) AS transfers_count,
           min(ward_name) AS min_name
    FROM silver WHERE ward_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY 1, 2
),
series AS (
    SELECT c.*,
           CAST(sum(admits_count - discharges_count) OVER (
               PARTITION BY ward_id ORDER BY snapshot_hour ROWS UNBOUNDED PRECEDING) AS BIGINT) AS net,
           min(min_name) OVER (PARTITION BY ward_id) AS ward_min_name
    FROM counts c
),
hourly_occ AS (
    SELECT s.ward_id, coalesce(w.ward_name, s.ward_min_name) AS ward_name, s.snapshot_hour,
           CASE WHEN w.total_beds IS NOT NULL
                THEN CAST(least(greatest(s.net, 0), w.total_beds) AS BIGINT) END AS occupied_beds,
           w.total_beds, s.admits_count, s.discharges_count, s.transfers_count
    FROM series s LEFT JOIN wards w ON s.ward_id = w.ward_id
),
hourly_t AS (
    SELECT *, (2000 * occupied_beds + total_beds) // (2 * total_beds) AS pct_t FROM hourly_occ
),
hourly AS (
    SELECT ward_id, ward_name, snapshot_hour, occupied_beds, total_beds,
           pct_t / 10.0 AS occupancy_percent,
           CASE WHEN pct_t IS NULL THEN NULL WHEN pct_t >= 950 THEN 'critical'
                WHEN pct_t >= 850 THEN 'warning' WHEN pct_t >= 700 THEN 'elevated' ELSE 'normal' END AS status,
           admits_count, discharges_count, transfers_count
    FROM hourly_t
),
daily AS (
    SELECT ward_id, min(ward_name) AS ward_name, CAST(snapshot_hour AS DATE) AS report_date,
           ((2 * sum(CAST(round(occupancy_percent * 10) AS BIGINT)) + count(*)) // (2 * count(*))) / 10.0
               AS avg_occupancy_percent,
           max(occupancy_percent) AS peak_occupancy_percent,
           min(occupancy_percent) AS min_occupancy_percent,
           CAST(sum(admits_count) AS BIGINT) AS total_admits,
           CAST(sum(discharges_count) AS BIGINT) AS total_discharges,
           CAST(count(*) FILTER (WHERE occupancy_percent >= 85) AS BIGINT) AS sla_breach_hours
    FROM hourly WHERE occupancy_percent IS NOT NULL
    GROUP BY ward_id, CAST(snapshot_hour AS DATE)
)

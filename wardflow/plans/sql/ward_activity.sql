SELECT ward_id, count(*) AS total_events,
       count(*) FILTER (WHERE event_type = 'ADT_A01') AS admissions,
       count(*) FILTER (WHERE event_type = 'ADT_A03') AS discharges,
       count(DISTINCT patient_id) AS unique_patients,
       min(event_ts) AS earliest_event, max(event_ts) AS latest_event
FROM silver WHERE ward_id IS NOT NULL GROUP BY ward_id

SELECT count(*) AS row_count,
       count(*) FILTER (WHERE message_id IS NULL) AS null_message_id,
       count(*) FILTER (WHERE patient_id IS NULL) AS null_patient_id,
       count(*) FILTER (WHERE event_type IS NULL) AS null_event_type,
       count(*) FILTER (WHERE ward_id IS NULL) AS null_ward_id,
       count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('ADT_A01', 'ADT_A02', 'ADT_A03'))
           AS invalid_event_types,
       count(*) FILTER (WHERE is_late_arrival) AS late_arrivals
FROM silver

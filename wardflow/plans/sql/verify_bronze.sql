SELECT count(*) AS row_count,
       count(DISTINCT (event_date, ward_id)) AS partitions,
       count(*) FILTER (WHERE message_id IS NULL) AS null_message_id,
       count(*) FILTER (WHERE patient_id IS NULL) AS null_patient_id,
       count(*) FILTER (WHERE event_type IS NULL) AS null_event_type,
       count(*) FILTER (WHERE ward_id IS NULL) AS null_ward_id,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE bed_id IS NULL) AS null_bed_id
FROM bronze

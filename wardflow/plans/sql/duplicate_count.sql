SELECT 'whole_row' AS "check", coalesce(sum(n - 1), 0) AS duplicates, count(*) FILTER (WHERE n > 1) AS groups_affected
FROM (SELECT count(*) AS n FROM adt_events
      GROUP BY message_id, event_type, patient_id, ward_id, ward_name, bed_id, "timestamp",
               diagnosis_category, age_group, priority, transfer_from_ward, transfer_from_bed)
UNION ALL
SELECT 'message_id', coalesce(sum(n - 1), 0), count(*) FILTER (WHERE n > 1)
FROM (SELECT count(*) AS n FROM adt_events WHERE message_id IS NOT NULL GROUP BY message_id)

SELECT message_id, patient_id, ward_id, ward_name, bed_id, event_ts, priority
FROM silver WHERE event_type = 'ADT_A01' AND contains(ward_name, 'ICU')

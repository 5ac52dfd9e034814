SELECT ward_id, ward_name, total_beds, avg_length_of_stay_hours, ward_type, sla_threshold,
       normal_admission_rate.min AS normal_rate_min, normal_admission_rate.max AS normal_rate_max,
       spike_admission_rate.min AS spike_rate_min, spike_admission_rate.max AS spike_rate_max,
       CAST(len(diagnosis_categories) AS INTEGER) AS diagnosis_count
FROM wards

SELECT ward_id, ward_name, ward_type, total_beds, admits, discharges, net_occupancy,
       ((2000 * net_occupancy + total_beds) // (2 * total_beds)) / 10.0 AS occupancy_pct
FROM (
    SELECT w.ward_id, w.ward_name, w.ward_type, w.total_beds,
           CAST(count(*) FILTER (WHERE s.event_type = 'ADT_A01') AS BIGINT) AS admits,
           CAST(count(*) FILTER (WHERE s.event_type = 'ADT_A03') AS BIGINT) AS discharges,
           CAST(least(greatest(count(*) FILTER (WHERE s.event_type = 'ADT_A01')
                               - count(*) FILTER (WHERE s.event_type = 'ADT_A03'), 0), w.total_beds) AS BIGINT)
               AS net_occupancy
    FROM silver s JOIN wards w ON s.ward_id = w.ward_id
    GROUP BY w.ward_id, w.ward_name, w.ward_type, w.total_beds
)

SELECT ward_id, snapshot_hour, admits_count, discharges_count, transfers_count FROM counts

SELECT b.n AS input_rows, s.n AS output_rows, b.n - s.n AS rejected_rows,
       b.null_patient AS null_patient_id, b.invalid AS invalid_event_type,
       b.n - s.n - b.null_patient - b.invalid AS duplicate_admission,
       ((2000 * s.n + b.n) // (2 * b.n)) / 10.0 AS pass_rate_pct
FROM (SELECT count(*) AS n,
             count(*) FILTER (WHERE patient_id IS NULL) AS null_patient,
             count(*) FILTER (WHERE patient_id IS NOT NULL
                              AND (event_type IS NULL OR event_type NOT IN ('ADT_A01', 'ADT_A02', 'ADT_A03')))
                 AS invalid
      FROM bronze) b,
     (SELECT count(*) AS n FROM silver) s

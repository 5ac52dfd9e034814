"""DataFrame operators: ingestion, cleaning, occupancy, baselines, anomalies,
breaches, census, explanations, business questions, reports and upkeep."""

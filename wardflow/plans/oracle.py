"""DuckDB SQL stating what some queries return, used to test them.

``layers.sql`` holds the shared bronze -> silver -> hourly -> daily chain as
common table expressions; each ``<query>.sql`` holds the final SELECT of one
query (or continues the list of expressions with its own, then selects).
The SQL reads the source tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

ORACLE_QUERIES = (
    "hourly_occupancy", "hourly_flow", "current_occupancy", "busiest_ward", "daily_summary",
    "ward_activity",
    "ward_dimension", "extract_confidence", "hourly_distribution",
    "patients_by_event_type", "event_time_span", "events_by_ward_type", "ward_utilization",
    "icu_admission_cohort", "event_kpis", "ward_occupancy_stats",
    "admissions_by_weekday", "hospital_daily_trend", "daily_peak_hour", "occupancy_range", "moving_average",
    "pressure_streaks", "week_over_week",
)


def oracle_sql(name: str) -> str:
    """Full DuckDB SQL of query `name`."""
    layers = (SQL_DIR / "layers.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH {layers}\n{body}"


def all_oracle_sql() -> dict[str, str]:
    """The DuckDB SQL of every query that has one."""
    return {name: oracle_sql(name) for name in ORACLE_QUERIES}

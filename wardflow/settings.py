"""Constants of the occupancy, breach and anomaly rules, gathered in one place.

Every operator that depends on "now" takes an explicit ``as_of`` instead of
reading the wall clock, so re-running a job over the same input gives the same
answer.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone


# The three accepted HL7-style ADT message types: admit, transfer, discharge.
ADMIT = "ADT_A01"
TRANSFER = "ADT_A02"
DISCHARGE = "ADT_A03"
EVENT_TYPES = (ADMIT, TRANSFER, DISCHARGE)

# The twelve string fields of an ADT event, in message order.
EVENT_FIELDS = (
    "message_id",
    "event_type",
    "patient_id",
    "ward_id",
    "ward_name",
    "bed_id",
    "timestamp",
    "diagnosis_category",
    "age_group",
    "priority",
    "transfer_from_ward",
    "transfer_from_bed",
)

# Fields without which an event cannot be processed at all (dead-lettered).
CRITICAL_FIELDS = ("message_id", "patient_id", "event_type")


def utc(*args: int) -> datetime:
    """A timezone-aware UTC datetime, e.g. ``utc(2026, 4, 1)``."""
    return datetime(*args, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Settings:
    """Thresholds of the hospital rules. Percentages are occupancy percents."""

    # Status bands on the rounded occupancy percent.
    critical_pct: float = 95.0
    warning_pct: float = 85.0
    elevated_pct: float = 70.0
    # Trend of occupancy against its rolling baseline, in percentage points.
    trend_delta: float = 5.0
    # Capacity breach: opens after `breach_min_hours` hours at >= breach_pct,
    # resolves at the first hour below resolve_pct.
    breach_pct: float = 85.0
    resolve_pct: float = 80.0
    breach_min_hours: int = 2
    # Admission anomaly threshold on |z|.
    z_threshold: float = 2.5
    # Rolling frames are counted in rows of a (ward, hour-of-day) slot.
    baseline_rows: int = 168
    inclusive_rows: int = 7
    # A row is late when it landed more than this many seconds after it happened.
    late_seconds: int = 86_400
    # Bronze rows older than this many days (by event_date) are archived.
    retention_days: int = 30
    event_types: tuple = field(default=EVENT_TYPES)


DEFAULT_SETTINGS = Settings()

# End of the reporting period used by the scheduled jobs when none is given.
DEFAULT_AS_OF = utc(2026, 4, 1)

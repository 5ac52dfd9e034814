"""Status, trend and tier labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.settings import DEFAULT_SETTINGS, Settings


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_band(pct_tenths, s: Settings = DEFAULT_SETTINGS) -> Column:
    """critical / warning / elevated / normal on the rounded percent (in tenths).

    Null when the percent is null (a ward without known capacity).
    """
    t = _col(pct_tenths)
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t >= round(s.critical_pct * 10), "critical")
        .when(t >= round(s.warning_pct * 10), "warning")
        .when(t >= round(s.elevated_pct * 10), "elevated")
        .otherwise("normal")
    )


def trend_band(delta_tenths, s: Settings = DEFAULT_SETTINGS) -> Column:
    """rising if delta > 5 points, falling if < -5, else stable."""
    d = _col(delta_tenths)
    lim = round(s.trend_delta * 10)
    return F.when(d > lim, "rising").when(d < -lim, "falling").otherwise("stable")


def severity(pct, critical: float = 95.0) -> Column:
    """critical at or above `critical` percent, else warning."""
    return F.when(_col(pct) >= critical, "critical").otherwise("warning")


def severity_tier(peak) -> Column:
    """Breach severity tier by peak occupancy percent."""
    p = _col(peak)
    return (
        F.when(p >= 95, "Critical (>95%)")
        .when(p >= 90, "Severe (90-95%)")
        .otherwise("Moderate (85-90%)")
    )


def duration_tier(hours) -> Column:
    """Breach duration tier by consecutive hours."""
    h = _col(hours)
    return (
        F.when(h >= 6, "Extended (6+ hours)")
        .when(h >= 3, "Prolonged (3-6 hours)")
        .otherwise("Brief (<3 hours)")
    )

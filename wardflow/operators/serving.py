"""Serving tables kept up to date by the scheduled jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURRENT_COLUMNS = [
    "ward_id", "ward_name", "occupied_beds", "total_beds", "occupancy_percent", "status",
    "trend", "last_hour_occupancy_percent", "updated_at",
]


def init_current(current: DataFrame, wards: DataFrame) -> DataFrame:
    """Add a 0-bed, 0.0 %, 'normal' row for every ward without one."""
    missing = wards.join(current.select("ward_id"), "ward_id", "left_anti").select(
        "ward_id", "ward_name",
        F.lit(0).cast("long").alias("occupied_beds"),
        "total_beds",
        F.lit(0.0).alias("occupancy_percent"),
        F.lit("normal").alias("status"),
    )
    cols = ["ward_id", "ward_name", "occupied_beds", "total_beds", "occupancy_percent", "status"]
    return current.select(*cols).unionByName(missing)


def current_table(current: DataFrame, wards: DataFrame, trend: DataFrame, as_of: datetime) -> DataFrame:
    """The current-occupancy serving table: one row per ward of the dimension
    plus one per ward id seen only in events, with trend and the previous
    hour's percent, stamped ``updated_at = as_of``."""
    base = init_current(current, wards)
    t = trend.select("ward_id", "trend", "last_hour_occupancy_percent")
    return base.join(t, "ward_id", "left").withColumn(
        "updated_at", F.lit(as_of).cast("timestamp")
    ).select(*CURRENT_COLUMNS)


def upsert_by_key(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Replace whole rows of `old` by key with those of `new`; keys absent from
    `new` stay. Idempotent: applying the same `new` twice changes nothing."""
    return old.join(new.select(*keys), keys, "left_anti").unionByName(new.select(*old.columns))


def upsert_current(old: DataFrame, new: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert current occupancy by ward_id, stamping updated_at = as_of."""
    stamped = new.withColumn("updated_at", F.lit(as_of).cast("timestamp"))
    return upsert_by_key(old, stamped.select(*old.columns), ["ward_id"])


def append_snapshot(hourly: DataFrame, current: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """(new hourly table, snapshot rows): copy current occupancy into the
    hourly table at as_of, without flow counts, replacing any snapshot rows
    already there for (ward_id, as_of)."""
    snap = current.select(
        "ward_id", "ward_name",
        F.lit(as_of).cast("timestamp").alias("snapshot_hour"),
        "occupied_beds", "total_beds", "occupancy_percent", "status",
        F.lit(None).cast("long").alias("admits_count"),
        F.lit(None).cast("long").alias("discharges_count"),
        F.lit(None).cast("long").alias("transfers_count"),
    )
    return upsert_by_key(hourly, snap.select(*hourly.columns), ["ward_id", "snapshot_hour"]), snap


def threshold_alerts(current: DataFrame, as_of: datetime | Column, warn_pct: float = 85.0,
                     critical_pct: float = 95.0) -> DataFrame:
    """One 'sla_breach' alert per ward at or above warn_pct, critical from
    critical_pct; message '{ward} at {pct}% occupancy'. `as_of`, a time or a column,
    becomes created_at."""
    hot = current.where(F.col("occupancy_percent") >= warn_pct)
    return hot.select(
        "ward_id", "ward_name",
        F.lit("sla_breach").alias("alert_type"),
        F.format_string("%s at %.1f%% occupancy", F.col("ward_name"), F.col("occupancy_percent"))
        .alias("message"),
        F.when(F.col("occupancy_percent") >= critical_pct, "critical").otherwise("warning")
        .alias("severity"),
        "occupancy_percent",
        F.lit(False).alias("acknowledged"),
        F.lit(as_of).cast("timestamp").alias("created_at"),
    )


def upsert_daily(daily: DataFrame, hourly: DataFrame, report_date) -> DataFrame:
    """Recompute one day's summary from the hourly table and replace that
    day's rows of the daily table (other days stay)."""
    from wardflow.operators.baseline import daily_summary
    day = daily_summary(hourly.where(F.to_date("snapshot_hour") == F.lit(report_date)))
    return upsert_by_key(daily, day.select(*daily.columns), ["ward_id", "report_date"])

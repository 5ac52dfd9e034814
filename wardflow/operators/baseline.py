"""Daily summaries and hour-of-day baselines of occupancy.

A *slot* is (ward_id, hour of day) ordered by snapshot_hour: at most one row
per day. Rolling frames count rows of a slot, not days. Percents are handled
as integer tenths so that means and deviations round exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.bands import trend_band
from wardflow.functions.rounding import div_round, sample_std_rounded, tenths
from wardflow.settings import DEFAULT_SETTINGS, Settings


def known_pct(hourly: DataFrame) -> DataFrame:
    """Hourly rows with a known percent, plus its integer tenths ``_t``."""
    return hourly.where(F.col("occupancy_percent").isNotNull()).withColumn(
        "_t", tenths("occupancy_percent")
    )


def _slot_window(lo: int, hi: int):
    return (
        Window.partitionBy("ward_id", "hour_of_day")
        .orderBy("snapshot_hour")
        .rowsBetween(lo, hi)
    )


def daily_summary(hourly: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per ward and day: mean / peak / minimum hourly percent, admits,
    discharges and hours at or above the breach threshold. Hours without
    events have no hourly row and do not count."""
    h = known_pct(hourly)
    breach_t = round(s.breach_pct * 10)
    return (
        h.groupBy("ward_id", F.to_date("snapshot_hour").alias("report_date"))
        .agg(
            F.min("ward_name").alias("ward_name"),
            F.count("*").alias("_n"),
            F.sum("_t").alias("_st"),
            F.max("occupancy_percent").alias("peak_occupancy_percent"),
            F.min("occupancy_percent").alias("min_occupancy_percent"),
            F.sum("admits_count").cast("long").alias("total_admits"),
            F.sum("discharges_count").cast("long").alias("total_discharges"),
            F.count_if(F.col("_t") >= breach_t).cast("long").alias("sla_breach_hours"),
        )
        .withColumn("avg_occupancy_percent", div_round("_st", "_n") / F.lit(10.0))
        .select(
            "ward_id", "ward_name", "report_date", "avg_occupancy_percent",
            "peak_occupancy_percent", "min_occupancy_percent", "total_admits",
            "total_discharges", "sla_breach_hours",
        )
    )


def daily_peak_hour(hourly: DataFrame) -> DataFrame:
    """Per ward and day: peak percent and the hour of day it was first reached."""
    h = known_pct(hourly)
    order = F.struct(F.col("_t"), -F.unix_micros("snapshot_hour"))
    return h.groupBy("ward_id", F.to_date("snapshot_hour").alias("report_date")).agg(
        F.max("occupancy_percent").alias("peak_occupancy_percent"),
        F.max_by(F.hour("snapshot_hour"), order).alias("peak_occupancy_hour"),
    )


def rolling_baseline(hourly: DataFrame, rows: int | None = None,
                     s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per hourly row: mean (1 dp) and sample deviation (null -> 0, 2 dp) of
    the percent over the row and up to `rows` earlier rows of its slot, then
    delta = percent - mean (1 dp) and trend (rising / falling / stable)."""
    rows = s.baseline_rows if rows is None else rows
    h = known_pct(hourly).withColumn("hour_of_day", F.hour("snapshot_hour"))
    w = _slot_window(-rows, 0)
    h = (
        h.withColumn("_n", F.count("*").over(w))
        .withColumn("_s", F.sum("_t").over(w))
        .withColumn("_q", F.sum(F.col("_t") * F.col("_t")).over(w))
        .withColumn("_avg_t", div_round("_s", "_n"))
        .withColumn("_std_h", F.coalesce(sample_std_rounded("_n", "_s", "_q", 10), F.lit(0)))
        .withColumn("_delta_t", F.col("_t") - F.col("_avg_t"))
    )
    return h.select(
        "ward_id", "ward_name", "snapshot_hour", "hour_of_day", "occupancy_percent",
        (F.col("_avg_t") / F.lit(10.0)).alias("baseline_avg"),
        (F.col("_std_h") / F.lit(100.0)).alias("baseline_std"),
        (F.col("_delta_t") / F.lit(10.0)).alias("delta"),
        trend_band("_delta_t", s).alias("trend"),
    )


def rolling_baseline_prior(hourly: DataFrame, rows: int | None = None,
                           s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per hourly row: mean (1 dp) and sample deviation (2 dp) of the percent
    over up to `rows` earlier rows of its slot, excluding the row itself."""
    rows = s.baseline_rows if rows is None else rows
    h = known_pct(hourly).withColumn("hour_of_day", F.hour("snapshot_hour"))
    w = _slot_window(-rows, -1)
    h = (
        h.withColumn("_n", F.count("_t").over(w))
        .withColumn("_s", F.sum("_t").over(w))
        .withColumn("_q", F.sum(F.col("_t") * F.col("_t")).over(w))
    )
    return h.select(
        "ward_id", "snapshot_hour", "hour_of_day", "occupancy_percent",
        (div_round("_s", "_n") / F.lit(10.0)).alias("baseline_avg"),
        (sample_std_rounded("_n", "_s", "_q", 10) / F.lit(100.0)).alias("baseline_std"),
    )


def baseline_profile(rolling: DataFrame) -> DataFrame:
    """Per ward and hour of day: mean of the rolling means (1 dp), mean of the
    rolling deviations (2 dp) and the number of rows; day_of_week is null."""
    return (
        rolling.groupBy("ward_id", "hour_of_day")
        .agg(
            F.min("ward_name").alias("ward_name"),
            F.count("*").alias("sample_count"),
            F.sum(tenths("baseline_avg")).alias("_sa"),
            F.sum(F.round(F.col("baseline_std") * 100).cast("long")).alias("_ss"),
        )
        .select(
            "ward_id", "ward_name", "hour_of_day",
            F.lit(None).cast("int").alias("day_of_week"),
            (div_round("_sa", "sample_count") / F.lit(10.0)).alias("baseline_avg_occupancy"),
            (div_round("_ss", "sample_count") / F.lit(100.0)).alias("baseline_std_occupancy"),
            F.col("sample_count").cast("long").alias("sample_count"),
        )
    )


def _direct_stats(h: DataFrame, keys: list) -> DataFrame:
    return h.groupBy(*keys).agg(
        F.min("ward_name").alias("ward_name"),
        F.count("*").alias("_n"),
        F.sum("_t").alias("_s"),
        F.sum(F.col("_t") * F.col("_t")).alias("_q"),
    ).withColumn("baseline_avg_occupancy", div_round("_s", "_n") / F.lit(10.0)).withColumn(
        "baseline_std_occupancy",
        F.coalesce(sample_std_rounded("_n", "_s", "_q", 10), F.lit(0)) / F.lit(100.0),
    ).withColumn("sample_count", F.col("_n").cast("long"))


def baseline_profile_direct(hourly: DataFrame) -> DataFrame:
    """Per ward and hour of day: plain mean (1 dp) and sample deviation
    (null -> 0, 2 dp) of the hourly percent, and the number of rows."""
    h = known_pct(hourly).withColumn("hour_of_day", F.hour("snapshot_hour"))
    return _direct_stats(h, ["ward_id", "hour_of_day"]).select(
        "ward_id", "ward_name", "hour_of_day", "baseline_avg_occupancy",
        "baseline_std_occupancy", "sample_count",
    )


def weekday_baseline(hourly: DataFrame) -> DataFrame:
    """As baseline_profile_direct, keyed also by day of week (0 = Sunday)."""
    h = (
        known_pct(hourly)
        .withColumn("hour_of_day", F.hour("snapshot_hour"))
        .withColumn("day_of_week", F.dayofweek("snapshot_hour") - 1)
    )
    return _direct_stats(h, ["ward_id", "day_of_week", "hour_of_day"]).select(
        "ward_id", "day_of_week", "hour_of_day", "baseline_avg_occupancy",
        "baseline_std_occupancy", "sample_count",
    )


def current_trend(rolling: DataFrame) -> DataFrame:
    """Per ward: its latest hour, percent and trend, and the percent of the
    latest row before that hour (occupancy carries over hours without rows)."""
    w = Window.partitionBy("ward_id").orderBy("snapshot_hour")
    r = rolling.withColumn("_prev", F.lag("occupancy_percent").over(w))
    latest = F.max_by(
        F.struct("snapshot_hour", "occupancy_percent", "trend", "_prev"), F.col("snapshot_hour")
    )
    return r.groupBy("ward_id").agg(latest.alias("_l")).select(
        "ward_id",
        F.col("_l.snapshot_hour").alias("latest_hour"),
        F.col("_l.occupancy_percent").alias("occupancy_percent"),
        F.col("_l.trend").alias("trend"),
        F.col("_l._prev").alias("last_hour_occupancy_percent"),
    )

"""Operational questions over the gold tables: load, trends, volatility,
breaches and explanations. "Last N days" means from midnight N days before
``as_of``, with no upper bound. Every ordering ends with a key, so limits and
ranks are deterministic."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.bands import duration_tier, severity_tier
from wardflow.functions.rounding import div_round, tenths


def midnight_before(as_of: datetime, days: int) -> datetime:
    """Midnight (UTC) `days` days before the date of as_of."""
    d = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    return d - timedelta(days=days)


def busiest_ward(hourly: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """The one ward with the highest mean hourly percent (1 dp) in the last
    `days` days; ties go to the smallest name, then id."""
    since = midnight_before(as_of, days)
    h = hourly.where(F.col("occupancy_percent").isNotNull() & (F.col("snapshot_hour") >= F.lit(since)))
    per = h.groupBy("ward_id").agg(
        F.min("ward_name").alias("ward_name"), F.count("*").alias("_n"),
        F.sum(tenths("occupancy_percent")).alias("_s"),
    ).withColumn("_avg_t", div_round("_s", "_n"))
    return per.orderBy(F.col("_avg_t").desc(), F.col("ward_name").asc(), F.col("ward_id").asc()).limit(1).select(
        "ward_id", "ward_name", (F.col("_avg_t") / F.lit(10.0)).alias("avg_occupancy")
    )


def bed_availability(current_table: DataFrame) -> DataFrame:
    """Every ward's total, occupied and available beds, percent and status."""
    return current_table.select(
        "ward_id", "ward_name", "total_beds", "occupied_beds",
        (F.col("total_beds") - F.col("occupied_beds")).cast("long").alias("available_beds"),
        "occupancy_percent", "status",
    )


def breach_counts(episodes: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Per ward, breaches begun in the last `days` days and their mean length."""
    since = midnight_before(as_of, days)
    e = episodes.where(F.col("breach_start_time") >= F.lit(since))
    return e.groupBy("ward_id").agg(
        F.min("ward_name").alias("ward_name"),
        F.count("*").alias("breach_count"),
        F.sum(F.round(F.col("consecutive_hours") * 10).cast("long")).alias("_s"),
    ).select(
        "ward_id", "ward_name", "breach_count",
        (div_round("_s", "breach_count") / F.lit(10.0)).alias("avg_breach_duration_hrs"),
    )


def systemic_peak_hours(profile: DataFrame, pct: float = 85.0, min_wards: int = 2) -> DataFrame:
    """Hours of day when at least `min_wards` wards have a baseline at or above
    `pct`, with their mean baseline and names."""
    p = profile.where(F.col("baseline_avg_occupancy") >= pct)
    g = p.groupBy("hour_of_day").agg(
        F.count_distinct("ward_id").alias("wards_above_85"),
        F.count("*").alias("_n"),
        F.sum(tenths("baseline_avg_occupancy")).alias("_s"),
        F.array_join(F.array_sort(F.collect_set("ward_name")), ",").alias("affected_wards"),
    )
    return g.where(F.col("wards_above_85") >= min_wards).select(
        "hour_of_day", "wards_above_85",
        (div_round("_s", "_n") / F.lit(10.0)).alias("avg_occupancy_at_hour"),
        "affected_wards",
    )


def admissions_by_weekday(hourly: DataFrame, wards: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Per ward of the dimension and weekday (0 = Sunday) over the last `days`
    days: mean admits per hour with events (1 dp) and total admits."""
    since = midnight_before(as_of, days)
    h = hourly.where(F.col("snapshot_hour") >= F.lit(since)).join(
        wards.select("ward_id", F.col("ward_name").alias("_dim_name")), "ward_id", "inner"
    )
    return h.groupBy(
        "ward_id",
        (F.dayofweek("snapshot_hour") - 1).alias("day_num"),
        F.date_format("snapshot_hour", "EEEE").alias("day_name"),
    ).agg(
        F.min("_dim_name").alias("ward_name"),
        F.count("admits_count").alias("_n"),
        F.sum("admits_count").cast("long").alias("total_admits"),
    ).select(
        "ward_id", "ward_name", "day_num", "day_name",
        (div_round(F.col("total_admits") * 10, "_n") / F.lit(10.0)).alias("avg_hourly_admits"),
        "total_admits",
    )


def occupancy_range(daily: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Per ward over the last `days` days: highest daily peak, lowest daily
    trough, their spread and the mean daily average."""
    since = midnight_before(as_of, days).date()
    d = daily.where(F.col("report_date") >= F.lit(since))
    return d.groupBy("ward_id").agg(
        F.min("ward_name").alias("ward_name"),
        F.max("peak_occupancy_percent").alias("highest_peak"),
        F.min("min_occupancy_percent").alias("lowest_trough"),
        F.count("avg_occupancy_percent").alias("_n"),
        F.sum(tenths("avg_occupancy_percent")).alias("_s"),
    ).select(
        "ward_id", "ward_name", "highest_peak", "lowest_trough",
        ((tenths("highest_peak") - tenths("lowest_trough")) / F.lit(10.0)).alias("range_pct"),
        (div_round("_s", "_n") / F.lit(10.0)).alias("avg_daily_occ"),
    )


def resolution_times(episodes: DataFrame, as_of: datetime) -> DataFrame:
    """Per ward: resolved breaches and the mean, fastest and slowest hours from
    start to resolution (1 dp), exact to the microsecond."""
    e = episodes.where(F.col("status") == "resolved").withColumn(
        "_us",
        F.unix_micros(F.coalesce(F.col("resolved_at"), F.lit(as_of).cast("timestamp")))
        - F.unix_micros("breach_start_time"),
    )
    hour_us = 3_600_000_000
    g = e.groupBy("ward_id").agg(
        F.min("ward_name").alias("ward_name"),
        F.count("*").alias("total_breaches"),
        F.sum("_us").alias("_s"), F.min("_us").alias("_mn"), F.max("_us").alias("_mx"),
    )
    return g.select(
        "ward_id", "ward_name", "total_breaches",
        (div_round(F.col("_s") * 10, F.col("total_breaches") * hour_us) / F.lit(10.0)).alias("avg_resolution_hours"),
        (div_round(F.col("_mn") * 10, F.lit(hour_us)) / F.lit(10.0)).alias("fastest_resolution_hrs"),
        (div_round(F.col("_mx") * 10, F.lit(hour_us)) / F.lit(10.0)).alias("slowest_resolution_hrs"),
    )


def pressure_streaks(daily: DataFrame, pct: float = 70.0, min_days: int = 3) -> DataFrame:
    """Maximal runs of consecutive daily rows (a missing date does not break
    a run) with average at or above `pct`, at least `min_days` long."""
    w = Window.partitionBy("ward_id").orderBy("report_date")
    hot = F.col("avg_occupancy_percent") >= pct
    d = daily.withColumn("_i", F.row_number().over(w)).where(hot)
    d = d.withColumn("_j", F.row_number().over(w)).withColumn("_island", F.col("_i") - F.col("_j"))
    g = d.groupBy("ward_id", "_island").agg(
        F.min("ward_name").alias("ward_name"),
        F.min("report_date").alias("streak_start"),
        F.max("report_date").alias("streak_end"),
        F.count("*").alias("consecutive_days"),
        F.sum(tenths("avg_occupancy_percent")).alias("_s"),
    )
    return g.where(F.col("consecutive_days") >= min_days).select(
        "ward_id", "ward_name", "streak_start", "streak_end", "consecutive_days",
        (div_round("_s", "consecutive_days") / F.lit(10.0)).alias("avg_occ"),
    )


def volatility_rank(daily: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Wards ranked by the population deviation of daily average percent over
    the last `days` days (rank 1 = most volatile, on the unrounded value)."""
    since = midnight_before(as_of, days).date()
    d = daily.where((F.col("report_date") >= F.lit(since)) & F.col("avg_occupancy_percent").isNotNull())
    t = tenths("avg_occupancy_percent")
    g = d.groupBy("ward_id").agg(
        F.min("ward_name").alias("ward_name"), F.count("*").alias("_n"),
        F.sum(t).alias("_s"), F.sum(t * t).alias("_q"),
    )
    # population variance in tenths^2 times n^2: n*q - s^2 (exact integer)
    g = g.withColumn("_v", F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s"))
    a = F.col("_v") * 100  # (hundredths of the percent deviation)^2 * n^2
    b = F.col("_n") * F.col("_n")
    est = F.floor(F.sqrt(a.cast("double") / b.cast("double")) + F.lit(0.5)).cast("long")
    lo_ok = (2 * est - 1) * (2 * est - 1) * b <= 4 * a
    hi_ok = (2 * est + 1) * (2 * est + 1) * b <= 4 * a
    sd_h = F.when((est > 0) & ~lo_ok, est - 1).when(hi_ok, est + 1).otherwise(est)
    # rank on the unrounded deviation: compare v / n^2 exactly via a double key
    g = g.withColumn("_sd_h", sd_h).withColumn("_key", F.col("_v").cast("double") / b.cast("double"))
    rank_w = Window.orderBy(F.col("_key").desc())
    return g.select(
        "ward_id", "ward_name",
        (div_round("_s", "_n") / F.lit(10.0)).alias("mean_occ"),
        (F.col("_sd_h") / F.lit(100.0)).alias("std_dev_occ"),
        F.rank().over(rank_w).cast("int").alias("volatility_rank"),
    )


def moving_average(daily: DataFrame) -> DataFrame:
    """Per ward and day: mean of this and up to two preceding rows (1 dp) and
    the change from the previous row (null on the first)."""
    w = Window.partitionBy("ward_id").orderBy("report_date")
    t = tenths("avg_occupancy_percent")
    frame = w.rowsBetween(-2, 0)
    return daily.select(
        "ward_id", "ward_name", "report_date", "avg_occupancy_percent",
        (div_round(F.sum(t).over(frame), F.count(t).over(frame)) / F.lit(10.0)).alias("moving_avg_3d"),
        ((t - F.lag(t).over(w)) / F.lit(10.0)).alias("day_over_day_change"),
    )


def peak_percentiles(daily: DataFrame) -> DataFrame:
    """Percentile rank (x 100, 1 dp) of each daily peak within its ward, and
    its quartile by peak then date."""
    by_peak = Window.partitionBy("ward_id").orderBy("peak_occupancy_percent")
    by_peak_date = Window.partitionBy("ward_id").orderBy("peak_occupancy_percent", "report_date")
    return daily.select(
        "ward_id", "ward_name", "report_date", "peak_occupancy_percent",
        F.rank().over(by_peak).alias("_rk"),
        F.count("*").over(Window.partitionBy("ward_id")).alias("_n"),
        F.ntile(4).over(by_peak_date).alias("quartile"),
    ).select(
        "ward_id", "ward_name", "report_date", "peak_occupancy_percent",
        F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(
            div_round((F.col("_rk") - 1) * 1000, F.col("_n") - 1) / F.lit(10.0)
        ).alias("percentile_rank"),
        "quartile",
    )


def monday_week_number(d) -> F.Column:
    """Monday-based week of the year, 0..53 (days before the first Monday are
    week 0), as C's ``%W``."""
    c = F.col(d) if isinstance(d, str) else d
    weekday_mon0 = F.pmod(F.dayofweek(c) + 5, F.lit(7))  # Monday = 0
    return F.floor((F.dayofyear(c) + 6 - weekday_mon0) / 7).cast("int")


def week_over_week(daily: DataFrame) -> DataFrame:
    """Per ward, year and Monday-based week: weekly peak, mean and breach
    hours beside the previous week's of the same year."""
    d = daily.withColumn("year", F.year("report_date")).withColumn(
        "week_num", monday_week_number("report_date")
    )
    wk = d.groupBy("ward_id", "year", "week_num").agg(
        F.min("ward_name").alias("ward_name"),
        F.max("peak_occupancy_percent").alias("this_week_peak"),
        F.count("avg_occupancy_percent").alias("_n"),
        F.sum(tenths("avg_occupancy_percent")).alias("_s"),
        F.sum("sla_breach_hours").cast("long").alias("this_week_breaches"),
    ).withColumn("weekly_avg", div_round("_s", "_n") / F.lit(10.0))
    weeks = Window.partitionBy("ward_id", "year").orderBy("week_num")
    earlier = lambda c: F.when(F.lag("week_num").over(weeks) == F.col("week_num") - 1, F.lag(c).over(weeks))
    j = wk.withColumn("last_week_peak", earlier("this_week_peak")).withColumn("_lwb", earlier("this_week_breaches"))
    return j.select(
        "ward_id", "ward_name", "year", "week_num", "this_week_peak", "weekly_avg",
        "last_week_peak",
        ((tenths("this_week_peak") - tenths(F.coalesce("last_week_peak", "this_week_peak"))) / F.lit(10.0))
        .alias("peak_change"),
        "this_week_breaches",
        F.coalesce("_lwb", F.lit(0)).cast("long").alias("last_week_breaches"),
    )


def explanation_effectiveness(explanations: DataFrame) -> DataFrame:
    """Per ward and confidence: explanations, share from the text service
    (not the fallback, 1 dp), mean latency and tokens (whole numbers)."""
    g = explanations.groupBy("ward_id", "confidence").agg(
        F.min("ward_name").alias("ward_name"),
        F.count("*").alias("explanation_count"),
        F.count_if(~F.col("is_fallback")).alias("_ok"),
        F.count("is_fallback").alias("_nf"),
        F.sum("latency_ms").alias("_sl"), F.count("latency_ms").alias("_nl"),
        F.sum("tokens_used").alias("_st"), F.count("tokens_used").alias("_nt"),
    )
    return g.select(
        "ward_id", "ward_name", "confidence", "explanation_count",
        (div_round(F.col("_ok") * 1000, "_nf") / F.lit(10.0)).alias("llm_success_rate_pct"),
        div_round("_sl", "_nl").cast("double").alias("avg_latency_ms"),
        div_round("_st", "_nt").cast("double").alias("avg_tokens"),
    )


def breach_tiers(episodes: DataFrame) -> DataFrame:
    """Each breach labelled with a severity tier (by peak) and a duration tier."""
    return episodes.select(
        "ward_id", "ward_name", "breach_start_time", "peak_occupancy_percent", "consecutive_hours",
        severity_tier("peak_occupancy_percent").alias("severity_tier"),
        duration_tier("consecutive_hours").alias("duration_tier"),
    )

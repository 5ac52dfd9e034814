"""Capacity-breach, census and alert queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import breaches, census, explain, feeds, questions, serving
from wardflow.operators.breaches import EPISODE_COLUMNS
from wardflow.plans.layers import Layers
from wardflow.settings import utc


def breach_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole breach history per ward: open after two hours at 85 percent or more, resolve below 80."""
    return Layers(spark, tables_dir).episodes.select(*EPISODE_COLUMNS)


def breach_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospital-wide breach counts by status, mean duration and mean peak."""
    e = Layers(spark, tables_dir).episodes
    return e.agg(
        F.count("*").alias("total_breaches"),
        F.count_if(F.col("status") == "active").cast("long").alias("active_breaches"),
        F.count_if(F.col("status") == "resolved").cast("long").alias("resolved_breaches"),
        F.avg("consecutive_hours").alias("avg_duration_hours"),
        F.avg("peak_occupancy_percent").alias("avg_peak_percent"),
    )


def breach_stats_by_ward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ward: breach episodes, their mean duration and mean peak."""
    e = Layers(spark, tables_dir).episodes
    return e.groupBy("ward_id").agg(
        F.min("ward_name").alias("ward_name"),
        F.count("*").alias("breach_count"),
        F.avg("consecutive_hours").alias("avg_duration_hours"),
        F.avg("peak_occupancy_percent").alias("avg_peak_percent"),
    )


def breaches_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaches begun per calendar month beside the previous month's count."""
    e = Layers(spark, tables_dir).episodes
    m = e.groupBy(F.trunc("breach_start_time", "month").alias("month")).agg(F.count("*").alias("breach_count"))
    prev = m.select(F.add_months("month", 1).alias("month"), F.col("breach_count").alias("previous_count"))
    j = m.join(prev, "month", "left")
    return j.select(
        "month", "breach_count",
        F.coalesce("previous_count", F.lit(0)).cast("long").alias("previous_count"),
        (F.col("breach_count") - F.coalesce("previous_count", F.lit(0))).cast("long").alias("change"),
    )


def breach_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each breach with a severity tier by peak and a duration tier by length."""
    return questions.breach_tiers(Layers(spark, tables_dir).episodes)


def breach_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ward: breaches begun in the last 30 days and their mean duration."""
    L = Layers(spark, tables_dir)
    return questions.breach_counts(L.episodes, L.as_of)


def resolution_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ward: resolved breaches and mean, fastest and slowest hours to resolution."""
    L = Layers(spark, tables_dir)
    return questions.resolution_times(L.episodes, L.as_of)


def threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per ward currently at or above 85 percent, critical from 95."""
    L = Layers(spark, tables_dir)
    return serving.threshold_alerts(L.current_table, L.as_of)


def transfer_aware_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly occupancy where transfers move patients and the opening census counts."""
    L = Layers(spark, tables_dir)
    return census.transfer_aware_occupancy(L.silver, L.wards, L.table("opening_census"))


def patient_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's present ward and bed at the end of the data."""
    L = Layers(spark, tables_dir)
    return census.patient_census(L.silver, L.table("opening_census"))


def event_level_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After every event, its ward's transfer-aware occupancy; warning from 85, critical from 95 percent."""
    L = Layers(spark, tables_dir)
    return census.event_level_alerts(L.silver, L.wards, L.table("opening_census"))


def peak_ward_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each hour, the fullest ward."""
    return census.peak_ward_per_hour(Layers(spark, tables_dir).dense)


def ward_specific_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ward and day, hours at or above the ward's own SLA threshold."""
    L = Layers(spark, tables_dir)
    h = L.hourly.where(F.col("occupancy_percent").isNotNull())
    w = L.wards.where(F.col("sla_threshold").isNotNull()).select("ward_id", "sla_threshold")
    return h.join(w, "ward_id").groupBy("ward_id", F.to_date("snapshot_hour").alias("report_date")).agg(
        F.first("sla_threshold").alias("sla_threshold"),
        F.count("*").alias("hours"),
        F.count_if(F.col("occupancy_percent") >= F.col("sla_threshold")).cast("long").alias("breach_hours"),
    )


def rule_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based cause and outlook for each active breach."""
    L = Layers(spark, tables_dir)
    active = L.episodes.where(F.col("status") == "active")
    return explain.rule_explanations(active, L.current_table, L.baseline, L.zscores, L.as_of)


def breach_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active breach, the context document handed to the explainer."""
    L = Layers(spark, tables_dir)
    return explain.breach_context(L.episodes, L.current_table, L.baseline, L.zscores, L.hourly, L.as_of)


def extract_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confidence level of each text-service reply, read by keyword."""
    L = Layers(spark, tables_dir)
    return explain.reply_confidence(L.table("model_replies"))


def dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row dashboard payload: wards, breaches, latest anomalies and alerts."""
    L = Layers(spark, tables_dir).materialize("hourly")
    alerts = serving.threshold_alerts(L.current_table, L.as_of)
    return feeds.dashboard_summary(L.current_table, L.episodes, L.zscores, alerts)


def alert_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live alert feed: new alerts, then active breaches, at most 50, with a human age."""
    L = Layers(spark, tables_dir).materialize("hourly")
    alerts = serving.threshold_alerts(L.current_table, L.as_of)
    return feeds.alert_feed(alerts, L.episodes, L.as_of)


def alerts_since(spark: SparkSession, tables_dir: str, created_at: datetime | None = utc(2026, 1, 1),
                 ward_id: str | None = "W-00001") -> DataFrame:
    """Threshold alerts of every hour that come after a client's cursor, oldest first."""
    alerts = serving.threshold_alerts(Layers(spark, tables_dir).hourly, F.col("snapshot_hour"))
    return feeds.alerts_since(alerts, created_at, ward_id)


def ward_history(spark: SparkSession, tables_dir: str, ward_id: str = "W-00001", hours: int = 24) -> DataFrame:
    """One ward's hourly occupancy over the last hours, oldest first."""
    L = Layers(spark, tables_dir)
    return feeds.ward_history(L.hourly, ward_id, L.as_of, hours)


def history_with_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly occupancy beside its hour-of-day baseline and a ten-point band."""
    L = Layers(spark, tables_dir)
    return feeds.history_with_baseline(L.hourly, L.baseline)

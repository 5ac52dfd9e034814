"""Queries behind the serving routes: ward status and history, baselines,
breaches, anomalies and the daily report."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import feeds, reports
from wardflow.plans.layers import Layers


def ward_status(spark: SparkSession, tables_dir: str, ward_id: str | None = None) -> DataFrame:
    """Every ward's current occupancy, status and trend (or one ward's)."""
    return feeds.ward_status(Layers(spark, tables_dir).current_table, ward_id)


def ward_baseline(spark: SparkSession, tables_dir: str, ward_id: str = "W-00001") -> DataFrame:
    """One ward's hour-of-day baseline profile."""
    return feeds.ward_baseline(Layers(spark, tables_dir).baseline, ward_id)


def active_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open breaches, latest start first."""
    return feeds.active_breaches(Layers(spark, tables_dir).episodes)


def resolved_breaches(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Breaches resolved in the last `days` days."""
    L = Layers(spark, tables_dir)
    return feeds.resolved_breaches(L.episodes, L.as_of, days)


def recent_anomalies(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The latest flagged admission anomalies."""
    return feeds.recent_anomalies(Layers(spark, tables_dir).zscores, active_only=True, n=n)


def ward_event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, admissions, discharges and transfers per ward in silver."""
    return reports.ward_event_summary(Layers(spark, tables_dir).silver)


def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report document of the last full day before as_of."""
    L = Layers(spark, tables_dir)
    day = (L.as_of - timedelta(days=1)).date()
    return feeds.daily_report(L.daily, L.zscores, day, L.as_of)

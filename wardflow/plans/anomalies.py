"""Admission-anomaly queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import anomaly
from wardflow.plans.layers import Layers


def admission_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-score of each ward-hour's admits against up to 168 earlier rows of the same ward and hour of day; flagged beyond 2.5."""
    return Layers(spark, tables_dir).zscores


def admission_zscores_inclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older z-score variant over the last seven same-hour rows including the scored one (never beyond about 2.27)."""
    return anomaly.admission_zscores_inclusive(Layers(spark, tables_dir).hourly)


def anomaly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospital-wide scored ward-hours, flagged ones, their share and the mean z-score."""
    return anomaly.anomaly_totals(Layers(spark, tables_dir).zscores)


def anomalies_by_ward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ward: flagged anomalies, highest and mean z-score."""
    return anomaly.anomalies_by_ward(Layers(spark, tables_dir).zscores)


def most_anomalous_wards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ward: flagged anomalies, signed peak and mean z-score, latest anomaly time."""
    return anomaly.most_anomalous_wards(Layers(spark, tables_dir).zscores)


def anomaly_rate_by_ward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ward: share of scored ward-hours flagged, mean z-score, and a mark above 20 percent."""
    return anomaly.anomaly_rate_by_ward(Layers(spark, tables_dir).zscores)


def anomaly_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of scored ward-hours flagged, per hour of day."""
    return anomaly.anomaly_rate_by_hour(Layers(spark, tables_dir).zscores)


def zscore_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores counted in 30 equal-width bins from the smallest to the largest."""
    return anomaly.zscore_histogram(Layers(spark, tables_dir).zscores)


def anomaly_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flagged anomaly as one readable alert line."""
    return anomaly.anomaly_messages(Layers(spark, tables_dir).zscores)


def top_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 flagged anomalies with the highest signed z-score."""
    return anomaly.top_anomalies(Layers(spark, tables_dir).zscores)


def anomalies_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored and flagged ward-hours per calendar week (Monday start)."""
    return anomaly.anomalies_per_week(Layers(spark, tables_dir).zscores)

"""The operational questions, over the gold tables of a folder of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import questions
from wardflow.plans.layers import Layers


def busiest_ward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ward with the highest average hourly occupancy over the last seven days."""
    L = Layers(spark, tables_dir)
    return questions.busiest_ward(L.hourly, L.as_of)


def bed_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ward's total, occupied and available beds with percent and status."""
    return questions.bed_availability(Layers(spark, tables_dir).current_table)


def systemic_peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of day when at least two wards typically run at 85 percent or more."""
    return questions.systemic_peak_hours(Layers(spark, tables_dir).baseline)


def admissions_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ward and weekday over the last 30 days: mean admits per active hour and total."""
    L = Layers(spark, tables_dir)
    return questions.admissions_by_weekday(L.hourly, L.wards, L.as_of)


def occupancy_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ward over the last 30 days: highest peak, lowest trough, spread and mean."""
    L = Layers(spark, tables_dir)
    return questions.occupancy_range(L.daily, L.as_of)


def pressure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of at least three daily rows averaging 70 percent or more."""
    return questions.pressure_streaks(Layers(spark, tables_dir).daily)


def volatility_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wards ranked by the deviation of daily occupancy over the last 30 days."""
    L = Layers(spark, tables_dir)
    return questions.volatility_rank(L.daily, L.as_of)


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ward and day: three-row moving average and day-over-day change."""
    return questions.moving_average(Layers(spark, tables_dir).daily)


def peak_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile rank and quartile of each daily peak within its ward."""
    return questions.peak_percentiles(Layers(spark, tables_dir).daily)


def week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ward and week: peak, average and breach hours beside the previous week's."""
    return questions.week_over_week(Layers(spark, tables_dir).daily)

"""Queries over the occupancy, baseline and activity tables.

Each function takes ``(spark, tables_dir)`` -- a folder holding the source
tables -- and returns a lazy DataFrame; the reporting instant is the end of
the data period unless ``as_of`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import baseline, cleaning, occupancy, quality, reports, stays
from wardflow.plans.layers import Layers
from wardflow.sources.tables import load_wards


def ward_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flattened ward dimension."""
    return load_wards(spark, tables_dir)


def hourly_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admits, discharges and transfers per ward and clock hour."""
    return occupancy.hourly_flow(Layers(spark, tables_dir).silver)


def hourly_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative clamped occupancy, percent and status per ward-hour."""
    return Layers(spark, tables_dir).hourly


def event_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events with short names, parsed time, and marks of admissions and discharges."""
    return cleaning.event_features(Layers(spark, tables_dir).raw)


def patient_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every patient stay from admission to discharge, with its wards, transfers and length."""
    L = Layers(spark, tables_dir)
    return stays.patient_stays(L.bronze, L.table("opening_census"), L.s)


def double_booked_beds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beds that the events give to two or more patients at once."""
    L = Layers(spark, tables_dir)
    return stays.double_booked_beds(L.bronze, L.table("opening_census"), L.as_of, L.s)


def patient_flow_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ward: length of stay beside the configured one, stays per bed and readmissions."""
    return stays.patient_flow_kpis(patient_stays(spark, tables_dir), Layers(spark, tables_dir).table("wards"))


def current_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupancy per ward over all history."""
    return Layers(spark, tables_dir).current


def ward_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions, discharges and clamped net occupancy per known ward."""
    L = Layers(spark, tables_dir)
    return occupancy.ward_utilization(L.silver, L.wards)


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily average / peak / minimum occupancy and breach hours per ward."""
    return Layers(spark, tables_dir).daily


def daily_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily peak occupancy and the hour it was first reached."""
    return baseline.daily_peak_hour(Layers(spark, tables_dir).hourly)


def rolling_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling same-hour baseline with delta and trend."""
    return Layers(spark, tables_dir).rolling


def rolling_baseline_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling same-hour baseline over earlier rows only."""
    return baseline.rolling_baseline_prior(Layers(spark, tables_dir).hourly)


def baseline_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-of-day baseline as the mean of the rolling statistics."""
    return Layers(spark, tables_dir).baseline


def baseline_profile_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-of-day baseline as plain mean and sample deviation."""
    return baseline.baseline_profile_direct(Layers(spark, tables_dir).hourly)


def weekday_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline per ward, day of week and hour of day."""
    return baseline.weekday_baseline(Layers(spark, tables_dir).hourly)


def current_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest trend and previous-hour occupancy per ward."""
    return baseline.current_trend(Layers(spark, tables_dir).rolling)


def ward_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ward: events, admissions, discharges, distinct patients, first and last event."""
    return reports.ward_activity(Layers(spark, tables_dir).silver)


def patients_by_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ward name and event type: events and distinct patients."""
    return reports.patients_by_event_type(Layers(spark, tables_dir).silver)


def hourly_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and admissions per hour of day, hospital-wide."""
    return reports.hourly_distribution(Layers(spark, tables_dir).silver)


def events_by_ward_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per ward name, ward type and event type."""
    L = Layers(spark, tables_dir)
    return reports.events_by_ward_type(L.silver, L.wards)


def event_time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ward name and event type: events, first and last event time."""
    return reports.event_time_span(Layers(spark, tables_dir).silver)


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of event type, priority and age group among cleaned events, and
    of status among wards of the current table."""
    L = Layers(spark, tables_dir)
    s = L.silver
    return reports.category_share(
        [(s, "event_type"), (s, "priority"), (s, "age_group"), (L.current_table, "status")]
    )


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent diagnosis categories."""
    return reports.top_categories(Layers(spark, tables_dir).silver)


def event_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and emergency events, emergency share and the busiest hour of day."""
    return reports.event_kpis(Layers(spark, tables_dir).silver)


def icu_admission_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions to wards whose name contains ICU."""
    return reports.icu_admission_cohort(Layers(spark, tables_dir).silver)


def hospital_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: unweighted mean of ward daily averages and peaks."""
    return reports.hospital_daily_trend(Layers(spark, tables_dir).daily)


def ward_occupancy_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ward: unrounded mean and maximum hourly occupancy."""
    return reports.ward_occupancy_stats(Layers(spark, tables_dir).hourly)


def occupancy_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean occupancy by hour of day for the five wards with the most hourly rows."""
    return reports.occupancy_heatmap(Layers(spark, tables_dir).hourly)


def capacity_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospital capacity headline: wards, beds, unweighted mean and maximum occupancy, critical wards."""
    return reports.capacity_kpis(Layers(spark, tables_dir).current_table)


def hospital_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bed-weighted hospital occupancy with beds and wards under pressure."""
    return reports.hospital_occupancy(Layers(spark, tables_dir).current_table)


def occupancy_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations between occupancy, capacity and flow over hourly rows."""
    return reports.occupancy_correlations(Layers(spark, tables_dir).hourly)


def range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sanity check of current occupancy: extremes and rows out of range."""
    return quality.range_violations(Layers(spark, tables_dir).current_table)

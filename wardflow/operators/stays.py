"""Patient stays rebuilt from events, and the flow of patients through wards.

A stay ends at a discharge and starts at the patient's latest admit since the
previous discharge. All windows run within one patient.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.timeparse import parse_event_ts
from wardflow.settings import ADMIT, DEFAULT_SETTINGS, DISCHARGE, TRANSFER, Settings

READMISSION_DAYS = 30


def _hours(micros: Column) -> Column:
    """Microseconds as hours, in decimals so that rounding is exact."""
    return micros.cast("decimal(22,0)") / F.lit(3_600_000_000).cast("decimal(10,0)")


def _located_patients(bronze: DataFrame, census: DataFrame, s: Settings, *more: str) -> DataFrame:
    """Events and opening census rows with a patient, a valid type and a valid time."""
    events = bronze.select("patient_id", parse_event_ts("timestamp").alias("ts"), F.lit(1).alias("source"), "message_id", "event_type", "ward_id", *more)
    opening = census.select("patient_id", F.col("admitted_at").alias("ts"), F.lit(0).alias("source"), F.lit(None).cast("string").alias("message_id"),
                            F.lit(ADMIT).alias("event_type"), "ward_id", *more)
    return events.unionByName(opening).where((F.col("patient_id") != "") & F.col("event_type").isin(*s.event_types) & F.col("ts").isNotNull())


def double_booked_beds(bronze: DataFrame, census: DataFrame, as_of: datetime, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Beds that at least two patients hold at once: the most at one moment, for how long, and since when.

    An admit or transfer puts the patient in its bed until the patient's next event,
    or until `as_of`. Repeated lines change nothing. Arrivals and departures are summed
    for each bed and moment before they are followed through time.
    """
    order = Window.partitionBy("patient_id").orderBy("ts", "source", "message_id", "event_type", "ward_id", "bed_id")
    rows = _located_patients(bronze, census, s, "bed_id").distinct().withColumn("end", F.coalesce(F.lead("ts").over(order), F.lit(as_of).cast("timestamp")))
    held = rows.where((F.col("event_type") != DISCHARGE) & F.col("bed_id").isNotNull() & (F.col("end") > F.col("ts")))
    steps = F.inline(F.array(F.struct(F.col("ts").alias("moment"), F.lit(1).alias("step")), F.struct(F.col("end").alias("moment"), F.lit(-1).alias("step"))))
    moments = held.select("bed_id", steps).groupBy("bed_id", "moment").agg(F.sum("step").alias("step"))
    bed = Window.partitionBy("bed_id").orderBy("moment")
    patients = F.sum("step").over(bed.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    crowded = moments.withColumn("patients", patients).withColumn("until", F.lead("moment").over(bed)).where("patients > 1")
    length = F.sum((F.unix_micros("until") - F.unix_micros("moment")).cast("decimal(20,0)"))
    return crowded.groupBy("bed_id").agg(
        F.max("patients").alias("most_patients"), F.round(_hours(length), 2).cast("double").alias("double_booked_hours"),
        F.min("moment").alias("first_double_booked_at"))


def patient_stays(bronze: DataFrame, census: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per stay: when and where it began and ended, its transfers and length.

    Patients of the opening census count as admitted at their admission time.
    Events without a patient, a valid type or a valid time take no part, and
    repeated lines change nothing. A discharge without an admit since the last
    one makes no stay; a stay without a discharge is open.
    """
    rows = _located_patients(bronze, census, s).distinct()
    order = Window.partitionBy("patient_id").orderBy("ts", "source", "message_id", "event_type", "ward_id")
    is_type = lambda t: F.col("event_type") == t
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn(
        "stay", F.coalesce(F.sum(is_type(DISCHARGE).cast("int")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    admit = F.max(F.when(is_type(ADMIT), F.struct("place", "ts", "ward_id"))).over(Window.partitionBy("patient_id", "stay"))
    rows = rows.withColumn("admit", admit).where(F.col("place") >= F.col("admit.place"))
    moved = is_type(TRANSFER)
    stays = rows.groupBy("patient_id", "stay").agg(
        F.first("admit").alias("admit"),
        F.max(F.when(is_type(DISCHARGE), F.col("ts"))).alias("discharged_at"),
        F.count_distinct(F.when(moved, F.col("message_id"))).alias("transfers"),
        F.max(F.when(moved, F.struct("place", "ward_id"))).alias("last"))
    length = F.unix_micros("discharged_at") - F.unix_micros("admit.ts")
    return stays.select(
        "patient_id", F.row_number().over(Window.partitionBy("patient_id").orderBy("stay")).cast("long").alias("stay_number"),
        F.col("admit.ts").alias("admitted_at"), F.col("admit.ward_id").alias("admit_ward_id"), "discharged_at",
        F.when(F.col("last").isNotNull(), F.col("last.ward_id")).otherwise(F.col("admit.ward_id")).alias("last_ward_id"),
        "transfers", F.round(_hours(length), 2).cast("double").alias("length_of_stay_hours"))


def patient_flow_kpis(stays: DataFrame, wards: DataFrame, readmission_days: int = READMISSION_DAYS) -> DataFrame:
    """Per ward of the dimension: mean length of stay beside the configured one, stays per bed, readmissions.

    A stay belongs to the ward that admitted the patient. It counts as readmitted
    when the patient's next stay, in any ward, begins within `readmission_days` of
    its discharge. `wards` has ward_id, ward_name, total_beds and avg_length_of_stay_hours.
    """
    following = F.lead("admitted_at").over(Window.partitionBy("patient_id").orderBy("stay_number"))
    gap = F.unix_micros("following") - F.unix_micros("discharged_at")
    per_ward = (
        stays.withColumn("following", following).where(F.col("discharged_at").isNotNull()).groupBy(F.col("admit_ward_id").alias("ward_id")).agg(
            F.count("*").alias("completed"),
            F.sum((F.unix_micros("discharged_at") - F.unix_micros("admitted_at")).cast("decimal(20,0)")).alias("micros"),
            F.count_if(gap <= readmission_days * 86_400_000_000).alias("again")))
    count = F.coalesce("completed", F.lit(0)).cast("decimal(12,0)")
    again = F.coalesce("again", F.lit(0))
    ratio = lambda part, whole, places: F.round(F.try_divide(part, whole), places).cast("double")
    return wards.join(per_ward, "ward_id", "left").select(
        "ward_id", "ward_name", count.cast("long").alias("completed_stays"),
        ratio(_hours(F.col("micros")), count, 1).alias("avg_stay_hours"),
        F.col("avg_length_of_stay_hours").alias("expected_stay_hours"),
        ratio(count, F.col("total_beds").cast("decimal(10,0)"), 2).alias("stays_per_bed"),
        again.cast("long").alias("readmissions"),
        ratio((100 * again).cast("decimal(14,0)"), count, 1).alias("readmission_rate_pct"))

"""What newly landed lines change in published figures.

A new transfer or discharge changes its own ward and hour. A new admission can also
take back an earlier admission of the same patient, in any ward and however long
ago. So changes go from new lines to their patients, from these to wards, and only
those wards' hours are counted anew, from stored counts instead of events.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.cleaning import clean_events
from wardflow.operators.ingest import has_critical_fields, ingest_bronze
from wardflow.operators.occupancy import hourly_counts, located_events, occupancy_of_counts
from wardflow.settings import ADMIT, DEFAULT_SETTINGS, Settings

COUNTS = ("admits_count", "discharges_count", "transfers_count")
HOUR = ["ward_id", "snapshot_hour"]
FIGURES = {"admits_count": "admits", "discharges_count": "discharges", "transfers_count": "transfers", "occupied_beds": "occupied_beds"}


def _cleaned(lines: DataFrame, wards: DataFrame, as_of: datetime, s: Settings) -> DataFrame:
    return clean_events(ingest_bronze(lines, as_of)[0], wards, as_of, s)[0]


def count_changes(lines: DataFrame, since: datetime, wards: DataFrame, as_of: datetime, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per ward and hour, how far lines received at or after `since` move the three flow counts; hours that don't move are left out."""
    new = F.col("received_at") >= F.lit(since)
    admits = lines.where(F.col("event_type") == ADMIT)
    patients = admits.where(new & has_critical_fields()).select("patient_id").distinct()
    touched = admits.join(patients, "patient_id", "left_semi")
    others = lines.where(new & (F.col("event_type") != ADMIT))
    signed = None
    for rows, sign in ((touched.where(~new), -1), (touched, 1), (others, 1)):
        counts = hourly_counts(_cleaned(rows, wards, as_of, s)).select(*HOUR, *[(sign * F.col(c)).alias(c) for c in COUNTS])
        signed = counts if signed is None else signed.unionByName(counts)
    moved = signed.groupBy(*HOUR).agg(*[F.sum(c).alias(c) for c in COUNTS])
    return moved.where(" or ".join(f"{c} <> 0" for c in COUNTS))


def foreign_ward_names(lines: DataFrame, changed: DataFrame, wards: DataFrame, as_of: datetime, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """(ward_id, _min_name) of changed wards that the dimension lacks, from their cleaned events."""
    foreign = changed.select("ward_id").distinct().join(wards.select("ward_id"), "ward_id", "left_anti")
    there = lines.join(foreign, "ward_id", "left_semi")
    is_admit = F.col("event_type") == ADMIT
    patients = there.where(is_admit).select("patient_id").distinct()
    rows = there.where(~is_admit).unionByName(lines.where(is_admit).join(patients, "patient_id", "left_semi").select(*there.columns))
    kept = located_events(_cleaned(rows, wards, as_of, s)).join(foreign, "ward_id", "left_semi")
    return kept.groupBy("ward_id").agg(F.min("ward_name").alias("_min_name"))


def recounted_hours(hourly: DataFrame, changes: DataFrame, names: DataFrame, wards: DataFrame) -> DataFrame:
    """The hourly occupancy of all changed wards after `changes`, from their stored hourly rows."""
    stored = hourly.join(changes.select("ward_id").distinct(), "ward_id", "left_semi").select(*HOUR, *COUNTS)
    counts = stored.unionByName(changes).groupBy(*HOUR).agg(*[F.sum(c).alias(c) for c in COUNTS])
    counts = counts.where(" or ".join(f"{c} > 0" for c in COUNTS)).join(names, "ward_id", "left")
    return occupancy_of_counts(counts, wards)


def changed_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ward-hours whose counts or occupied beds differ between two hourly tables: added, removed or changed, with both figures."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*HOUR, F.lit(True).alias(f"_{name}"), *[F.col(c).alias(f"{name}_{short}") for c, short in FIGURES.items()])

    both = side(old, "old").join(side(new, "new"), HOUR, "full_outer")
    differs = F.lit(False)
    for short in FIGURES.values():
        differs = differs | ~F.col(f"old_{short}").eqNullSafe(F.col(f"new_{short}"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(differs, "changed")
    return both.withColumn("change", change).where("change is not null").select(
        *HOUR, "change", *[f"{side}_{short}" for short in FIGURES.values() for side in ("old", "new")])

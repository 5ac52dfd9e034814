"""Ward occupancy from cleaned events.

Occupancy is the running count of admits minus discharges per ward, clamped
to [0, total_beds] *after* summing. Transfers are counted (at their
destination) but do not move occupancy here; see ``census`` for the
transfer-aware variant. Events are first aggregated to ward-hours, so every
window below runs over at most one row per ward and hour, whatever the event
volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.bands import status_band
from wardflow.functions.rounding import pct_tenths
from wardflow.settings import ADMIT, DISCHARGE, TRANSFER

HOURLY_COLUMNS = [
    "ward_id", "ward_name", "snapshot_hour", "occupied_beds", "total_beds",
    "occupancy_percent", "status", "admits_count", "discharges_count", "transfers_count",
]


def _count_type(t: str):
    return F.count_if(F.col("event_type") == t).cast("long")


def located_events(silver: DataFrame) -> DataFrame:
    """Silver rows that can be placed in a ward and an hour."""
    return silver.where(F.col("ward_id").isNotNull() & F.col("event_ts").isNotNull())


def hourly_counts(silver: DataFrame) -> DataFrame:
    """Per ward and clock hour: admits, discharges, transfers (at destination)
    and the smallest ward_name seen, from located silver rows."""
    return (
        located_events(silver)
        .groupBy("ward_id", F.date_trunc("hour", "event_ts").alias("snapshot_hour"))
        .agg(
            _count_type(ADMIT).alias("admits_count"),
            _count_type(DISCHARGE).alias("discharges_count"),
            _count_type(TRANSFER).alias("transfers_count"),
            F.min("ward_name").alias("_min_name"),
        )
    )


def hourly_flow(silver: DataFrame) -> DataFrame:
    """Admit, discharge and transfer counts per ward and snapshot hour."""
    return hourly_counts(silver).select(
        "ward_id", "snapshot_hour", "admits_count", "discharges_count", "transfers_count"
    )


def capacity(wards: DataFrame) -> DataFrame:
    """ward_id -> (dimension name, total_beds). Small; joined by broadcast when
    its measured size is under the broadcast threshold, else by shuffle."""
    return wards.select("ward_id", F.col("ward_name").alias("_dim_name"), "total_beds")


def with_occupancy(df: DataFrame, net_col: str) -> DataFrame:
    """Clamp the net count to capacity; add occupied_beds, occupancy_percent
    (1 dp, half away from zero, exact) and status. Null without capacity."""
    net = F.col(net_col)
    beds = F.col("total_beds")
    occupied = F.when(beds.isNotNull(), F.least(F.greatest(net, F.lit(0)), beds)).cast("long")
    t = pct_tenths(F.col("occupied_beds"), beds)
    return (
        df.withColumn("occupied_beds", occupied)
        .withColumn("_pct_t", t)
        .withColumn("occupancy_percent", F.col("_pct_t") / F.lit(10.0))
        .withColumn("status", status_band("_pct_t"))
        .drop("_pct_t")
    )


def hourly_occupancy(silver: DataFrame, wards: DataFrame) -> DataFrame:
    """One row per ward and hour with events: flow counts, then cumulative
    occupancy clamped to capacity, percent and status band.

    A ward absent from the dimension keeps its rows, named by its smallest
    silver ward_name, with null capacity, occupancy, percent and status.
    """
    return occupancy_of_counts(hourly_counts(silver), wards)


def occupancy_of_counts(counts: DataFrame, wards: DataFrame) -> DataFrame:
    """Hourly occupancy from the flow counts of each ward and hour; `_min_name` names wards absent from the dimension."""
    ward_w = Window.partitionBy("ward_id")
    run_w = ward_w.orderBy("snapshot_hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = counts.withColumn(
        "_net", F.sum(F.col("admits_count") - F.col("discharges_count")).over(run_w)
    ).withColumn("_ward_min_name", F.min("_min_name").over(ward_w))
    joined = series.join(capacity(wards), "ward_id", "left").withColumn(
        "ward_name", F.coalesce(F.col("_dim_name"), F.col("_ward_min_name"))
    )
    return with_occupancy(joined, "_net").select(*HOURLY_COLUMNS)


def current_occupancy(silver: DataFrame, wards: DataFrame) -> DataFrame:
    """Per ward over all history: admits, discharges, occupied beds, percent and
    status. Equals the ward's last hourly_occupancy row."""
    totals = (
        located_events(silver)
        .groupBy("ward_id")
        .agg(
            _count_type(ADMIT).alias("total_admits"),
            _count_type(DISCHARGE).alias("total_discharges"),
            F.min("ward_name").alias("_min_name"),
        )
    )
    joined = totals.join(capacity(wards), "ward_id", "left").withColumn(
        "ward_name", F.coalesce(F.col("_dim_name"), F.col("_min_name"))
    ).withColumn("_net", F.col("total_admits") - F.col("total_discharges"))
    return with_occupancy(joined, "_net").select(
        "ward_id", "ward_name", "total_admits", "total_discharges", "occupied_beds",
        "total_beds", "occupancy_percent", "status",
    )


def occupancy_by_feed(silver: DataFrame, wards: DataFrame) -> DataFrame:
    """Current occupancy from events of both feeds, with the number of events that each brought to a ward."""
    counts = located_events(silver).groupBy(F.col("ward_id").alias("_ward")).agg(
        *[F.count_if(F.col("feed") == feed).cast("long").alias(f"{feed}_events") for feed in ("file", "broker")])
    current = current_occupancy(silver, wards)
    return current.join(counts, F.col("ward_id") == F.col("_ward")).select(
        "ward_id", "ward_name", "file_events", "broker_events", *[c for c in current.columns if c not in ("ward_id", "ward_name")])


def latest_occupancy(hourly: DataFrame) -> DataFrame:
    """Each ward's last hourly row: its current occupancy without another read of the events."""
    held = ["ward_name", "occupied_beds", "total_beds", "occupancy_percent", "status"]
    last = hourly.groupBy("ward_id").agg(F.max_by(F.struct(*held), "snapshot_hour").alias("_last"))
    return last.select("ward_id", *[F.col(f"_last.{c}").alias(c) for c in held])


def ward_utilization(silver: DataFrame, wards: DataFrame) -> DataFrame:
    """Per ward in the dimension: type, capacity, admits, discharges, net
    occupancy clamped to capacity and its percent, over all cleaned events
    (event time or not)."""
    totals = silver.groupBy("ward_id").agg(
        _count_type(ADMIT).alias("admits"), _count_type(DISCHARGE).alias("discharges")
    )
    dim = wards.select("ward_id", "ward_name", "ward_type", "total_beds")
    j = totals.join(dim, "ward_id", "inner")
    net = F.when(
        F.col("total_beds").isNotNull(),
        F.least(F.greatest(F.col("admits") - F.col("discharges"), F.lit(0)), F.col("total_beds")),
    ).cast("long")
    return j.withColumn("net_occupancy", net).withColumn(
        "occupancy_pct", pct_tenths(F.col("net_occupancy"), F.col("total_beds")) / F.lit(10.0)
    ).select("ward_id", "ward_name", "ward_type", "total_beds", "admits", "discharges",
             "net_occupancy", "occupancy_pct")


def dense_hourly(hourly: DataFrame) -> DataFrame:
    """Every hour from each ward's first to last snapshot with a known percent;
    an hour without a row carries the previous hour's percent.

    Columns: ward_id, ward_name, snapshot_hour, occupancy_percent, observed.
    Hours are generated per ward (bounded by the span of time), never per event.
    """
    known = hourly.where(F.col("occupancy_percent").isNotNull())
    hour = F.expr("INTERVAL 1 HOUR")
    # Each row fills the hours up to the ward's next one.
    following = F.lead("snapshot_hour").over(Window.partitionBy("ward_id").orderBy("snapshot_hour"))
    filled = known.withColumn("_last", F.coalesce(following - hour, F.col("snapshot_hour"))).withColumn(
        "_hour", F.explode(F.sequence("snapshot_hour", "_last", hour)))
    return filled.select("ward_id", "ward_name", F.col("_hour").alias("snapshot_hour"), "occupancy_percent",
                         (F.col("_hour") == F.col("snapshot_hour")).alias("observed"))

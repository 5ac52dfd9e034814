"""Descriptive reports: event activity, shares, KPIs and occupancy summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.rounding import div_round, tenths
from wardflow.settings import ADMIT, DISCHARGE, TRANSFER


def _is(t: str):
    return F.count_if(F.col("event_type") == t).cast("long")


def ward_event_summary(events: DataFrame) -> DataFrame:
    """Per ward: events, admissions, discharges and transfers."""
    return events.groupBy("ward_id").agg(
        F.count("*").alias("total_events"), _is(ADMIT).alias("admissions"),
        _is(DISCHARGE).alias("discharges"), _is(TRANSFER).alias("transfers"),
    )


def ward_activity(silver: DataFrame) -> DataFrame:
    """Per ward: events, admissions, discharges, distinct patients, first and
    last event time."""
    return silver.where(F.col("ward_id").isNotNull()).groupBy("ward_id").agg(
        F.count("*").alias("total_events"),
        _is(ADMIT).alias("admissions"),
        _is(DISCHARGE).alias("discharges"),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.min("event_ts").alias("earliest_event"),
        F.max("event_ts").alias("latest_event"),
    )


def patients_by_event_type(silver: DataFrame) -> DataFrame:
    """Per (ward_name, event_type): events and distinct patients."""
    return silver.groupBy("ward_name", "event_type").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("patient_id").alias("unique_patients"),
    )


def hourly_distribution(silver: DataFrame) -> DataFrame:
    """Events and admissions per hour of day, hospital-wide."""
    return silver.where(F.col("event_ts").isNotNull()).groupBy("event_hour").agg(
        F.count("*").alias("event_count"), _is(ADMIT).alias("admissions"),
    )


def enrich_events(events: DataFrame, wards: DataFrame) -> DataFrame:
    """Events with total_beds and ward_type of their ward (null when unknown)."""
    return events.join(wards.select("ward_id", "total_beds", "ward_type"), "ward_id", "left")


def events_by_ward_type(silver: DataFrame, wards: DataFrame) -> DataFrame:
    """Events per (ward_name, ward_type, event_type) after enrichment."""
    return enrich_events(silver, wards).groupBy("ward_name", "ward_type", "event_type").agg(
        F.count("*").alias("event_count")
    )


def event_time_span(silver: DataFrame) -> DataFrame:
    """Per (ward_name, event_type): events, first and last event time."""
    return silver.groupBy("ward_name", "event_type").agg(
        F.count("*").alias("event_count"),
        F.min("event_ts").alias("first_event"),
        F.max("event_ts").alias("last_event"),
    )


def category_share(frames: list[tuple[DataFrame, str]]) -> DataFrame:
    """Count and share (percent, unrounded) of each non-null value of each
    (table, column) given."""
    out = None
    for df, col in frames:
        c = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value")).agg(
            F.count("*").alias("value_count")
        )
        w = Window.partitionBy()  # one row per distinct value of one column
        part = c.select(
            F.lit(col).alias("column_name"), "value", "value_count",
            (F.col("value_count") * 100.0 / F.sum("value_count").over(w)).alias("share_pct"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def top_categories(silver: DataFrame, column: str = "diagnosis_category", n: int = 10) -> DataFrame:
    """The n most frequent non-null values with their rank."""
    c = silver.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("event_count"))
    order = [F.col("event_count").desc(), F.col(column).asc()]
    top = c.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), column, "event_count"
    )


def event_kpis(silver: DataFrame) -> DataFrame:
    """Total events, emergency events and share (1 dp), busiest hour of day."""
    totals = silver.agg(
        F.count("*").alias("total_events"),
        F.count_if(F.col("priority") == "emergency").cast("long").alias("emergency_events"),
    ).withColumn("_k", F.lit(1))
    per_hour = silver.where(F.col("event_hour").isNotNull()).groupBy("event_hour").agg(
        F.count("*").alias("_n")
    )
    busiest = per_hour.agg(
        F.max_by("event_hour", F.struct(F.col("_n"), -F.col("event_hour"))).alias("busiest_hour")
    ).withColumn("_k", F.lit(1))
    return totals.join(busiest, "_k").select(
        "total_events", "emergency_events",
        (div_round(F.col("emergency_events") * 1000, "total_events") / F.lit(10.0)).alias("emergency_share_pct"),
        F.col("busiest_hour").cast("int").alias("busiest_hour"),
    )


def filter_events(events: DataFrame, ward_contains: str | None = None, event_type: str | None = None,
                  priority: str | None = None) -> DataFrame:
    """Cohort selection by ward-name substring, event type and priority."""
    cond = F.lit(True)
    if ward_contains is not None:
        cond = cond & F.coalesce(F.col("ward_name").contains(ward_contains), F.lit(False))
    if event_type is not None:
        cond = cond & (F.col("event_type") == event_type)
    if priority is not None:
        cond = cond & (F.col("priority") == priority)
    return events.where(cond)


def icu_admission_cohort(silver: DataFrame) -> DataFrame:
    """Admissions to wards whose name contains 'ICU'."""
    return filter_events(silver, ward_contains="ICU", event_type=ADMIT).select(
        "message_id", "patient_id", "ward_id", "ward_name", "bed_id", "event_ts", "priority"
    )


def hospital_daily_trend(daily: DataFrame) -> DataFrame:
    """Per day: unweighted mean of ward daily averages and of ward peaks."""
    return daily.groupBy("report_date").agg(
        F.count("*").alias("wards"),
        F.avg("avg_occupancy_percent").alias("mean_avg_occupancy"),
        F.avg("peak_occupancy_percent").alias("mean_peak_occupancy"),
    )


def ward_occupancy_stats(hourly: DataFrame) -> DataFrame:
    """Per ward: unrounded mean and maximum hourly percent, and hours."""
    h = hourly.where(F.col("occupancy_percent").isNotNull())
    return h.groupBy("ward_id").agg(
        F.min("ward_name").alias("ward_name"),
        (F.sum(tenths("occupancy_percent")) / F.count("*") / F.lit(10.0)).alias("avg_occupancy"),
        F.max("occupancy_percent").alias("max_occupancy"),
        F.count("*").alias("hours"),
    )


def occupancy_heatmap(hourly: DataFrame, top: int = 5) -> DataFrame:
    """Mean percent by ward and hour of day for the `top` wards with the most
    hourly rows (ties: smaller ward_id)."""
    h = hourly.where(F.col("occupancy_percent").isNotNull())
    picked = h.groupBy("ward_id").agg(F.count("*").alias("_n")).orderBy(
        F.col("_n").desc(), F.col("ward_id").asc()
    ).limit(top).select("ward_id")
    return h.join(picked, "ward_id", "left_semi").groupBy(
        "ward_id", F.hour("snapshot_hour").alias("hour_of_day")
    ).agg(
        F.min("ward_name").alias("ward_name"),
        (F.sum(tenths("occupancy_percent")) / F.count("*") / F.lit(10.0)).alias("mean_occupancy"),
        F.count("*").alias("hours"),
    ).select("ward_id", "ward_name", "hour_of_day", "mean_occupancy", "hours")


def capacity_kpis(current: DataFrame) -> DataFrame:
    """Wards, beds, unweighted mean (1 dp) and max percent, critical wards."""
    pct = F.col("occupancy_percent")
    crit = F.col("status") == "critical"
    return current.agg(
        F.count("*").alias("total_wards"),
        F.sum("total_beds").cast("long").alias("total_beds"),
        F.sum(tenths(pct)).alias("_s"), F.count(pct).alias("_n"),
        F.max(pct).alias("max_occupancy"),
        F.count_if(crit).cast("long").alias("critical_wards"),
        F.array_join(F.array_sort(F.collect_list(F.when(crit, F.col("ward_name")))), ", ")
        .alias("critical_ward_names"),
    ).select(
        "total_wards", "total_beds",
        (div_round("_s", "_n") / F.lit(10.0)).alias("avg_occupancy"),
        "max_occupancy", "critical_wards", "critical_ward_names",
    )


def hospital_occupancy(current: DataFrame) -> DataFrame:
    """Bed-weighted occupancy (whole percent), beds and wards under pressure."""
    c = current.where(F.col("total_beds").isNotNull())
    g = c.agg(
        F.sum("total_beds").cast("long").alias("total_beds"),
        F.sum("occupied_beds").cast("long").alias("occupied_beds"),
        F.count_if(F.col("status").isin("warning", "critical")).cast("long").alias("wards_under_pressure"),
    )
    return g.select(
        "total_beds", "occupied_beds",
        (F.col("total_beds") - F.col("occupied_beds")).alias("available_beds"),
        div_round(F.col("occupied_beds") * 100, "total_beds").cast("double").alias("occupancy_pct"),
        "wards_under_pressure",
    )


def occupancy_correlations(hourly: DataFrame) -> DataFrame:
    """5 x 5 Pearson correlations over hourly rows with a known percent; null
    when either variable has zero variance."""
    names = ["occupied_beds", "total_beds", "occupancy_percent", "admits_count", "discharges_count"]
    h = hourly.where(F.col("occupancy_percent").isNotNull())
    aggs = [F.count("*").alias("_n")]
    for a in names:
        aggs.append(F.stddev_pop(F.col(a).cast("double")).alias(f"sd_{a}"))
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs.append(F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"cv_{a}__{b}"))
    g = h.agg(*aggs)
    pairs = []
    for a in names:
        for b in names:
            x, y = (a, b) if names.index(a) <= names.index(b) else (b, a)
            den = F.col(f"sd_{a}") * F.col(f"sd_{b}")
            corr = F.when(den > 0, F.col(f"cv_{x}__{y}") / den)
            if a == b:
                corr = F.when(den > 0, F.lit(1.0))
            pairs.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), corr.alias("correlation")))
    return g.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")

"""Admission anomalies: z-scores of hourly admits against the same hour of
day on earlier days, and the reports built on them.

Rounded statistics are computed from integer sums, so the reported numbers
and the flag (which applies to the rounded z) do not depend on summation
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.rounding import div_round, sample_std_rounded
from wardflow.settings import DEFAULT_SETTINGS, Settings

ZSCORE_COLUMNS = [
    "ward_id", "ward_name", "detection_time", "hour_of_day", "z_score", "is_anomaly",
    "baseline_mean", "baseline_std", "current_count", "threshold_used",
]


def _slot(lo: int, hi: int):
    return (
        Window.partitionBy("ward_id", "hour_of_day")
        .orderBy("snapshot_hour")
        .rowsBetween(lo, hi)
    )


def admission_zscores(hourly: DataFrame, threshold: float | None = None, rows: int | None = None,
                      s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Score each ward-hour's admits against up to `rows` earlier rows of its
    slot (not the row itself).

    baseline_mean and the sample deviation are rounded to 2 dp first; a null or
    zero deviation becomes 1; z is rounded to 3 dp and flagged when
    |z| > threshold. A slot's first row has null statistics and flag.
    """
    threshold = s.z_threshold if threshold is None else threshold
    rows = s.baseline_rows if rows is None else rows
    w = _slot(-rows, -1)
    c = F.col("admits_count").cast("long")
    h = (
        hourly.withColumn("hour_of_day", F.hour("snapshot_hour"))
        .withColumn("_n", F.count(c).over(w))
        .withColumn("_s", F.sum(c).over(w))
        .withColumn("_q", F.sum(c * c).over(w))
        .withColumn("_m", div_round(F.col("_s") * 100, "_n"))  # hundredths
        .withColumn("_sd", sample_std_rounded("_n", "_s", "_q", 100))  # hundredths
        .withColumn("_sd_eff", F.when(F.col("_n") > 0, F.coalesce(F.nullif(F.col("_sd"), F.lit(0)), F.lit(100))))
        .withColumn("_z", div_round((c * 100 - F.col("_m")) * 1000, "_sd_eff"))  # thousandths
    )
    limit = int(round(threshold * 1000))
    return h.select(
        "ward_id", "ward_name",
        F.col("snapshot_hour").alias("detection_time"),
        "hour_of_day",
        (F.col("_z") / F.lit(1000.0)).alias("z_score"),
        (F.abs(F.col("_z")) > limit).alias("is_anomaly"),
        (F.col("_m") / F.lit(100.0)).alias("baseline_mean"),
        (F.col("_sd_eff") / F.lit(100.0)).alias("baseline_std"),
        c.alias("current_count"),
        F.lit(float(threshold)).alias("threshold_used"),
    )


def admission_zscores_inclusive(hourly: DataFrame, threshold: float | None = None,
                                rows: int | None = None,
                                s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Older variant: admits against the row and up to rows-1 preceding rows of
    its slot. Slots with fewer than 3 rows and each slot's first row are
    dropped; zero deviation gives z = 0; the flag uses the unrounded z.

    Including the scored value in a sample of n <= 7 bounds |z| by
    (n - 1) / sqrt(n), about 2.27, so this variant never flags at 2.5.
    """
    threshold = s.z_threshold if threshold is None else threshold
    rows = s.inclusive_rows if rows is None else rows
    w = _slot(-(rows - 1), 0)
    slot_all = Window.partitionBy("ward_id", "hour_of_day")
    slot_order = Window.partitionBy("ward_id", "hour_of_day").orderBy("snapshot_hour")
    c = F.col("admits_count").cast("long")
    h = (
        hourly.withColumn("hour_of_day", F.hour("snapshot_hour"))
        .withColumn("_slot_n", F.count("*").over(slot_all))
        .withColumn("_pos", F.row_number().over(slot_order))
        .withColumn("_n", F.count(c).over(w))
        .withColumn("_s", F.sum(c).over(w))
        .withColumn("_q", F.sum(c * c).over(w))
        .where((F.col("_slot_n") >= 3) & (F.col("_pos") > 1))
    )
    mean = F.col("_s") / F.col("_n")
    var = (F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")) / (F.col("_n") * (F.col("_n") - 1))
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    z = F.when(sd == 0, F.lit(0.0)).otherwise((c - mean) / sd)
    h = h.withColumn("_zr", z)
    return h.select(
        "ward_id", "ward_name",
        F.col("snapshot_hour").alias("detection_time"),
        "hour_of_day",
        F.round("_zr", 3).alias("z_score"),
        (F.abs(F.col("_zr")) > threshold).alias("is_anomaly"),
        (div_round(F.col("_s") * 100, "_n") / F.lit(100.0)).alias("baseline_mean"),
        (sample_std_rounded("_n", "_s", "_q", 100) / F.lit(100.0)).alias("baseline_std"),
        c.alias("current_count"),
        F.lit(float(threshold)).alias("threshold_used"),
    )


def _z_thousandths():
    return F.round(F.col("z_score") * 1000).cast("long")


def anomaly_totals(z: DataFrame) -> DataFrame:
    """Scored rows, flagged rows, flagged share (2 dp) and mean z (3 dp)."""
    scored = z.where(F.col("z_score").isNotNull())
    return scored.agg(
        F.count("*").alias("total_checks"),
        F.count_if(F.col("is_anomaly")).cast("long").alias("anomalies"),
        F.sum(_z_thousandths()).alias("_sz"),
    ).select(
        "total_checks", "anomalies",
        (div_round(F.col("anomalies") * 10000, "total_checks") / F.lit(100.0)).alias("anomaly_pct"),
        (div_round("_sz", "total_checks") / F.lit(1000.0)).alias("mean_z_score"),
    )


def anomalies_by_ward(z: DataFrame) -> DataFrame:
    """Flagged rows per ward: count, highest signed z, mean z (2 dp)."""
    f = z.where(F.col("is_anomaly"))
    return f.groupBy("ward_id").agg(
        F.min("ward_name").alias("ward_name"),
        F.count("*").alias("anomaly_count"),
        F.max("z_score").alias("max_z_score"),
        F.sum(_z_thousandths()).alias("_sz"),
    ).select(
        "ward_id", "ward_name", "anomaly_count", "max_z_score",
        (div_round("_sz", F.col("anomaly_count") * 10) / F.lit(100.0)).alias("avg_z_score"),
    )


def most_anomalous_wards(z: DataFrame) -> DataFrame:
    """Flagged rows per ward: count, signed peak z (2 dp), mean z (2 dp) and
    the latest anomaly time."""
    f = z.where(F.col("is_anomaly"))
    return f.groupBy("ward_id").agg(
        F.min("ward_name").alias("ward_name"),
        F.count("*").alias("total_anomalies"),
        F.max(_z_thousandths()).alias("_mz"),
        F.sum(_z_thousandths()).alias("_sz"),
        F.max("detection_time").alias("last_anomaly"),
    ).select(
        "ward_id", "ward_name", "total_anomalies",
        (div_round("_mz", F.lit(10)) / F.lit(100.0)).alias("peak_z_score"),
        (div_round("_sz", F.col("total_anomalies") * 10) / F.lit(100.0)).alias("avg_z_score"),
        "last_anomaly",
    )


def anomaly_rate_by_ward(z: DataFrame, high_pct: float = 20.0) -> DataFrame:
    """Per ward: flagged and scored rows, mean z (2 dp), rate (1 dp) and a
    mark for wards above `high_pct` percent."""
    scored = z.where(F.col("z_score").isNotNull())
    return scored.groupBy("ward_id").agg(
        F.min("ward_name").alias("ward_name"),
        F.count_if(F.col("is_anomaly")).cast("long").alias("flagged"),
        F.count("*").alias("total"),
        F.sum(_z_thousandths()).alias("_sz"),
    ).withColumn("anomaly_rate", div_round(F.col("flagged") * 1000, "total") / F.lit(10.0)).select(
        "ward_id", "ward_name", "flagged", "total",
        (div_round("_sz", F.col("total") * 10) / F.lit(100.0)).alias("mean_z_score"),
        "anomaly_rate",
        (F.col("anomaly_rate") > high_pct).alias("high_rate"),
    )


def anomaly_rate_by_hour(z: DataFrame) -> DataFrame:
    """Per hour of day: scored rows, flagged rows and their ratio."""
    return z.where(F.col("is_anomaly").isNotNull()).groupBy("hour_of_day").agg(
        F.count("*").alias("checks"),
        F.count_if(F.col("is_anomaly")).cast("long").alias("flagged"),
    ).withColumn("anomaly_rate", F.col("flagged") / F.col("checks"))


def zscore_histogram(z: DataFrame, bins: int = 30) -> DataFrame:
    """Counts of non-null z in `bins` equal-width bins from min to max; the
    last bin is closed. Every bin is returned, empty ones with 0.

    The global minimum and maximum form a one-row table, joined to the values
    on a constant key; being a global aggregate it is one row by construction.
    """
    vals = z.where(F.col("z_score").isNotNull()).select("z_score")
    stats = vals.agg(F.min("z_score").alias("lo"), F.max("z_score").alias("hi")).withColumn(
        "width", (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    ).withColumn("_k", F.lit(1))
    lo, width = F.col("lo"), F.col("width")
    b0 = F.floor((F.col("z_score") - lo) / width).cast("int") + 1
    binned = (
        vals.withColumn("_k", F.lit(1))
        .join(F.broadcast(stats), "_k")
        .withColumn("_b0", F.when(width == 0, F.lit(1)).otherwise(b0))
        .withColumn(
            "_b1",
            F.when((width > 0) & (F.col("z_score") < lo + (F.col("_b0") - 1) * width), F.col("_b0") - 1)
            .when((width > 0) & (F.col("z_score") >= lo + F.col("_b0") * width), F.col("_b0") + 1)
            .otherwise(F.col("_b0")),
        )
        .withColumn("bin", F.least(F.greatest(F.col("_b1"), F.lit(1)), F.lit(bins)))
        .groupBy("bin").agg(F.count("*").alias("row_count"))
    )
    grid = stats.select(
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "width"
    ).select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_high"),
    )
    return grid.join(binned, "bin", "left").select(
        "bin", "bin_low", "bin_high", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


def anomaly_messages(z: DataFrame) -> DataFrame:
    """One readable alert line per flagged row, e.g.
    ``[HIGH] ICU 3B @ hour 07: z=+3.12 (count=9 vs baseline=2.3 +/- 2.2)``."""
    f = z.where(F.col("is_anomaly"))
    z2 = div_round(_z_thousandths(), F.lit(10)) / F.lit(100.0)
    m1 = div_round(F.round(F.col("baseline_mean") * 100).cast("long"), F.lit(10)) / F.lit(10.0)
    s1 = div_round(F.round(F.col("baseline_std") * 100).cast("long"), F.lit(10)) / F.lit(10.0)
    direction = F.when(F.col("z_score") > 0, "HIGH").otherwise("LOW")
    msg = F.format_string(
        "[%s] %s @ hour %02d: z=%+.2f (count=%d vs baseline=%.1f +/- %.1f)",
        direction, F.col("ward_name"), F.col("hour_of_day"), z2, F.col("current_count"), m1, s1,
    )
    return f.select("ward_id", "detection_time", direction.alias("direction"), msg.alias("message"))


def top_anomalies(z: DataFrame, n: int = 20) -> DataFrame:
    """The n flagged rows with the highest signed z (then latest, then ward)."""
    top = (
        z.where(F.col("is_anomaly"))
        .orderBy(F.col("z_score").desc(), F.col("detection_time").desc(), F.col("ward_id").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col("z_score").desc(), F.col("detection_time").desc(), F.col("ward_id").asc())
    return top.select(
        F.row_number().over(w).alias("rank"),
        "ward_id", "ward_name", "detection_time", "z_score", "current_count",
        "baseline_mean", "baseline_std",
    )


def anomalies_per_week(z: DataFrame) -> DataFrame:
    """Scored and flagged rows per calendar week (weeks start on Monday)."""
    return z.where(F.col("z_score").isNotNull()).groupBy(
        F.to_date(F.date_trunc("week", "detection_time")).alias("week_start")
    ).agg(
        F.count("*").alias("checks"),
        F.count_if(F.col("is_anomaly")).cast("long").alias("anomalies"),
    )

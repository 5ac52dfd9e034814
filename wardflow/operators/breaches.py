"""Capacity breaches.

A breach opens once a ward has spent `breach_min_hours` consecutive hours at
or above `breach_pct` and resolves at the first hour below `resolve_pct`
(hysteresis: dipping between the two thresholds neither resolves an open
breach nor extends the run).

``breach_episodes`` derives the whole history in one pass over the dense
hourly series using running counts over windows, no sequential loop:

* segment = number of earlier hours below resolve_pct; a segment ends with
  (and includes) the hour that resolves it, so it holds at most one episode;
* run = length of the current run of hours at or above breach_pct;
* a segment whose longest run reaches the minimum is an episode.

The scheduled monitor (``detect_breaches``, ``upsert_breaches``,
``resolve_breaches``, ``breach_alerts``) applies the same rules to a trailing
look-back at a given instant, as a job polling every few minutes would.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.rounding import pct_tenths, tenths
from wardflow.operators.occupancy import dense_hourly, located_events
from wardflow.settings import ADMIT, DEFAULT_SETTINGS, TRANSFER, Settings

EPISODE_COLUMNS = [
    "breach_id", "ward_id", "ward_name", "breach_start_time", "breach_end_time",
    "consecutive_hours", "peak_occupancy_percent", "current_occupancy_percent", "status",
    "resolved_at",
]


def breach_episodes_from_dense(dense: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Episodes from a dense, gap-free hourly series (see module docstring)."""
    hi_t, lo_t = round(s.breach_pct * 10), round(s.resolve_pct * 10)
    ward = Window.partitionBy("ward_id").orderBy("snapshot_hour")
    before = ward.rowsBetween(Window.unboundedPreceding, -1)
    upto = ward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = (
        dense.withColumn("_t", tenths("occupancy_percent"))
        .withColumn("_below", (F.col("_t") < lo_t).cast("int"))
        .withColumn("_high", (F.col("_t") >= hi_t).cast("int"))
        .withColumn("_seg", F.coalesce(F.sum("_below").over(before), F.lit(0)))
        .withColumn("_grp", F.sum(1 - F.col("_high")).over(upto))
    )
    run_w = Window.partitionBy("ward_id", "_grp").orderBy("snapshot_hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    d = d.withColumn("_run", F.sum("_high").over(run_w))
    m = s.breach_min_hours
    in_breach = F.col("_run") >= m
    seg = d.groupBy("ward_id", "_seg").agg(
        F.min("ward_name").alias("ward_name"),
        F.max("_run").alias("_max_run"),
        F.min(F.when(in_breach, F.col("snapshot_hour"))).alias("breach_start_time"),
        F.max("occupancy_percent").alias("peak_occupancy_percent"),
        F.max_by(F.when(in_breach, F.col("occupancy_percent")),
                 F.when(in_breach, F.col("snapshot_hour"))).alias("current_occupancy_percent"),
        F.max_by(F.col("_below"), F.col("snapshot_hour")).alias("_ends_below"),
        F.max("snapshot_hour").alias("_last_hour"),
    )
    ep = seg.where(F.col("_max_run") >= m)
    resolved = F.col("_ends_below") == 1
    end = F.when(resolved, F.col("_last_hour"))
    return ep.select(
        F.xxhash64("ward_id", "breach_start_time").alias("breach_id"),
        "ward_id", "ward_name", "breach_start_time",
        end.alias("breach_end_time"),
        F.col("_max_run").cast("double").alias("consecutive_hours"),
        "peak_occupancy_percent", "current_occupancy_percent",
        F.when(resolved, "resolved").otherwise("active").alias("status"),
        end.alias("resolved_at"),
    )


def breach_episodes(hourly: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The whole open / resolve history per ward from hourly occupancy."""
    return breach_episodes_from_dense(dense_hourly(hourly), s)


def detect_breaches(hourly: DataFrame, as_of: datetime, lookback_hours: int = 2,
                    s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Trailing runs at or above breach_pct among hourly rows since
    as_of - lookback_hours: per ward, the rows after its last row below the
    threshold; reported when at least breach_min_hours long, with length,
    peak and latest percent."""
    hi_t = round(s.breach_pct * 10)
    since = as_of - timedelta(hours=lookback_hours)
    recent = hourly.where(
        (F.col("snapshot_hour") >= F.lit(since)) & (F.col("snapshot_hour") <= F.lit(as_of))
        & F.col("occupancy_percent").isNotNull()
    ).withColumn("_t", tenths("occupancy_percent"))
    w = Window.partitionBy("ward_id")
    r = recent.withColumn(
        "_last_low", F.max(F.when(F.col("_t") < hi_t, F.col("snapshot_hour"))).over(w)
    ).where(F.col("_last_low").isNull() | (F.col("snapshot_hour") > F.col("_last_low")))
    return r.groupBy("ward_id").agg(
        F.min("ward_name").alias("ward_name"),
        F.count("*").alias("consecutive_hours"),
        F.max("occupancy_percent").alias("peak_occupancy_percent"),
        F.max_by("occupancy_percent", "snapshot_hour").alias("current_occupancy_percent"),
    ).where(F.col("consecutive_hours") >= s.breach_min_hours).withColumn(
        "consecutive_hours", F.col("consecutive_hours").cast("double")
    )


def upsert_breaches(breaches: DataFrame, detected: DataFrame, as_of: datetime) -> DataFrame:
    """Open or update breaches from a detection run: a ward with an active
    breach gets the current percent, and the longer run and higher peak of the
    two, as a detection sees only its look-back; any other detected ward opens
    a breach starting at as_of. Resolved rows are kept."""
    active = breaches.where(F.col("status") == "active")
    others = breaches.where(F.col("status") != "active")
    d = detected.select(
        "ward_id", F.col("ward_name").alias("_d_name"),
        F.col("consecutive_hours").alias("_d_hours"),
        F.col("peak_occupancy_percent").alias("_d_peak"),
        F.col("current_occupancy_percent").alias("_d_cur"),
    )
    j = active.join(d, "ward_id", "full_outer")
    new_start = F.coalesce(F.col("breach_start_time"), F.lit(as_of).cast("timestamp"))
    out = j.select(
        F.coalesce(F.col("breach_id"), F.xxhash64(F.col("ward_id"), new_start)).alias("breach_id"),
        "ward_id",
        F.coalesce("ward_name", "_d_name").alias("ward_name"),
        new_start.alias("breach_start_time"),
        F.col("breach_end_time"),
        F.greatest("_d_hours", "consecutive_hours").alias("consecutive_hours"),
        F.greatest("_d_peak", "peak_occupancy_percent").alias("peak_occupancy_percent"),
        F.coalesce("_d_cur", "current_occupancy_percent").alias("current_occupancy_percent"),
        F.lit("active").alias("status"),
        F.col("resolved_at"),
    )
    return others.select(*EPISODE_COLUMNS).unionByName(out.select(*EPISODE_COLUMNS))


def resolve_breaches(breaches: DataFrame, current: DataFrame, as_of: datetime,
                     s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Resolve active breaches whose ward is now below resolve_pct; a ward
    without a current row is left unchanged."""
    lo_t = round(s.resolve_pct * 10)
    cur = current.select("ward_id", tenths("occupancy_percent").alias("_now_t"))
    j = breaches.join(cur, "ward_id", "left")
    hit = (F.col("status") == "active") & (F.col("_now_t") < lo_t)
    ts = F.lit(as_of).cast("timestamp")
    return j.select(
        "breach_id", "ward_id", "ward_name", "breach_start_time",
        F.when(hit, ts).otherwise(F.col("breach_end_time")).alias("breach_end_time"),
        "consecutive_hours", "peak_occupancy_percent", "current_occupancy_percent",
        F.when(hit, "resolved").otherwise(F.col("status")).alias("status"),
        F.when(hit, ts).otherwise(F.col("resolved_at")).alias("resolved_at"),
    )


def monitor_passes(dense: DataFrame, as_of: datetime, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """What the breach monitor sees of each ward at every quarter hour up to `as_of`, while it has readings.

    `dense` is the dense hourly series; an hour is read when it ends, and a pass looks
    back two hours. Returns ward_id, ward_name, `stretch` (from after a reading below
    the resolve threshold to the next one), pass_time, reading_time, run_hours (the unbroken
    run at or above the breach threshold), peak and latest percent.
    """
    ward = Window.partitionBy("ward_id").orderBy("reading_time")
    percent, hi = F.col("occupancy_percent"), round(s.breach_pct * 10)
    read = dense.select("ward_id", "ward_name", (F.col("snapshot_hour") + F.expr("interval 1 hour")).alias("reading_time"), "occupancy_percent")
    read = read.where(F.col("reading_time") <= F.lit(as_of))
    low = F.when(tenths("occupancy_percent") < round(s.resolve_pct * 10), 1).otherwise(0)
    read = (read.withColumn("stretch", F.coalesce(F.sum(low).over(ward.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("_before", F.lag(percent, 1).over(ward)).withColumn("_first", F.lag(percent, 2).over(ward))
            # A ward's last reading is still there an hour later.
            .withColumn("_last_pass", F.when(F.lead("reading_time").over(ward).isNull(), 4).otherwise(3)))
    passes = read.withColumn("_quarter", F.explode(F.sequence(F.lit(0), "_last_pass"))).withColumn(
        "pass_time", F.col("reading_time") + F.make_interval(mins=F.col("_quarter") * 15)).where(F.col("pass_time") <= F.lit(as_of))
    high = lambda c: F.coalesce(tenths(c) >= hi, F.lit(False))
    # Only a pass on the hour looks back on three readings.
    run = (F.when(~high("occupancy_percent"), 0).when(~high("_before"), 1)
           .when((F.col("_quarter") > 0) | ~high("_first"), 2).otherwise(3))
    peak = F.greatest(percent, F.when(F.col("_run") > 1, F.col("_before")), F.when(F.col("_run") > 2, F.col("_first")))
    return passes.withColumn("_run", run).select(
        "ward_id", "ward_name", "stretch", "pass_time", "reading_time", F.col("_run").cast("double").alias("consecutive_hours"),
        peak.alias("peak_occupancy_percent"), percent.alias("current_occupancy_percent"))


def replayed_breaches(passes: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The breaches that the monitor would have kept: opened by a stretch's first detection, overwritten by
    each later one, resolved by the first reading below the resolve threshold."""
    detected = F.col("consecutive_hours") >= s.breach_min_hours
    figures = F.struct("consecutive_hours", "peak_occupancy_percent", "current_occupancy_percent")
    low = tenths("current_occupancy_percent") < round(s.resolve_pct * 10)
    found = passes.groupBy("ward_id", "ward_name", "stretch").agg(
        F.min(F.when(detected, F.col("pass_time"))).alias("breach_start_time"),
        F.max_by(figures, F.when(detected, F.col("pass_time"))).alias("_last"),
        F.min(F.when(low, F.col("pass_time"))).alias("resolved_at"),
        F.count_if(detected).cast("long").alias("alerts"))
    return found.where("alerts > 0").select(
        "ward_id", "ward_name", "breach_start_time", "_last.*", F.when(F.col("resolved_at").isNull(), "active").otherwise("resolved").alias("status"),
        "resolved_at", "alerts")


REGISTER_KEYS = ["ward_id", "breach_start_time"]


def register_rows(episodes: DataFrame, explanations: DataFrame | None, registered: DataFrame | None) -> DataFrame:
    """Breach register rows of `episodes`. The monitor owns all columns but two: an explanation and
    its confidence stay as registered, and only a breach without them takes those of `explanations`."""
    rows = episodes.drop("breach_id").withColumn(
        "resolution_note", F.when(F.col("status") == "resolved", "Occupancy dropped below 80%"))
    told = F.lit(None).cast("struct<llm_explanation:string,llm_confidence:string>")
    for i, known in enumerate((registered, explanations)):
        if known is not None:
            own = known.where("llm_explanation is not null").select(*REGISTER_KEYS, F.struct("llm_explanation", "llm_confidence").alias(f"_told_{i}"))
            rows, told = rows.join(own, REGISTER_KEYS, "left"), F.coalesce(told, F.col(f"_told_{i}"))
    return rows.withColumn("_told", told).select(
        "ward_id", "ward_name", "breach_start_time", "breach_end_time", "consecutive_hours", "peak_occupancy_percent",
        "current_occupancy_percent", "status", "resolved_at", "_told.*", "resolution_note")


def breach_alerts(detected: DataFrame, as_of: datetime | Column, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One alert per detected breach on every run: '{ward}: {n}h above 85%
    (peak {peak}%)', critical when the latest percent is critical."""
    return detected.select(
        "ward_id", "ward_name",
        F.lit("sla_breach").alias("alert_type"),
        F.format_string("%s: %dh above %d%% (peak %.1f%%)", F.col("ward_name"),
                        F.col("consecutive_hours").cast("long"), F.lit(int(s.breach_pct)),
                        F.col("peak_occupancy_percent")).alias("message"),
        F.when(F.col("current_occupancy_percent") >= s.critical_pct, "critical")
        .otherwise("warning").alias("severity"),
        F.col("current_occupancy_percent").alias("occupancy_percent"),
        F.lit(False).alias("acknowledged"),
        F.lit(as_of).cast("timestamp").alias("created_at"),
    )


def breach_causes(episodes: DataFrame, silver: DataFrame) -> DataFrame:
    """Admissions by priority and transfers in while each breach was open, beside the ward's usual emergency share.

    Breaches begin and end on the hour, so events are first counted by hour. Hours and
    breaches then meet in days, which keeps a busy ward's long history out of one task.
    """
    admit, priority = F.col("event_type") == ADMIT, F.coalesce("priority", F.lit(""))
    kinds = {"emergency_admits": admit & (priority == "emergency"), "elective_admits": admit & (priority == "elective"),
             "other_admits": admit & ~priority.isin("emergency", "elective"), "transfers_in": F.col("event_type") == TRANSFER}
    hours = located_events(silver).groupBy("ward_id", F.date_trunc("hour", "event_ts").alias("_hour")).agg(
        *[F.count_if(kind).cast("long").alias(name) for name, kind in kinds.items()])
    admits = F.col("emergency_admits") + F.col("elective_admits") + F.col("other_admits")
    last = F.coalesce("resolved_at", F.lit("9999-12-31").cast("timestamp"))
    keys = ["ward_id", "breach_start_time"]
    # An open breach has a day for each day with events from its start on.
    days = hours.select("ward_id", F.to_date("_hour").alias("_day")).distinct()
    open_days = episodes.select(*keys, last.alias("_end")).join(days, "ward_id").where(
        (F.col("_day") >= F.to_date("breach_start_time")) & (F.col("_day") <= F.to_date("_end")))
    during = open_days.join(hours.withColumn("_day", F.to_date("_hour")), ["ward_id", "_day"]).where(
        (F.col("_hour") >= F.col("breach_start_time")) & (F.col("_hour") < F.col("_end")))
    counts = during.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in kinds])
    share = lambda emergency, whole: pct_tenths(emergency, whole) / F.lit(10.0)
    usual = hours.groupBy("ward_id").agg(F.sum("emergency_admits").alias("_e"), F.sum(admits).alias("_all")).select(
        "ward_id", share("_e", "_all").alias("usual_emergency_share_pct"))
    found = episodes.select("ward_id", "ward_name", "breach_start_time", "resolved_at").join(counts, keys, "left").fillna(0, list(kinds))
    return found.join(usual, "ward_id", "left").select(
        "ward_id", "ward_name", "breach_start_time", "resolved_at", *kinds, share(F.col("emergency_admits"), admits).alias("emergency_share_pct"),
        "usual_emergency_share_pct")

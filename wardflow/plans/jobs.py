"""Batch jobs that write the layers and serving tables.

Each ``run_*`` function takes its inputs and output folders as arguments,
writes, and returns what later steps need. Writes go to new locations or
replace whole outputs, so re-running a job over the same input leaves its
outputs unchanged. The query functions in this module run a job into a fresh
folder under the session's shared checkpoint folder and return what it wrote,
read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import anomaly, baseline, breaches, cleaning, explain, ingest, occupancy, quality, serving
from wardflow.operators.upkeep import (
    SchemaMismatch, check_schema, cluster_by_ward_time, load_history, merge_corrections, number_batches, retention_split, retention_summary)
from wardflow.plans.layers import Layers
from wardflow.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from wardflow.session import new_run_dir
from wardflow.sources.files import BY_DATE, read_events, read_files, read_layer, stored_table, write_events, write_gold, writing_tasks
from wardflow.sources.messages import encode_messages
from wardflow.settings import DEFAULT_SETTINGS, Settings


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read a written bronze layer with its fixed schema."""
    return read_events(spark, path, BRONZE_SCHEMA).select(*BRONZE_COLUMNS)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read a written silver layer with its fixed schema."""
    return read_events(spark, path, SILVER_SCHEMA).select(*SILVER_COLUMNS)


# -- bronze ---------------------------------------------------------------

def run_bronze_ingest(raw: DataFrame, bronze_path: str, dead_path: str, as_of: datetime) -> DataFrame:
    """Landing rows -> bronze (partitioned by event_date and ward_id) and the
    dead letter. A full rebuild over the given landing input: both outputs
    are replaced, so a re-run leaves them unchanged. Returns the
    verify_bronze figures of what was written."""
    bronze, dead = ingest.ingest_bronze(raw, as_of)
    write_events(bronze, bronze_path, mode="overwrite")
    dead.write.mode("overwrite").parquet(dead_path)
    return quality.verify_bronze(read_bronze(raw.sparkSession, bronze_path))


def bronze_ingest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landing feed into bronze and the dead letter."""
    L = Layers(spark, tables_dir)
    run = new_run_dir(spark, "bronze")
    run_bronze_ingest(L.raw, f"{run}/bronze", f"{run}/dead_letter", L.as_of)
    return read_bronze(spark, f"{run}/bronze")


def bronze_day_scan(spark: SparkSession, tables_dir: str, date: str = "2026-03-31") -> DataFrame:
    """One event_date of a written bronze layer; the scan lists and reads only
    that date's partitions."""
    L = Layers(spark, tables_dir)
    run = new_run_dir(spark, "bronze-day")
    write_events(L.bronze, f"{run}/bronze", mode="overwrite")
    return read_layer(spark, f"{run}/bronze", date, BRONZE_SCHEMA).select(*BRONZE_COLUMNS)


# -- silver ---------------------------------------------------------------

def run_silver_clean(spark: SparkSession, bronze_path: str, wards: DataFrame, silver_path: str,
                     rejected_path: str, as_of: datetime, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Bronze layer -> silver (partitioned, replaced) and rejected rows
    (replaced for a re-run over the same bronze). Returns the funnel."""
    # The rules read their rows several times; a stored copy spares opening the file of each ward and day every time.
    bronze = read_bronze(spark, bronze_path).coalesce(writing_tasks(spark)).checkpoint(eager=True)
    silver, rejected = cleaning.clean_events(bronze, wards, as_of, s)
    write_events(silver, silver_path, mode="overwrite")
    rejected.write.mode("overwrite").parquet(rejected_path)
    return quality.cleaning_funnel(bronze, read_silver(spark, silver_path), spark.read.parquet(rejected_path))


def silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze -> silver job; returns silver as written."""
    L = Layers(spark, tables_dir)
    run = new_run_dir(spark, "silver")
    run_bronze_ingest(L.raw, f"{run}/bronze", f"{run}/dead_letter", L.as_of)
    run_silver_clean(spark, f"{run}/bronze", L.wards, f"{run}/silver", f"{run}/rejected", L.as_of, L.s)
    return read_silver(spark, f"{run}/silver")


def correction_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the corrections into silver, written to a new location."""
    L = Layers(spark, tables_dir)
    run = new_run_dir(spark, "corrections")
    fixes = L.table("corrections")
    from wardflow.operators.upkeep import split_ambiguous_corrections
    _, quarantined = split_ambiguous_corrections(fixes)
    quarantined.write.mode("overwrite").parquet(f"{run}/quarantine")
    merged = merge_corrections(L.silver, fixes)
    merged.write.mode("overwrite").parquet(f"{run}/silver")
    return spark.read.parquet(f"{run}/silver").select(*SILVER_COLUMNS)


def cluster_rewrite(spark: SparkSession, tables_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite silver range-clustered by (ward_id, event_ts) into few files."""
    L = Layers(spark, tables_dir)
    run = new_run_dir(spark, "cluster")
    silver = L.silver
    n = silver.count()
    parts = max(1, -(-n // rows_per_file))
    cluster_by_ward_time(silver, parts).write.mode("overwrite").parquet(f"{run}/silver")
    return spark.read.parquet(f"{run}/silver").select(*SILVER_COLUMNS)


def bronze_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move bronze rows older than the retention window to an archive."""
    L = Layers(spark, tables_dir)
    run = new_run_dir(spark, "retention")
    write_events(L.bronze, f"{run}/bronze", partition_cols=BY_DATE)
    bronze = read_layer(spark, f"{run}/bronze", schema=BRONZE_SCHEMA).select(*BRONZE_COLUMNS)
    archive, keep = retention_split(bronze, L.as_of, L.s.retention_days)
    write_events(archive, f"{run}/archive", partition_cols=BY_DATE)
    write_events(keep, f"{run}/bronze_kept", partition_cols=BY_DATE)
    a = read_layer(spark, f"{run}/archive", schema=BRONZE_SCHEMA).withColumn("destination", F.lit("archive"))
    k = read_layer(spark, f"{run}/bronze_kept", schema=BRONZE_SCHEMA).withColumn("destination", F.lit("keep"))
    return a.select("event_date", "destination").unionByName(k.select("event_date", "destination")).groupBy("event_date", "destination").agg(F.count("*").alias("rows"))


def event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned events as broker messages keyed by ward."""
    return encode_messages(Layers(spark, tables_dir).silver)


# -- gold -----------------------------------------------------------------

def run_gold_refresh(spark: SparkSession, silver: DataFrame, wards: DataFrame, gold_dir: str,
                     as_of: datetime, s: Settings = DEFAULT_SETTINGS) -> dict[str, str]:
    """Rebuild gold from silver: hourly, rolling baseline, daily and baseline
    tables (partitioned by ward_id) and the current table, all replaced."""
    paths = {k: f"{gold_dir}/{k}" for k in ("hourly", "rolling", "daily", "baseline", "current")}
    hourly = occupancy.hourly_occupancy(silver, wards)
    write_gold(hourly, paths["hourly"])
    h = read_files(spark, paths["hourly"]).select(*occupancy.HOURLY_COLUMNS)
    rolling = baseline.rolling_baseline(h, s=s)
    write_gold(rolling, paths["rolling"])
    r = read_files(spark, paths["rolling"])
    write_gold(baseline.daily_summary(h, s), paths["daily"])
    write_gold(baseline.baseline_profile(r), paths["baseline"])
    current = serving.current_table(occupancy.current_occupancy(silver, wards), wards,
                                    baseline.current_trend(r), as_of)
    current.write.mode("overwrite").parquet(paths["current"])
    return paths


OCCUPANCY_INPUT = ["ward_id", "ward_name", "event_type", "event_ts"]


def occupancy_events(L: Layers) -> DataFrame:
    """The columns of silver that occupancy needs, stored once: gold reads them several times."""
    return L.silver.select(*OCCUPANCY_INPUT).checkpoint(eager=True)


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild gold; returns the current-occupancy table as written."""
    L = Layers(spark, tables_dir)
    run = new_run_dir(spark, "gold")
    paths = run_gold_refresh(spark, occupancy_events(L), L.wards, run, L.as_of, L.s)
    return spark.read.parquet(paths["current"]).select(*serving.CURRENT_COLUMNS)


def run_anomaly_scoring(spark: SparkSession, hourly_path: str, flags_in: str | None, flags_out: str,
                        s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Score the hourly gold table and upsert the flags by (ward_id,
    detection_time) into a new version of the flag table."""
    h = read_files(spark, hourly_path).select(*occupancy.HOURLY_COLUMNS)
    z = anomaly.admission_zscores(h, s=s)
    if flags_in:
        z = serving.upsert_by_key(spark.read.parquet(flags_in).select(*anomaly.ZSCORE_COLUMNS), z,
                                  ["ward_id", "detection_time"])
    z.write.mode("overwrite").parquet(flags_out)
    return anomaly.anomalies_by_ward(spark.read.parquet(flags_out))


def anomaly_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the gold hourly table twice (a re-run) and return the flag table,
    which holds one row per key."""
    L = Layers(spark, tables_dir)
    run = new_run_dir(spark, "anomaly")
    paths = run_gold_refresh(spark, occupancy_events(L), L.wards, f"{run}/gold", L.as_of, L.s)
    run_anomaly_scoring(spark, paths["hourly"], None, f"{run}/flags-1", L.s)
    run_anomaly_scoring(spark, paths["hourly"], f"{run}/flags-1", f"{run}/flags-2", L.s)
    return spark.read.parquet(f"{run}/flags-2").select(*anomaly.ZSCORE_COLUMNS)


def run_hourly_snapshot(spark: SparkSession, silver: DataFrame, wards: DataFrame, gold: dict[str, str],
                        out_dir: str, as_of: datetime, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The hourly job: upsert current occupancy (updated_at = as_of), add zero
    rows for wards without events, append a snapshot of every ward to the
    hourly table (keyed, so a re-run replaces it) and append threshold alerts
    to the alert log. Returns the snapshot rows."""
    old_current = spark.read.parquet(gold["current"])
    fresh = serving.current_table(occupancy.current_occupancy(silver, wards), wards,
                                  baseline.current_trend(read_files(spark, gold["rolling"])), as_of)
    current = serving.upsert_current(old_current, fresh, as_of)
    current.write.mode("overwrite").parquet(f"{out_dir}/current")
    cur = spark.read.parquet(f"{out_dir}/current")
    hourly = read_files(spark, gold["hourly"]).select(*occupancy.HOURLY_COLUMNS)
    new_hourly, snap = serving.append_snapshot(hourly, cur, as_of)
    write_gold(new_hourly, f"{out_dir}/hourly")
    serving.threshold_alerts(cur, as_of, s.warning_pct, s.critical_pct).write.mode("append").parquet(
        f"{out_dir}/alerts"
    )
    return read_files(spark, f"{out_dir}/hourly").where(F.col("snapshot_hour") == F.lit(as_of)).select(
        *occupancy.HOURLY_COLUMNS
    )


def hourly_snapshot_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the hourly job at as_of on freshly built gold tables."""
    L = Layers(spark, tables_dir)
    run = new_run_dir(spark, "snapshot")
    silver = occupancy_events(L)
    gold = run_gold_refresh(spark, silver, L.wards, f"{run}/gold", L.as_of, L.s)
    return run_hourly_snapshot(spark, silver, L.wards, gold, f"{run}/out", L.as_of, L.s)


def run_sla_monitor(spark: SparkSession, hourly: DataFrame, current: DataFrame, breaches_in: DataFrame,
                    out_dir: str, as_of: datetime, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One pass of the breach monitor at as_of: detect trailing runs, open or
    update breaches, resolve those now below the resolve threshold, and append
    one alert per detected breach. Returns the breach table after the pass."""
    detected = breaches.detect_breaches(hourly, as_of, s=s).checkpoint(eager=True)
    updated = breaches.upsert_breaches(breaches_in, detected, as_of)
    resolved = breaches.resolve_breaches(updated, current, as_of, s)
    resolved.write.mode("overwrite").parquet(f"{out_dir}/breaches")
    breaches.breach_alerts(detected, as_of, s).write.mode("append").parquet(f"{out_dir}/alerts")
    return spark.read.parquet(f"{out_dir}/breaches")


def sla_monitoring_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The breach monitor's pass at as_of over the breach history so far."""
    L = Layers(spark, tables_dir).materialize("hourly")
    run = new_run_dir(spark, "sla")
    history = L.episodes.where(F.col("breach_start_time") < F.lit(L.as_of))
    return run_sla_monitor(spark, L.hourly, L.current_table, history, run, L.as_of, L.s)


# -- explanations ---------------------------------------------------------

EXPLANATION_COLUMNS = [
    "ward_id", "ward_name", "breach_start_time", "reply_id", "explanation", "confidence",
    "model_used", "is_fallback", "tokens_used", "latency_ms",
]


def run_breach_explanations(spark: SparkSession, L: Layers, log_in: str | None, out_dir: str) -> DataFrame:
    """Explain breaches not yet in the explanation log, append them with
    their context JSON, and copy text and confidence onto the breach rows."""
    episodes = L.episodes
    pending = episodes if log_in is None else explain.pending_explanations(
        episodes, spark.read.parquet(log_in))
    ex = explain.explain_breaches(pending, L.table("model_replies"), L.current_table, L.baseline,
                                  L.zscores, L.as_of)
    ctx = explain.breach_context(pending.withColumn("status", F.lit("active")), L.current_table,
                                 L.baseline, L.zscores, L.hourly, L.as_of).select(
        "ward_id", "breach_start_time", "context_json")
    logged = ex.join(ctx, ["ward_id", "breach_start_time"], "left")
    log = logged if log_in is None else spark.read.parquet(log_in).unionByName(logged)
    log.write.mode("overwrite").parquet(f"{out_dir}/explanations")
    explain.attach_explanations(episodes, spark.read.parquet(f"{out_dir}/explanations")).write.mode(
        "overwrite").parquet(f"{out_dir}/breaches")
    return spark.read.parquet(f"{out_dir}/explanations")


def breach_explanation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explain every breach once (run twice: the second adds nothing)."""
    return explained_breaches(spark, Layers(spark, tables_dir).materialize("hourly"))


def explained_breaches(spark: SparkSession, L: Layers) -> DataFrame:
    """The explanation log after two runs over the layers; these read the hourly layer many times."""
    run = new_run_dir(spark, "explain")
    run_breach_explanations(spark, L, None, f"{run}/1")
    out = run_breach_explanations(spark, L, f"{run}/1/explanations", f"{run}/2")
    return out.select(*EXPLANATION_COLUMNS)


def explanation_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effectiveness of explanations per ward and confidence."""
    from wardflow.operators.questions import explanation_effectiveness as eff
    L = Layers(spark, tables_dir)
    ex = explain.explain_breaches(L.episodes, L.table("model_replies"), L.current_table, L.baseline,
                                  L.zscores, L.as_of)
    return eff(ex)


# -- serving database -----------------------------------------------------

def run_serving_export(spark: SparkSession, hourly: DataFrame, flags: DataFrame, url: str,
                       partitions: int = 4) -> DataFrame:
    """Replace the hourly serving table, upsert the anomaly flags by key, and
    read the hourly table back in parallel ranges of snapshot_hour."""
    from wardflow.sources.jdbc import export_table, read_table_ranges, upsert_table
    export_table(hourly, url, "ward_occupancy_hourly", "overwrite")
    upsert_table(spark, flags, url, "anomaly_flags", ["ward_id", "detection_time"], exists=False)
    upsert_table(spark, flags, url, "anomaly_flags", ["ward_id", "detection_time"], exists=True)
    bounds = hourly.agg(F.min("snapshot_hour").alias("lo"), F.max("snapshot_hour").alias("hi")).first()
    lo = bounds["lo"] or datetime(1970, 1, 1)
    hi = bounds["hi"] or datetime(1970, 1, 2)
    back = read_table_ranges(spark, url, "ward_occupancy_hourly", "snapshot_hour",
                             lo.strftime("%Y-%m-%d %H:%M:%S"), hi.strftime("%Y-%m-%d %H:%M:%S"), partitions)
    return back.select(*[F.col(c).cast(hourly.schema[c].dataType).alias(c) for c in hourly.columns])


def serving_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish hourly occupancy and anomaly flags to a serving database (an
    embedded database in the run folder here) and read the hourly table back."""
    L = Layers(spark, tables_dir)
    run = new_run_dir(spark, "serving")
    url = f"jdbc:derby:{run.replace('file:', '')}/serving_db;create=true"
    hourly = L.hourly.checkpoint(eager=True)
    return run_serving_export(spark, hourly, L.zscores, url)


# -- schema-checked batch loads -------------------------------------------

def append_checked(spark: SparkSession, table_path: str, tagged: DataFrame) -> bool:
    """Append rows that carry their batch_id; refuse (return False, write
    nothing) when columns or types differ from the table's."""
    table = stored_table(spark, table_path)
    if table is not None:
        try:
            check_schema(table.schema, tagged.schema)
        except SchemaMismatch:
            return False
    tagged.write.mode("append").parquet(table_path)
    return True


def run_batch_loads(spark: SparkSession, raw: DataFrame, table_path: str) -> DataFrame:
    """Load the landing files as numbered batches (one batch per file, by
    first arrival) into an append-only table in one pass, and return its load
    history. Numbers go on from the table's last batch; a feed whose schema
    differs from the table's raises SchemaMismatch and changes nothing."""
    table = stored_table(spark, table_path)
    last = 0 if table is None else table.agg(F.max("batch_id")).first()[0] or 0
    batch = number_batches(raw, after=last).select(*raw.columns, "batch_id")
    if not append_checked(spark, table_path, batch):
        raise SchemaMismatch(f"the feed's columns differ from those of {table_path}")
    return load_history(spark.read.parquet(table_path))


def checked_batch_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load history of the landing files appended as numbered batches."""
    L = Layers(spark, tables_dir)
    run = new_run_dir(spark, "batches")
    return run_batch_loads(spark, L.raw, f"{run}/bronze_batches")

"""Scheduled jobs that keep stored tables up to date instead of rebuilding them.

Every job may stop anywhere and run again: it changes its tables through
``sources.versions``, where a change counts only once it is complete.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import anomaly, baseline, breaches, changes, cleaning, explain, feeds, forecast, occupancy, upkeep, warning
from wardflow.plans import jobs
from wardflow.plans.layers import Layers
from wardflow.schemas import BRONZE_COLUMNS
from wardflow.session import new_run_dir
from wardflow.settings import DEFAULT_SETTINGS, EVENT_FIELDS, Settings, utc
from wardflow.sources.files import BY_DATE, read_files, stored_table, write_events, writing_tasks
from wardflow.sources.messages import parse_messages
from wardflow.sources.versions import add_change, changes_of, keyed_rows, replace_rows, upsert_rows, whole_rows

LAST_RUN = utc(2026, 3, 31)
AUDIT_MOMENT = utc(2026, 3, 15)
BROKER_COLUMNS = ["partition", "offset", *EVENT_FIELDS, "ingestion_timestamp", "event_date"]


# -- hourly table ----------------------------------------------------------

def run_hourly_refresh(lines: DataFrame, wards: DataFrame, table: str, as_of: datetime, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Bring the stored hourly table up to date with the lines received since its last change, and return the changed ward-hours.

    Only wards with changed counts are written. A ward that loses all its hours keeps
    one row without an hour, which `stored_hours` leaves out.
    """
    spark = lines.sparkSession
    since = changes_of(spark, table)[-1]["loaded_to"]
    loaded_to = lines.agg(F.max("received_at") + F.expr("interval 1 microsecond")).first()[0]
    old = stored_hours(spark, table)
    if loaded_to is None or loaded_to <= since:
        return changes.changed_figures(old.limit(0), old.limit(0))
    lines = lines.where(F.col("received_at") < F.lit(loaded_to))
    moved = changes.count_changes(lines, since, wards, as_of, s).checkpoint(eager=True)
    names = changes.foreign_ward_names(lines, moved, wards, as_of, s)
    new = changes.recounted_hours(old, moved, names, wards).checkpoint(eager=True)
    touched = moved.select("ward_id").distinct()
    emptied = touched.join(new.select("ward_id"), "ward_id", "left_anti")
    found = changes.changed_figures(old.join(touched, "ward_id", "left_semi"), new).checkpoint(eager=True)
    add_change(new.unionByName(emptied, allowMissingColumns=True), table, loaded_to)
    return found


def stored_hours(spark: SparkSession, table: str) -> DataFrame:
    """The hourly occupancy table as its last refresh left it."""
    return keyed_rows(spark, table, ["ward_id"]).where("snapshot_hour is not null").select(*occupancy.HOURLY_COLUMNS)


def incremental_refresh(spark: SparkSession, tables_dir: str, last_run: datetime = LAST_RUN) -> DataFrame:
    """Ward-hours whose published figures change with the lines that landed since `last_run`."""
    L = Layers(spark, tables_dir)
    table = f"{new_run_dir(spark, 'refresh')}/hourly"
    before = Layers(spark, tables_dir)
    before.raw = L.raw.where(F.col("received_at") < F.lit(last_run))
    add_change(before.hourly, table, last_run)
    return run_hourly_refresh(L.raw, L.wards, table, L.as_of, L.s)


# -- the daily job ---------------------------------------------------------

FLAG_KEYS, DAILY_KEYS = ["ward_id", "detection_time"], ["ward_id", "report_date"]


def daily_tasks(hourly: DataFrame, out_dir: str, as_of: datetime, s: Settings = DEFAULT_SETTINGS) -> list[tuple[str, Callable[[], int]]]:
    """The daily job's tasks in order; each does its work for the day before `as_of` and returns its row count.

    `out_dir` holds the tables `bronze`, `archive`, `daily` and `flags`, and the report documents.
    """
    spark, day = hourly.sparkSession, (as_of - timedelta(days=1)).date()

    def aggregate_daily() -> int:
        rows = baseline.daily_summary(hourly.where(F.to_date("snapshot_hour") == F.lit(day)), s)
        return upsert_rows(rows, f"{out_dir}/daily", DAILY_KEYS).where(F.col("report_date") == F.lit(day)).count()

    def anomaly_detection() -> int:
        return upsert_rows(anomaly.admission_zscores(hourly, s=s), f"{out_dir}/flags", FLAG_KEYS).count()

    def generate_summary() -> int:
        report = feeds.daily_report(keyed_rows(spark, f"{out_dir}/daily", DAILY_KEYS), keyed_rows(spark, f"{out_dir}/flags", FLAG_KEYS), day, as_of)
        path = f"{out_dir}/reports/{day}"
        report.coalesce(1).write.mode("overwrite").json(path)
        return spark.read.schema(report.schema).json(path).first()["total_anomalies"]

    def archive_bronze() -> int:
        bronze, version = whole_rows(spark, f"{out_dir}/bronze"), changes_of(spark, f"{out_dir}/bronze")[-1]["version"]
        old, kept = upkeep.retention_split(bronze, as_of, s.retention_days)
        if not old.isEmpty():
            # Rows archived from one version of bronze replace each other, should the job stop before bronze is rewritten.
            add_change(old.withColumn("bronze_version", F.lit(version).cast("long")), f"{out_dir}/archive")
            replace_rows(kept, f"{out_dir}/bronze")
        archive = archived_rows(spark, out_dir)
        return 0 if archive is None else archive.count()

    return [(f.__name__, f) for f in (aggregate_daily, anomaly_detection, generate_summary, archive_bronze)]


def archived_rows(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """All bronze rows that daily jobs have archived."""
    return keyed_rows(spark, f"{out_dir}/archive", ["bronze_version"])


def run_daily_job(hourly: DataFrame, out_dir: str, as_of: datetime, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Run all daily tasks and return step, task and row_count of each."""
    done = [(step, name, task()) for step, (name, task) in enumerate(daily_tasks(hourly, out_dir, as_of, s), 1)]
    return hourly.sparkSession.createDataFrame(done, "step int, task string, row_count bigint")


def daily_job_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job for the last day, over a daily table that holds all days before it."""
    L = Layers(spark, tables_dir)
    out = new_run_dir(spark, "daily")
    hourly = L.materialize("hourly").hourly
    upsert_rows(L.daily.where(F.col("report_date") < F.lit((L.as_of - timedelta(days=1)).date())), f"{out}/daily", DAILY_KEYS)
    add_change(L.bronze.select(*BRONZE_COLUMNS), f"{out}/bronze")
    return run_daily_job(hourly, out, L.as_of, L.s)


# -- two feeds -------------------------------------------------------------

def run_combined_refresh(file_bronze: DataFrame, broker_bronze: DataFrame, wards: DataFrame, out_dir: str, as_of: datetime,
                         s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Clean both feeds into one silver layer, replacing the last one and its rejected rows, and return each ward's occupancy."""
    spark = wards.sparkSession
    silver, rejected = cleaning.clean_events(cleaning.both_feeds(file_bronze, broker_bronze), wards, as_of, s, ("feed",))
    write_events(silver, f"{out_dir}/silver", partition_cols=BY_DATE)
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return occupancy.occupancy_by_feed(spark.read.schema(silver.schema).parquet(f"{out_dir}/silver"), wards)


def combined_feed_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ward's current occupancy from the landing files and the broker together."""
    L = Layers(spark, tables_dir)
    broker, _ = parse_messages(L.table("adt_broker"), L.as_of)
    return run_combined_refresh(L.bronze, broker, L.wards, new_run_dir(spark, "both-feeds"), L.as_of, L.s)


def field_columns(fields: list[str], stored: list[str]) -> dict[str, str]:
    """The column of each new field: its own name, with a checksum of it where another column has the same letters."""
    used, out = {c.lower(): c for c in stored}, {}
    for field in sorted(fields):
        own = field if used.get(field.lower(), field) == field and field not in BROKER_COLUMNS else f"{field}_{zlib.crc32(field.encode()):08x}"
        used[own.lower()], out[field] = own, own
    return out


def run_new_field_ingest(messages: DataFrame, bronze_path: str, as_of: datetime) -> DataFrame:
    """Append broker messages to bronze with a text column for each field beyond the known twelve, and list those fields.

    Rows stored earlier read as null in columns that came later. There are as many
    fields as senders define, so their names come to the driver.
    """
    spark = messages.sparkSession
    good, _ = parse_messages(messages, as_of, new_fields=True)
    found = good.select("ingestion_timestamp", F.explode("new_fields").alias("field_name", "value")).groupBy("field_name").agg(
        F.count("*").alias("messages"), F.min("ingestion_timestamp").alias("first_seen_at"), F.max("ingestion_timestamp").alias("last_seen_at"))
    found = found.checkpoint(eager=True)
    stored = stored_bronze(spark, bronze_path)
    columns = field_columns([r[0] for r in found.select("field_name").collect()], BROKER_COLUMNS if stored is None else stored.columns)
    rows = good.select(*BROKER_COLUMNS, *[F.col("new_fields")[field].alias(name) for field, name in columns.items()])
    rows.write.mode("append").parquet(bronze_path)
    return found


def stored_bronze(spark: SparkSession, path: str) -> DataFrame | None:
    """Bronze rows of all loads, with the columns of all; None before the first load."""
    return None if stored_table(spark, path) is None else spark.read.option("mergeSchema", True).parquet(path)


def new_field_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that broker messages carry beyond the known twelve, each with its own column in bronze."""
    L = Layers(spark, tables_dir)
    return run_new_field_ingest(L.table("adt_broker"), f"{new_run_dir(spark, 'new-fields')}/bronze", L.as_of)


# -- breaches --------------------------------------------------------------

def run_breach_register(episodes: DataFrame, explanations: DataFrame | None, table: str) -> DataFrame:
    """Add new breaches to the register and update known ones, whose explanations stay."""
    known = keyed_rows(episodes.sparkSession, table, breaches.REGISTER_KEYS)
    return upsert_rows(breaches.register_rows(episodes, explanations, known), table, breaches.REGISTER_KEYS)


def breach_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The breach register, as of the day before and then brought up to date with explanations."""
    L = Layers(spark, tables_dir).materialize("hourly")
    table = f"{new_run_dir(spark, 'register')}/breaches"
    yesterday = L.hourly.where(F.col("snapshot_hour") < F.lit(L.as_of - timedelta(days=1)))
    run_breach_register(breaches.breach_episodes(yesterday, L.s), None, table)
    told = explain.attach_explanations(L.episodes, jobs.explained_breaches(spark, L))
    return run_breach_register(L.episodes, told, table)


def monitor_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The breaches that the monitor would have reported, had it run every quarter hour of the history; its alerts go to the alert log."""
    L = Layers(spark, tables_dir)
    passes = breaches.monitor_passes(L.dense, L.as_of, L.s).checkpoint(eager=True)
    detected = passes.where(F.col("consecutive_hours") >= L.s.breach_min_hours)
    breaches.breach_alerts(detected, F.col("pass_time"), L.s).write.mode("append").parquet(f"{new_run_dir(spark, 'replay')}/alerts")
    return breaches.replayed_breaches(passes, L.s)


def breach_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per breach, who was admitted and moved in while it was open."""
    L = Layers(spark, tables_dir).materialize("silver")
    return breaches.breach_causes(L.episodes, L.silver)


def breach_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The brief for each active breach, as kept in the explanation log."""
    L = Layers(spark, tables_dir).materialize("hourly")
    active = L.episodes.where(F.col("status") == "active")
    prompts = explain.breach_prompts(active, L.current_table, L.baseline, L.zscores, L.as_of)
    return upsert_rows(prompts, f"{new_run_dir(spark, 'prompts')}/explanation_log", breaches.REGISTER_KEYS)


# -- audits and forecasts --------------------------------------------------

def run_occupancy_audit(loads: DataFrame, wards: DataFrame, moment: datetime, as_of: datetime, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each ward's occupancy at `moment` by the numbered loads that had arrived before it, and by all."""
    history = upkeep.load_history(loads)
    load_id = history.where(F.col("last_received_at") < F.lit(moment)).agg(F.max("batch_id")).first()[0] or 0
    return upkeep.compared_versions(upkeep.read_as_of_batch(loads, load_id), loads, wards, moment, as_of, s).select(
        "ward_id", F.lit(load_id).cast("long").alias("load_id"), "old_rows", "current_rows", (F.col("current_rows") - F.col("old_rows")).alias("added_rows"),
        "old_occupied_beds", "current_occupied_beds", "old_occupancy_percent", "current_occupancy_percent")


def occupancy_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ward's occupancy in mid-March as known then and as known now."""
    L = Layers(spark, tables_dir)
    table = f"{new_run_dir(spark, 'audit')}/loads"
    jobs.run_batch_loads(spark, L.raw, table)
    return run_occupancy_audit(spark.read.parquet(table), L.wards, AUDIT_MOMENT, L.as_of, L.s)


def admission_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ward's expected admissions for the coming week, and for four past weeks beside what came."""
    L = Layers(spark, tables_dir)
    return forecast.weekly_forecasts(L.hourly, L.wards, L.as_of.date())


def breach_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk that a capacity breach begins, per ward and day, for today and the 90 days before it."""
    L = Layers(spark, tables_dir).materialize("dense")
    return warning.breach_warnings(L.dense, L.episodes, L.as_of.date())


# -- everything at once ----------------------------------------------------

def run_full_rebuild(raw: DataFrame, wards: DataFrame, out_dir: str, as_of: datetime, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rebuild every layer from the landed lines, each from the stored tables before it, and count what every table holds.

    The figures of the bronze and silver checks are stored as `checks`.
    """
    spark = raw.sparkSession
    path = lambda name: f"{out_dir}/{name}"
    checks = {"bronze": jobs.run_bronze_ingest(raw, path("bronze_events"), path("dead_letter"), as_of),
              "silver": jobs.run_silver_clean(spark, path("bronze_events"), wards, path("silver_events"), path("rejected_events"), as_of, s)}
    for name, figures in checks.items():
        figures.write.mode("overwrite").json(f"{out_dir}/checks/{name}")
    # Gold reads its events several times; a stored copy spares opening the file of each ward and day every time.
    events = jobs.read_silver(spark, path("silver_events")).select(*jobs.OCCUPANCY_INPUT).coalesce(writing_tasks(spark)).checkpoint(eager=True)
    gold = jobs.run_gold_refresh(spark, events, wards, path("gold"), as_of, s)
    hourly = read_files(spark, gold["hourly"]).select(*occupancy.HOURLY_COLUMNS)
    breaches.breach_episodes(hourly, s).write.mode("overwrite").parquet(path("sla_breaches"))
    jobs.run_anomaly_scoring(spark, gold["hourly"], None, path("anomaly_flags"), s)
    tables = [("bronze", "bronze_events", None), ("bronze", "dead_letter", None), ("silver", "silver_events", None), ("silver", "rejected_events", None),
              ("gold", "ward_occupancy_current", gold["current"]), ("gold", "ward_occupancy_hourly", gold["hourly"]),
              ("gold", "ward_occupancy_daily", gold["daily"]), ("gold", "ward_baseline", gold["baseline"]),
              ("breaches", "sla_breaches", None), ("anomalies", "anomaly_flags", None)]
    counts = [(stage, name, read_files(spark, where or path(name)).count()) for stage, name, where in tables]
    return spark.createDataFrame(counts, "stage string, table_name string, row_count bigint")


def full_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landing files taken through every layer, with the row count of each table."""
    L = Layers(spark, tables_dir)
    return run_full_rebuild(L.raw, L.wards, new_run_dir(spark, "rebuild"), L.as_of, L.s)

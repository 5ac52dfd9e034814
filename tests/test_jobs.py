"""Layer-writing jobs: exact round trips and re-runs."""

from pyspark.sql import functions as F

from wardflow.plans import jobs
from wardflow.plans.layers import Layers
from wardflow.schemas import BRONZE_COLUMNS, SILVER_COLUMNS
from wardflow.session import new_run_dir


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bronze_and_silver_round_trip_and_rerun(spark, odd_dir):
    L = Layers(spark, odd_dir)
    run = new_run_dir(spark, "test-jobs")
    for _ in range(2):  # a re-run over the same input leaves the outputs unchanged
        jobs.run_bronze_ingest(L.raw, f"{run}/bronze", f"{run}/dead", L.as_of)
        jobs.run_silver_clean(spark, f"{run}/bronze", L.wards, f"{run}/silver", f"{run}/rejected", L.as_of)
    bronze = jobs.read_bronze(spark, f"{run}/bronze")
    assert same_rows(bronze, L.bronze.select(*BRONZE_COLUMNS))
    assert spark.read.parquet(f"{run}/dead").count() == L.dead_letter.count()
    silver = jobs.read_silver(spark, f"{run}/silver")
    assert same_rows(silver.drop("source_file", "ingestion_timestamp", "is_late_arrival"),
                     L.silver.select(*SILVER_COLUMNS).drop("source_file", "ingestion_timestamp", "is_late_arrival"))
    assert spark.read.parquet(f"{run}/rejected").count() == L.rejected.count()
    assert bronze.where(F.col("ward_id").isNull()).count() == L.bronze.where(F.col("ward_id").isNull()).count()


def test_gold_refresh_matches_layers(spark, sf_small):
    L = Layers(spark, sf_small)
    run = new_run_dir(spark, "test-gold")
    paths = jobs.run_gold_refresh(spark, L.silver, L.wards, run, L.as_of)
    hourly = spark.read.parquet(paths["hourly"]).select(*L.hourly.columns)
    assert same_rows(hourly, L.hourly)
    daily = spark.read.parquet(paths["daily"]).select(*L.daily.columns)
    assert same_rows(daily, L.daily)
    cur = spark.read.parquet(paths["current"])
    assert cur.count() == L.current_table.count()


def test_anomaly_scoring_rerun_replaces(spark, sf_small):
    L = Layers(spark, sf_small)
    run = new_run_dir(spark, "test-anom")
    paths = jobs.run_gold_refresh(spark, L.silver, L.wards, f"{run}/gold", L.as_of)
    jobs.run_anomaly_scoring(spark, paths["hourly"], None, f"{run}/f1")
    jobs.run_anomaly_scoring(spark, paths["hourly"], f"{run}/f1", f"{run}/f2")
    f2 = spark.read.parquet(f"{run}/f2")
    assert f2.count() == L.zscores.count()
    assert f2.groupBy("ward_id", "detection_time").count().where("count > 1").count() == 0

"""Layers by ward have many small files, whose number sets the time to write them."""

import glob
import re

import pytest
from pyspark.sql import functions as F

from wardflow.operators.ingest import ingest_bronze
from wardflow.plans import jobs, upkeep
from wardflow.plans.layers import Layers
from wardflow.session import new_run_dir
from wardflow.settings import DEFAULT_AS_OF
from wardflow.sources.files import write_events, write_gold
from tests.test_stored_tables import lines_table


def lean(path: str, folders: int) -> None:
    """One file in each folder, written by several tasks, without checksum files."""
    files = glob.glob(f"{path}/**/*.parquet", recursive=True)
    assert len(files) == folders == len({f.rsplit("/", 1)[0] for f in files})
    assert len({re.search(r"part-(\d+)", f)[1] for f in files}) > 1
    assert not glob.glob(f"{path}/*=*/**/.*.crc", recursive=True)


@pytest.fixture(scope="module")
def bronze(spark):
    """Bronze rows of 6 wards on two days, two of each."""
    rows = [(f"m{i}", "ADT_A01", f"p{i}", f"W-{i % 6}", f"2026-03-0{1 + i // 6 % 2}T10:00:00", 4) for i in range(24)]
    return ingest_bronze(lines_table(spark, rows), DEFAULT_AS_OF)[0]


def test_files_of_a_written_layer(spark, bronze):
    run = new_run_dir(spark, "test-ward-folders")
    write_events(bronze, f"{run}/bronze")
    lean(f"{run}/bronze", 12)
    write_gold(bronze, f"{run}/gold")
    lean(f"{run}/gold", 6)
    assert spark.read.parquet(f"{run}/bronze").count() == spark.read.parquet(f"{run}/gold").count() == 24


def test_cleaning_opens_the_files_of_bronze_once(spark, bronze, odd_dir):
    run = new_run_dir(spark, "test-clean-once")
    write_events(bronze, f"{run}/bronze")
    funnel = jobs.run_silver_clean(spark, f"{run}/bronze", Layers(spark, odd_dir).wards, f"{run}/silver", f"{run}/rejected", DEFAULT_AS_OF)
    assert funnel.first()["input_rows"] == 24
    assert not [f for f in funnel.inputFiles() if f"{run}/bronze/" in f]


class Reached(Exception):
    """Ends a job at the step that a test looks at."""


def test_a_rebuild_opens_the_files_of_silver_once_for_gold(spark, odd_dir, monkeypatch):
    def gold_refresh(spark, silver, *rest):
        raise Reached(silver.count(), silver.inputFiles())

    monkeypatch.setattr(jobs, "run_gold_refresh", gold_refresh)
    lines = lines_table(spark, [(f"m{i}", "ADT_A01", f"p{i}", f"W-{i % 3}", "2026-03-01T10:00:00", 4) for i in range(6)])
    with pytest.raises(Reached) as reached:
        upkeep.run_full_rebuild(lines, Layers(spark, odd_dir).wards, new_run_dir(spark, "test-rebuild-once"), DEFAULT_AS_OF)
    assert reached.value.args == (6, [])


def trend_of_wards(rolling):
    raise Reached(rolling.columns)


def test_gold_is_read_without_a_column_of_its_folders(spark, bronze, odd_dir, monkeypatch):
    monkeypatch.setattr(jobs.baseline, "current_trend", trend_of_wards)
    wards = Layers(spark, odd_dir).wards
    known = F.lit(wards.agg(F.min("ward_id")).first()[0])
    silver = bronze.withColumn("event_ts", F.col("timestamp").cast("timestamp")).withColumn("ward_id", known)
    with pytest.raises(Reached) as reached:
        jobs.run_gold_refresh(spark, silver, wards, new_run_dir(spark, "test-gold-files"), DEFAULT_AS_OF)
    assert "ward_id" in reached.value.args[0] and "ward" not in reached.value.args[0]


def test_a_snapshot_reads_gold_without_a_column_of_its_folders(spark, bronze, odd_dir, monkeypatch):
    L, run = Layers(spark, odd_dir), new_run_dir(spark, "test-snapshot-files")
    write_gold(bronze, f"{run}/rolling")
    bronze.write.parquet(f"{run}/current")
    monkeypatch.setattr(jobs.baseline, "current_trend", trend_of_wards)
    silver = bronze.withColumn("event_ts", bronze["timestamp"].cast("timestamp"))
    with pytest.raises(Reached) as reached:
        jobs.run_hourly_snapshot(spark, silver, L.wards, {k: f"{run}/{k}" for k in ("current", "rolling", "hourly")}, f"{run}/out", L.as_of)
    assert "ward_id" in reached.value.args[0] and "ward" not in reached.value.args[0]

"""Shape of the physical plans: no Python in batch plans, pruned scans,
partition filters at the scan, partial aggregation before shuffles."""

from pyspark.sql import functions as F

from wardflow.plans import anomalies, breaches, gold, jobs, questions
from wardflow.plans.layers import Layers
from wardflow.sources.files import read_layer, write_events
from wardflow.session import new_run_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plans_stay_in_the_jvm(spark, sf_small):
    for fn in (gold.hourly_occupancy, anomalies.admission_zscores, breaches.breach_episodes,
               breaches.event_level_alerts, questions.busiest_ward):
        p = plan(fn(spark, sf_small))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_scan_reads_only_needed_columns(spark, sf_small):
    # Events other than admits are read with only the columns the query needs;
    # admits are read whole, since every column takes part in choosing the
    # kept admit when copies tie.
    df = gold.hourly_distribution(spark, sf_small)
    p = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in p.splitlines() if "FileScan parquet" in line and "adt_events" in line]
    assert any("diagnosis_category" not in s and "age_group" not in s for s in scans)


def test_date_filter_prunes_partitions(spark, sf_small):
    L = Layers(spark, sf_small)
    path = new_run_dir(spark, "test-prune") + "/bronze"
    write_events(L.bronze, path)
    day = read_layer(spark, path, "2026-03-31")
    p = plan(day)
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    part_filters = scan.split("PartitionFilters: [")[1].split("]")[0]
    assert "event_date" in part_filters
    assert day.count() == L.bronze.where(F.col("event_date") == F.lit("2026-03-31").cast("date")).count()


def test_day_scan_lists_only_its_day(spark, sf_small):
    day = jobs.bronze_day_scan(spark, sf_small, "2026-03-31")
    assert day.count() and all("/event_date=2026-03-31/" in f for f in day.inputFiles())
    assert jobs.bronze_day_scan(spark, sf_small, "1990-01-01").count() == 0


def test_admits_are_combined_before_the_patient_shuffle(spark, sf_small):
    ep = plan(Layers(spark, sf_small).silver)
    limits = [line for line in ep.splitlines() if "WindowGroupLimit" in line]
    assert len(limits) == 2 and limits[0].endswith("Final") and limits[1].endswith("Partial")

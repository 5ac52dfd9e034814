"""Jobs that read whole days store them by day, so that their files don't grow with the number of wards."""

import glob

import pytest
from pyspark.sql import functions as F

from tests.test_stored_tables import lines_table
from wardflow.plans import jobs, upkeep
from wardflow.plans.layers import Layers
from wardflow.session import new_run_dir, shared_dir


@pytest.fixture(scope="module")
def two_days(spark, odd_dir):
    """A folder of tables with 12 events of 6 wards on two days."""
    path = new_run_dir(spark, "test-days")
    rows = [(f"m{i}", "ADT_A01", f"p{i}", f"W-{i % 6}", f"2026-0{1 + i // 6 * 2}-03T10:00:00", 4) for i in range(12)]
    lines_table(spark, rows).write.parquet(f"{path}/adt_events.parquet")
    for name in ("wards", "adt_broker"):
        table = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        (table if name == "wards" else table.limit(0)).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("query, run, layers", [
    (jobs.bronze_retention, "retention", {"bronze": 2, "archive": 1, "bronze_kept": 1}),
    (upkeep.combined_feed_refresh, "both-feeds", {"silver": 2}),
])
def test_a_day_of_many_wards_is_one_file(spark, two_days, query, run, layers):
    runs = f"{shared_dir(spark)}/wardflow-runs/{run}-*"
    earlier = set(glob.glob(runs))
    assert query(spark, two_days).count() > 0
    (new,) = set(glob.glob(runs)) - earlier
    stored = {name: glob.glob(f"{new}/{name}/**/*.parquet", recursive=True) for name in layers}
    assert {name: len(files) for name, files in stored.items()} == layers


def test_gold_reads_stored_events(spark, two_days):
    new_run_dir(spark, "test-gold")
    events = jobs.occupancy_events(Layers(spark, two_days))
    assert events.where(F.col("event_ts").isNotNull()).count() == 12
    assert "FileScan" not in events._jdf.queryExecution().executedPlan().toString()

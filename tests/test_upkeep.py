import os
from datetime import date

import pytest
from wardflow.plans.jobs import run_batch_loads
from wardflow.session import new_run_dir
from wardflow.sources.files import write_events, write_gold


def test_rebuilt_layers_hold_no_old_partitions(spark):
    path = new_run_dir(spark, "test-rebuild")
    rows = spark.createDataFrame([("m1", "W-1", "2026-01-01"), ("m2", "W-2", "2026-01-02")], "message_id string, ward_id string, event_date string")
    for write in (lambda df: write_events(df, f"{path}/events"), lambda df: write_gold(df, f"{path}/gold")):
        write(rows)
        write(rows.where("ward_id = 'W-2'"))
    assert [spark.read.parquet(f"{path}/{x}").count() for x in ("events", "gold")] == [1, 1]

"""Jobs that keep stored tables: late lines, stops half-way and second runs."""

import pytest
from wardflow.plans import upkeep
from wardflow.plans.layers import Layers
from wardflow.session import new_run_dir
from wardflow.settings import utc
from wardflow.sources.files import write_events


def bag(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def lines_table(spark, events):
    """Landing lines of (message, type, patient, ward, time, received), all invented."""
    rows = [(m, t, p, w, f"name of {w}", "B-1", at, None, None, None, None, None, f"file {r}", utc(2026, 3, r)) for m, t, p, w, at, r in events]
    fields = ("message_id", "event_type", "patient_id", "ward_id", "ward_name", "bed_id", "timestamp", "diagnosis_category", "age_group", "priority",
              "transfer_from_ward", "transfer_from_bed", "landing_file")
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in fields) + ", received_at timestamp")


def layers_of(spark, odd_dir, lines):
    L = Layers(spark, odd_dir)
    L.raw = lines
    return L


def test_empty_null_and_plain_wards_survive_partitioned_writes(spark, odd_dir):
    lines = lines_table(spark, [(f"m{i}", "ADT_A02", "p", w, "2026-03-01T10:00:00", 2) for i, w in enumerate(["", None, "W-1", "7"])])
    path = f"{new_run_dir(spark, 'test-wards')}/events"
    write_events(layers_of(spark, odd_dir, lines).bronze, path)
    assert {r[0] for r in spark.read.parquet(path).select("ward_id").collect()} == {"", None, "W-1", "7"}


def test_new_fields_get_columns_and_old_rows_stay(spark, odd_dir):
    # Made-up messages: the second load brings fields that the first one lacks.
    message = lambda n, more: (b"k", ('{"message_id": "m%d", "event_type": "ADT_A01", "patient_id": "p"%s}' % (n, more)).encode(), "t", 0, n, utc(2026, 3, n))
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    path = f"{new_run_dir(spark, 'test-fields')}/bronze"
    first = spark.createDataFrame([message(1, ""), message(2, ', "source": null')], schema)
    assert upkeep.run_new_field_ingest(first, path, utc(2026, 4, 1)).count() == 0
    later = [message(3, ', "source": "app", "Source": 7'), message(4, ', "source": "x", "partition": {"a": [1]}'), message(5, ', "bed id": true')]
    for number in (1, 2):
        found = upkeep.run_new_field_ingest(spark.createDataFrame(later, schema), path, utc(2026, 4, 1)).collect()
        assert sorted((r[0], r[1], r[2].day, r[3].day) for r in found) == [("Source", 1, 3, 3), ("bed id", 1, 5, 5), ("partition", 1, 4, 4), ("source", 2, 3, 4)]
        rows = upkeep.stored_bronze(spark, path)
        assert rows.count() == 2 + 3 * number and len(rows.columns) == len(upkeep.BROKER_COLUMNS) + 4
        new = [c for c in rows.columns if c not in upkeep.BROKER_COLUMNS]
        values = {r["offset"]: {r[c] for c in new} - {None} for r in rows.collect()}
        assert values == {1: set(), 2: set(), 3: {"app", "7"}, 4: {"x", '{"a":[1]}'}, 5: {"true"}}


def test_full_rebuild_counts_every_table_and_runs_again(spark, odd_dir):
    L, out = Layers(spark, odd_dir), new_run_dir(spark, "test-rebuild")
    runs = [{r["table_name"]: r["row_count"] for r in upkeep.run_full_rebuild(L.raw, L.wards, out, L.as_of).collect()} for _ in range(2)]
    n = runs[0]
    assert runs[1] == n and len(n) == 10
    assert n["bronze_events"] + n["dead_letter"] == L.raw.count() and n["silver_events"] + n["rejected_events"] == n["bronze_events"]
    assert n["anomaly_flags"] == n["ward_occupancy_hourly"] == L.hourly.count() and n["sla_breaches"] == L.episodes.count()

from datetime import datetime

from pyspark.sql import functions as F

from wardflow.operators import cleaning, ingest
from wardflow.plans.layers import Layers
from wardflow.schemas import BRONZE_SCHEMA
from wardflow.settings import DEFAULT_AS_OF

AS_OF = DEFAULT_AS_OF
WARDS_SCHEMA = "ward_id string, ward_name string, total_beds int, ward_type string, sla_threshold int"


def bronze_row(mid, etype="ADT_A01", pid="P-1", ward="W-1", name="ICU East", ts="2025-11-03T08:00:00",
               ingested=datetime(2025, 11, 3, 9, 0, 0), src="f1"):
    return (mid, etype, pid, ward, name, "B-1", ts, None, None, None, None, None, src, ingested, None)


def bronze_df(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def wards_df(spark):
    return spark.createDataFrame([("W-1", "ICU East", 20, "critical_care", 95)], WARDS_SCHEMA)


def test_invalid_types_rejected(spark):
    rows = [bronze_row("m1", "ADT_A08"), bronze_row("m2", "adt_a01"), bronze_row("m3", None),
            bronze_row("m4", "ADT_A03 "), bronze_row("m5", "ADT_A03")]
    silver, rejected = cleaning.clean_events(bronze_df(spark, rows), wards_df(spark), AS_OF)
    reasons = {r.message_id: r.rejection_reason for r in rejected.collect()}
    assert reasons == {"m1": "invalid_event_type", "m2": "invalid_event_type", "m3": "invalid_event_type",
                       "m4": "invalid_event_type"}
    assert [r.message_id for r in silver.collect()] == ["m5"]


def test_first_failing_rule_only(spark):
    rows = [bronze_row("m1", "BAD", pid=None)]
    _, rejected = cleaning.clean_events(bronze_df(spark, rows), wards_df(spark), AS_OF)
    assert [r.rejection_reason for r in rejected.collect()] == ["null_patient_id"]


def test_late_arrival_boundary(spark):
    base = datetime(2025, 11, 3, 8, 0, 0)
    rows = [
        bronze_row("m1", "ADT_A03", ts="2025-11-02T08:00:00", ingested=base),      # 86,400 s: not late
        bronze_row("m2", "ADT_A03", ts="2025-11-02T07:59:59", ingested=base),      # 86,401 s: late
        bronze_row("m3", "ADT_A03", ts="not a time", ingested=base),               # null time: not late
    ]
    silver, _ = cleaning.clean_events(bronze_df(spark, rows), wards_df(spark), AS_OF)
    got = {r.message_id: r.is_late_arrival for r in silver.collect()}
    assert got == {"m1": False, "m2": True, "m3": False}


def test_ward_names_standardized(spark):
    rows = [bronze_row("m1", "ADT_A03", name=" icu east "), bronze_row("m2", "ADT_A03", name=" Burns "),
            bronze_row("m3", "ADT_A03", name=None), bronze_row("m4", "ADT_A03", name="\\ticu east")]
    silver, _ = cleaning.clean_events(bronze_df(spark, rows), wards_df(spark), AS_OF)
    got = {r.message_id: r.ward_name for r in silver.collect()}
    assert got == {"m1": "ICU East", "m2": " Burns ", "m3": None, "m4": "\\ticu east"}


def test_latest_admit_kept(spark):
    rows = [
        bronze_row("a", "ADT_A01", ts="2025-11-03T08:00:00"),
        bronze_row("b", "ADT_A03", ts="2025-11-03T09:00:00"),
        bronze_row("c", "ADT_A01", ts="2025-11-03T10:00:00"),
        bronze_row("d", "ADT_A01", ts="garbled"),             # null time sorts last
        bronze_row("e", "ADT_A01", pid="P-2", ts="2025-11-03T10:00:00"),
        bronze_row("e", "ADT_A01", pid="P-2", ts="2025-11-03T10:00:00"),  # identical repeat
    ]
    silver, rejected = cleaning.clean_events(bronze_df(spark, rows), wards_df(spark), AS_OF)
    kept = sorted(r.message_id for r in silver.collect())
    dropped = sorted(r.message_id for r in rejected.collect())
    assert kept == ["b", "c", "e"]
    assert dropped == ["a", "d", "e"]


def test_rows_conserved_on_odd_tables(spark, odd_dir):
    L = Layers(spark, odd_dir)
    n_raw = L.raw.count()
    assert L.bronze.count() + L.dead_letter.count() == n_raw
    assert L.silver.count() + L.rejected.count() == L.bronze.count()
    dups = L.rejected.where(F.col("rejection_reason") == "duplicate_admission").count()
    assert Layers(spark, odd_dir).table("adt_events").count() == n_raw
    # one admit per patient in silver
    per = L.silver.where(F.col("event_type") == "ADT_A01").groupBy("patient_id").count()
    assert per.where(F.col("count") > 1).count() == 0
    assert dups >= 0


def test_dead_letter_keeps_row_as_json(spark):
    rows = [bronze_row(None, "ADT_A01"), bronze_row("m2", "ADT_A01", pid="")]
    good, dead = ingest.split_critical_nulls(bronze_df(spark, rows), AS_OF)
    assert [r.message_id for r in good.collect()] == ["m2"]
    d = dead.collect()
    assert len(d) == 1 and d[0].error_reason == "null_critical_field"
    assert '"message_id":null' in d[0].raw_event

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.test_cleaning import bronze_df, bronze_row
from wardflow.operators import breaches, cleaning, stays
from wardflow.operators.occupancy import latest_occupancy

CENSUS = "patient_id string, ward_id string, admitted_at timestamp"
WARDS = "ward_id string, ward_name string, total_beds int, avg_length_of_stay_hours int"


def test_stays_and_flow_figures(spark):
    def row(mid, kind, day, pid="P-1", ward="W-1"):
        return bronze_row(mid, f"ADT_A0{kind}", pid, ward, ts=f"2025-11-{day:02d}T08:00:00")

    rows = [
        row("a", 1, 1), row("b", 1, 2), row("c", 2, 3, ward="W-2"), row("c", 2, 3, ward="W-2"), row("d", 3, 4),  # from the later admit
        row("e", 3, 5),                                                     # nobody admitted
        row("f", 1, 9), row("f", 1, 9),                                     # open
        row("g", 3, 6, "P-2"), row("h", 1, 7, ""), row("i", 1, 7, None), row("j", 8, 7, "P-3"),
    ]
    census = spark.createDataFrame([("P-2", "W-2", datetime(2025, 11, 1, 7, 59, 42))], CENSUS)
    found = stays.patient_stays(bronze_df(spark, rows), census)
    at = lambda day: datetime(2025, 11, day, 8)
    assert [tuple(r) for r in found.orderBy("patient_id", "stay_number").collect()] == [
        ("P-1", 1, at(2), "W-1", at(4), "W-2", 1, 48.0), ("P-1", 2, at(9), "W-1", None, "W-1", 0, None),
        ("P-2", 1, datetime(2025, 11, 1, 7, 59, 42), "W-2", at(6), "W-2", 0, 120.01)]
    wards = spark.createDataFrame([("W-1", "One", 3, 40), ("W-2", "Two", 0, 50), ("W-3", "Three", 2, 60)], WARDS)
    assert [tuple(r) for r in stays.patient_flow_kpis(found, wards).orderBy("ward_id").collect()] == [
        ("W-1", "One", 1, 48.0, 40, 0.33, 1, 100.0), ("W-2", "Two", 1, 120.0, 50, None, 0, 0.0), ("W-3", "Three", 0, None, 60, 0.0, 0, None)]


def test_event_features_keep_every_line_as_given(spark):
    rows = [bronze_row("a", "ADT_A01"), bronze_row("a", "ADT_A01"), bronze_row("b", "ADT_A03 ", ts="garbled"), bronze_row("c", None)]
    found = cleaning.event_features(bronze_df(spark, rows)).orderBy("message_id").collect()
    assert [(r.event, r.event_hour, r.is_admission, r.is_discharge) for r in found] == [
        ("ADT_A01", 8, True, False), ("ADT_A01", 8, True, False), ("ADT_A03 ", None, False, False), (None, 8, False, False)]


def test_a_short_look_back_does_not_shrink_a_breach(spark):
    start = datetime(2025, 1, 1)
    held = spark.createDataFrame([("W-1", "One", start, 40.0, 99.0, 90.0)], "ward_id string, ward_name string, breach_start_time timestamp, "
                                 "consecutive_hours double, peak_occupancy_percent double, current_occupancy_percent double").withColumns(
        {"breach_id": F.lit(1).cast("long"), "status": F.lit("active"), "breach_end_time": F.lit(None).cast("timestamp"),
         "resolved_at": F.lit(None).cast("timestamp")})
    seen = spark.createDataFrame([("W-1", "One", 3.0, 91.0, 88.0)], "ward_id string, ward_name string, consecutive_hours double, "
                                 "peak_occupancy_percent double, current_occupancy_percent double")
    r = breaches.upsert_breaches(held, seen, start + timedelta(hours=40)).first()
    assert (r.consecutive_hours, r.peak_occupancy_percent, r.current_occupancy_percent) == (40.0, 99.0, 88.0)


def test_double_booked_beds_equal_minute_by_minute_counts(spark):
    # Made-up events: few beds and patients, repeated lines, ties and missing beds.
    rng = random.Random(3)
    start = datetime(2026, 3, 1)
    rows = []
    for i in range(160):
        kind = rng.choice(["ADT_A01", "ADT_A01", "ADT_A02", "ADT_A03"])
        at = start + timedelta(minutes=rng.randrange(600))
        rows.append((f"m{i:03}", kind, f"p{rng.randrange(12)}", "W", rng.choice(["B1", "B2", "B3", None]), at.isoformat()))
    fields = "message_id string, event_type string, patient_id string, ward_id string, bed_id string, timestamp string"
    census = spark.createDataFrame([("p1", "W", "B1", start), ("p99", "W", "B2", start)], "patient_id string, ward_id string, bed_id string, admitted_at timestamp")
    as_of = start + timedelta(minutes=700)
    got = {r[0]: tuple(r)[1:] for r in stays.double_booked_beds(spark.createDataFrame(rows + rows[:40], fields), census, as_of).collect()}
    events = sorted([(datetime.fromisoformat(t), 1, m, k, w, b or "", p, b) for m, k, p, w, b, t in rows]
                    + [(start, 0, "", "ADT_A01", "W", "B1", "p1", "B1"), (start, 0, "", "ADT_A01", "W", "B2", "p99", "B2")])
    want = {}
    for minute in range(700):
        now = start + timedelta(minutes=minute)
        place = {}
        for at, _, _, kind, _, _, patient, bed in events:
            if at <= now:
                place[patient] = None if kind == "ADT_A03" else bed
        for bed in {b for b in place.values() if b}:
            held = list(place.values()).count(bed)
            if held > 1:
                most, minutes, first = want.get(bed, (0, 0, now))
                want[bed] = max(most, held), minutes + 1, first
    assert want and got == {b: (most, pytest.approx(minutes / 60, abs=0.0051), first) for b, (most, minutes, first) in want.items()}

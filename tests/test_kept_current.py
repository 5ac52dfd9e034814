"""Streams, combined feeds and breach jobs that keep tables current, against direct versions. All events and readings are made up."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import hourly_rows
from tests.test_stored_tables import  lines_table
from wardflow.operators import breaches, forecast
from wardflow.plans import upkeep
from wardflow.plans.layers import Layers
from wardflow.session import new_run_dir
from wardflow.settings import utc


def replayed(readings, as_of):
    """The monitor run quarter hour by quarter hour; readings: {time: percent} of one ward."""
    found, active, now = [], None, min(readings)
    while now <= as_of:
        seen = sorted(t for t in readings if t <= now)
        recent = [t for t in seen if t >= now - timedelta(hours=2)]
        run = []
        for t in reversed(recent):
            if readings[t] < 85:
                break
            run.append(readings[t])
        if len(run) >= 2:
            if active is None:
                active = {"start": now, "alerts": 0, "status": "active", "resolved": None}
                found.append(active)
            active |= {"hours": float(len(run)), "peak": max(run), "now": run[0], "alerts": active["alerts"] + 1}
        if readings[seen[-1]] < 80 and active:
            active |= {"status": "resolved", "resolved": now}
            active = None
        now += timedelta(minutes=15)
    return [(b["start"], b["hours"], b["peak"], b["now"], b["status"], b["resolved"], b["alerts"]) for b in found]


def test_replayed_breaches_equal_a_sequential_monitor(spark):
    rng, start = random.Random(6), datetime(2026, 3, 28)
    wards = {f"W{w}": [rng.choice([60.0, 79.9, 80.0, 84.9, 85.0, 90.0, 96.5, 100.0]) for _ in range(rng.choice([2, 40, 96]))] for w in range(12)}
    wards["W-last"] = [70.0, 90.0, 95.0]
    rows = [(w, f"name {w}", start + timedelta(hours=i), p) for w, values in wards.items() for i, p in enumerate(values)]
    dense = spark.createDataFrame(rows, "ward_id string, ward_name string, snapshot_hour timestamp, occupancy_percent double")
    for as_of in (datetime(2026, 4, 1), datetime(2026, 3, 29, 7, 30)):
        got = defaultdict(list)
        for r in breaches.replayed_breaches(breaches.monitor_passes(dense, as_of)).orderBy("breach_start_time").collect():
            got[r["ward_id"]].append(tuple(r)[2:])
        for ward, values in wards.items():
            assert got[ward] == replayed({start + timedelta(hours=i + 1): p for i, p in enumerate(values) if start + timedelta(hours=i + 1) <= as_of}, as_of)


def test_register_keeps_explanations_when_hours_are_added(spark):
    hours = hourly_rows(spark, [70, 90, 90, 90, 70, 88, 95, 96], step=timedelta(hours=1))
    table = f"{new_run_dir(spark, 'test-register')}/breaches"
    told = lambda episodes, text: episodes.select(*breaches.REGISTER_KEYS, F.lit(text).alias("llm_explanation"), F.lit("high").alias("llm_confidence"))
    early = breaches.breach_episodes(hours.orderBy("snapshot_hour").limit(3))
    upkeep.run_breach_register(early, told(early, "first"), table)
    episodes = breaches.breach_episodes(hours)
    for _ in range(2):
        rows = upkeep.run_breach_register(episodes, told(episodes, "second"), table).orderBy("breach_start_time").collect()
        assert [(r["status"], r["consecutive_hours"], r["llm_explanation"], r["resolution_note"]) for r in rows] == [
            ("resolved", 3.0, "first", "Occupancy dropped below 80%"), ("active", 3.0, "second", None)]


def test_causes_count_the_events_of_each_breach(spark, sf_small):
    L = Layers(spark, sf_small).materialize("silver")
    episodes = L.episodes.collect()
    events = L.silver.where("ward_id is not null and event_ts is not null").select("ward_id", "event_ts", "event_type", "priority").collect()
    by_ward = defaultdict(list)
    for e in events:
        by_ward[e["ward_id"]].append(e)
    got = {(r["ward_id"], r["breach_start_time"]): r for r in breaches.breach_causes(L.episodes, L.silver).collect()}
    assert len(got) == len(episodes) > 0
    for e in episodes:
        inside = [x for x in by_ward[e["ward_id"]] if e["breach_start_time"] <= x["event_ts"] < (e["resolved_at"] or datetime.max)]
        kinds = [x["priority"] if x["priority"] in ("emergency", "elective") else "other" for x in inside if x["event_type"] == "ADT_A01"]
        r = got[e["ward_id"], e["breach_start_time"]]
        assert [r["emergency_admits"], r["elective_admits"], r["other_admits"]] == [kinds.count(k) for k in ("emergency", "elective", "other")]
        assert r["transfers_in"] == sum(x["event_type"] == "ADT_A02" for x in inside)
        assert (r["emergency_share_pct"] is None) == (not kinds)
        assert not kinds or abs(r["emergency_share_pct"] - 100 * kinds.count("emergency") / len(kinds)) <= 0.0501


def test_audit_compares_loads(spark, odd_dir):
    a, b = [r[0] for r in Layers(spark, odd_dir).wards.select("ward_id").orderBy("ward_id").limit(2).collect()]
    lines = lines_table(spark, [
        ("m1", "ADT_A01", "p1", a, "2026-03-01T10:00:00", 2), ("m2", "ADT_A01", "p2", a, "2026-03-01T10:00:00", 2), ("m3", "ADT_A01", "p1", b, "2026-03-09T10:00:00", 20),
        ("m4", "ADT_A02", "p3", None, "2026-03-01T10:00:00", 20), ("m5", "ADT_A01", "p4", "elsewhere", "2026-03-01T10:00:00", 2), ("m6", "ADT_A01", "p5", a, "2026-03-18T10:00:00", 20)])
    table = f"{new_run_dir(spark, 'test-audit')}/loads"
    upkeep.jobs.run_batch_loads(spark, lines, table)
    L = Layers(spark, odd_dir)
    rows = {r["ward_id"]: tuple(r)[1:7] for r in upkeep.run_occupancy_audit(spark.read.parquet(table), L.wards, utc(2026, 3, 15), L.as_of).collect()}
    assert rows == {a: (1, 2, 3, 1, 2, 1), b: (1, 0, 1, 1, 0, 1), None: (1, 0, 1, 1, None, None), "elsewhere": (1, 1, 1, 0, None, None)}


def test_forecasts_look_back_only_and_beat_the_last_day(spark, sf_small):
    L = Layers(spark, sf_small).materialize("hourly")
    next_week = L.as_of.date()
    rows = forecast.weekly_forecasts(L.hourly, L.wards, next_week).collect()
    assert len(rows) == 35 * L.wards.count() and all(r["forecast_admits"] >= 0 for r in rows)
    daily = {(r[0], r[1]): r[2] for r in L.hourly.groupBy("ward_id", F.to_date("snapshot_hour")).agg(F.sum("admits_count")).collect()}
    past = [r for r in rows if r["forecast_date"] < next_week]
    assert all(r["actual_admits"] == daily.get((r["ward_id"], r["forecast_date"]), 0) for r in past)
    assert all(r["actual_admits"] is None for r in rows if r["forecast_date"] >= next_week)
    own = sum(abs(r["forecast_admits"] - r["actual_admits"]) for r in past)
    assert own <= sum(abs(daily.get((r["ward_id"], r["week_start"] - timedelta(days=1)), 0) - r["actual_admits"]) for r in past)
    start = next_week - timedelta(weeks=2)
    changed = L.hourly.withColumn("admits_count", F.when(F.col("snapshot_hour") >= F.lit(start), 50).otherwise(F.col("admits_count")))
    pick = lambda found: {(r["ward_id"], r["forecast_date"]): r["forecast_admits"] for r in found if r["week_start"] <= start}
    assert pick(forecast.weekly_forecasts(changed, L.wards, next_week).collect()) == pick(rows)

"""Breach warnings against a day-by-day count, and on stored readings."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from wardflow.operators import breaches, occupancy, warning
from wardflow.plans.layers import Layers


@pytest.fixture(scope="module")
def layers(spark, data_root):
    return Layers(spark, f"{data_root}/sf0.1").materialize("hourly", "dense", "episodes")


def test_warnings_equal_a_count_day_by_day(layers):
    today = layers.as_of.date()
    readings, episodes = defaultdict(dict), defaultdict(list)
    for r in layers.dense.collect():
        readings[r["ward_id"]][r["snapshot_hour"]] = r["occupancy_percent"]
    for r in layers.episodes.collect():
        episodes[r["ward_id"]].append((r["breach_start_time"], r["resolved_at"]))
    levels = {w: {} for w in readings}
    for w, hours in readings.items():
        for hour in sorted(hours):
            levels[w][hour.date()] = hours[hour]
    want, seen = {}, defaultdict(lambda: [0, 0])
    day = min(min(x) for x in levels.values())
    last = {}
    while day <= today:
        told = []
        for w, level in last.items():
            if any(a.date() < day and (b is None or b.date() >= day) for a, b in episodes[w]):
                continue
            band = math.floor(level / warning.BAND_PERCENT)
            share = (seen["all"][1] + 0.5) / (seen["all"][0] + 5)
            begun = any(a.date() == day for a, _ in episodes[w])
            told.append((band, begun))
            if day >= today - timedelta(days=90):
                want[w, day] = (seen[band][1] + 4 * share) / (seen[band][0] + 4), None if day == today else begun
        for band, begun in told:
            for key in (band, "all"):
                seen[key][0] += 1
                seen[key][1] += begun
        last |= {w: levels[w][day] for w in levels if day in levels[w]}
        day += timedelta(days=1)
    found = {(r["ward_id"], r["warning_date"]): (r["breach_risk"], r["breached"]) for r in warning.breach_warnings(layers.dense, layers.episodes, today).collect()}
    assert found.keys() == want.keys()
    assert all(found[k][0] == pytest.approx(want[k][0]) and found[k][1] == want[k][1] for k in want)
    past = [v for v in found.values() if v[1] is not None]
    share = sum(b for _, b in past) / len(past)
    assert sum((p - b) ** 2 for p, b in past) / len(past) <= 0.9 * share * (1 - share)


def test_warnings_look_back_only(layers):
    today = layers.as_of.date()
    day = today - timedelta(days=20)
    full = layers.hourly.withColumn("occupancy_percent", F.when(F.col("snapshot_hour") >= F.lit(day), 99.0).otherwise(F.col("occupancy_percent")))
    told = lambda hourly: {(r["ward_id"], r["warning_date"]): r["breach_risk"] for r in warning.breach_warnings(
        occupancy.dense_hourly(hourly), breaches.breach_episodes(hourly), today).where(F.col("warning_date") <= F.lit(day)).collect()}
    assert told(full) == told(layers.hourly)


def test_no_readings_give_no_warnings(layers):
    assert warning.breach_warnings(layers.dense.limit(0), layers.episodes.limit(0), layers.as_of.date()).count() == 0

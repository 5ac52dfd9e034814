"""Queries checked against straightforward Python over collected rows (small
tables only), including the table copy with nulls and repeated keys."""

import math
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from wardflow.operators import anomaly
from wardflow.plans.layers import Layers


def half_away(x: Fraction) -> int:
    return int((abs(x) * 2 + 1) // 2) * (1 if x >= 0 else -1)


def round_std(vals, scale):
    n = len(vals)
    s, q = sum(vals), sum(v * v for v in vals)
    var = Fraction(n * q - s * s, n * (n - 1)) * scale * scale
    k = math.isqrt(int(var))
    while Fraction(2 * k + 1, 2) ** 2 <= var:
        k += 1
    while k > 0 and Fraction(2 * k - 1, 2) ** 2 > var:
        k -= 1
    return k


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def layers(request, spark, data_root):
    return Layers(spark, f"{data_root}/{request.param}")


def test_admission_zscores_brute_force(layers):
    rows = layers.hourly.select("ward_id", "snapshot_hour", "admits_count").collect()
    slots = defaultdict(list)
    for r in rows:
        slots[(r.ward_id, r.snapshot_hour.hour)].append((r.snapshot_hour, r.admits_count))
    want = {}
    for key, items in slots.items():
        items.sort()
        for i, (h, c) in enumerate(items):
            prev = [x for _, x in items[max(0, i - 168):i]]
            if not prev:
                want[(key[0], h)] = (None, None)
                continue
            m = half_away(Fraction(100 * sum(prev), len(prev)))
            sd = round_std(prev, 100) if len(prev) >= 2 else 0
            sd = sd or 100
            z = half_away(Fraction(1000 * (100 * c - m), sd))
            want[(key[0], h)] = (z / 1000.0, abs(z) > 2500)
    got = {(r.ward_id, r.detection_time): (r.z_score, r.is_anomaly) for r in layers.zscores.collect()}
    assert got == want


def nulls_first(t):
    return tuple((0, "") if x is None else (1, x) for x in t)


def test_rolling_baseline_and_profile_brute_force(layers):
    rows = layers.hourly.where(F.col("occupancy_percent").isNotNull()).select(
        "ward_id", "snapshot_hour", "occupancy_percent").collect()
    slots = defaultdict(list)
    for r in rows:
        slots[(r.ward_id, r.snapshot_hour.hour)].append((r.snapshot_hour, round(r.occupancy_percent * 10)))
    want, prof = {}, {}
    for (w, hod), items in slots.items():
        items.sort()
        avgs, stds = [], []
        for i, (h, t) in enumerate(items):
            frame = [x for _, x in items[max(0, i - 168):i + 1]]
            a = half_away(Fraction(sum(frame), len(frame)))
            sd = round_std(frame, 10) if len(frame) >= 2 else 0
            d = t - a
            trend = "rising" if d > 50 else "falling" if d < -50 else "stable"
            want[(w, h)] = (a / 10.0, sd / 100.0, d / 10.0, trend)
            avgs.append(a)
            stds.append(sd)
        prof[(w, hod)] = (half_away(Fraction(sum(avgs), len(avgs))) / 10.0,
                          half_away(Fraction(sum(stds), len(stds))) / 100.0, len(items))
    got = {(r.ward_id, r.snapshot_hour): (r.baseline_avg, r.baseline_std, r.delta, r.trend)
           for r in layers.rolling.collect()}
    assert got == want
    gp = {(r.ward_id, r.hour_of_day): (r.baseline_avg_occupancy, r.baseline_std_occupancy, r.sample_count)
          for r in layers.baseline.collect()}
    assert gp == prof


def test_breach_episodes_brute_force(layers):
    from datetime import timedelta
    rows = layers.hourly.where(F.col("occupancy_percent").isNotNull()).select(
        "ward_id", "snapshot_hour", "occupancy_percent").collect()
    per = defaultdict(dict)
    for r in rows:
        per[r.ward_id][r.snapshot_hour] = r.occupancy_percent
    want = set()
    for w, series in per.items():
        h, end = min(series), max(series)
        pct = None
        run = longest = 0
        peak = cur = start = None
        is_open = False
        while h <= end:
            pct = series.get(h, pct)
            peak = pct if peak is None else max(peak, pct)
            run = run + 1 if pct >= 85 else 0
            longest = max(longest, run)
            if run >= 2:
                cur = pct
                if not is_open:
                    is_open, start = True, h
            if pct < 80:
                if is_open:
                    want.add((w, start, h, float(longest), peak, cur, "resolved"))
                run = longest = 0
                peak = cur = start = None
                is_open = False
            h += timedelta(hours=1)
        if is_open:
            want.add((w, start, None, float(longest), peak, cur, "active"))
    got = {(r.ward_id, r.breach_start_time, r.resolved_at, r.consecutive_hours, r.peak_occupancy_percent,
            r.current_occupancy_percent, r.status) for r in layers.episodes.collect()}
    assert got == want

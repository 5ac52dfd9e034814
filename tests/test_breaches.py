import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tests.helpers import hourly_rows
from wardflow.operators import breaches

HOURS = dict(start=datetime(2025, 1, 1, 0), step=timedelta(hours=1))


def sequential_episodes(pcts):
    """Sequential state machine: open after two hours >= 85, resolve < 80."""
    out, run, longest, peak, cur, start, open_ = [], 0, 0, None, None, None, False
    for h, p in enumerate(pcts):
        peak = p if peak is None else max(peak, p)
        run = run + 1 if p >= 85 else 0
        longest = max(longest, run)
        if run >= 2:
            cur = p
            if not open_:
                open_, start = True, h
        if p < 80:
            if open_:
                out.append((start, h, longest, peak, cur, "resolved"))
            run, longest, peak, cur, start, open_ = 0, 0, None, None, None, False
    if open_:
        out.append((start, None, longest, peak, cur, "active"))
    return out


def to_rows(df):
    base = HOURS["start"]
    rows = []
    for r in df.orderBy("breach_start_time").collect():
        s = int((r.breach_start_time - base).total_seconds() // 3600)
        e = None if r.resolved_at is None else int((r.resolved_at - base).total_seconds() // 3600)
        rows.append((s, e, int(r.consecutive_hours), r.peak_occupancy_percent, r.current_occupancy_percent, r.status))
    return rows


def test_episode_example(spark):
    pcts = [70, 85, 90, 80, 95, 75, 85, 70, 85, 85, 100]
    e = breaches.breach_episodes(hourly_rows(spark, pcts=pcts, **HOURS))
    assert to_rows(e) == [(2, 5, 2, 95.0, 90.0, "resolved"), (9, None, 3, 100.0, 100.0, "active")]


def test_episodes_match_sequential_model(spark):
    rnd = random.Random(7)
    for _ in range(8):
        pcts = [float(rnd.choice([70, 79.9, 80, 84.9, 85, 90, 95, 100])) for _ in range(60)]
        e = breaches.breach_episodes(hourly_rows(spark, pcts=pcts, **HOURS))
        assert to_rows(e) == [(s, en, lg, float(pk), float(c), st)
                              for s, en, lg, pk, c, st in sequential_episodes(pcts)]


def test_detect_trailing_run(spark):
    as_of = datetime(2025, 1, 1, 2)
    h1 = hourly_rows(spark, pcts=[90, 84.9, 90], **HOURS)
    assert breaches.detect_breaches(h1, as_of).count() == 0
    h2 = hourly_rows(spark, pcts=[84.9, 85, 96], **HOURS)
    d = breaches.detect_breaches(h2, as_of).first()
    assert (d.consecutive_hours, d.peak_occupancy_percent) == (2.0, 96.0)


def test_resolve_needs_below_80(spark):
    as_of = datetime(2025, 1, 2)
    b = spark.createDataFrame(
        [(1, "W-1", "Ward One", datetime(2025, 1, 1), None, 3.0, 90.0, 90.0, "active", None)],
        "breach_id long, ward_id string, ward_name string, breach_start_time timestamp, breach_end_time timestamp, "
        "consecutive_hours double, peak_occupancy_percent double, current_occupancy_percent double, status string, "
        "resolved_at timestamp")
    at80 = spark.createDataFrame([("W-1", 80.0)], "ward_id string, occupancy_percent double")
    below = spark.createDataFrame([("W-1", 79.9)], "ward_id string, occupancy_percent double")
    assert breaches.resolve_breaches(b, at80, as_of).first().status == "active"
    r = breaches.resolve_breaches(b, below, as_of).first()
    assert r.status == "resolved" and r.resolved_at == as_of


def test_alerts_since_goes_on_from_the_last_alert(spark, odd_dir):
    from wardflow.plans.breaches import alerts_since
    whole = alerts_since(spark, odd_dir, None).collect()
    keys = [(r.created_at, r.ward_id) for r in whole]
    assert whole and keys == sorted(keys) and min(r.occupancy_percent for r in whole) >= 85
    middle = keys[len(keys) // 2]
    assert [(r.created_at, r.ward_id) for r in alerts_since(spark, odd_dir, *middle).collect()] == keys[len(keys) // 2 + 1:]
    assert alerts_since(spark, odd_dir, *keys[-1]).count() == 0

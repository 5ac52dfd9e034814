from datetime import date, datetime

from pyspark.sql import functions as F

from tests.helpers import hourly_rows
from wardflow.operators import anomaly, baseline


def test_rolling_baseline_example(spark):
    h = hourly_rows(spark, pcts=[50, 60, 70, 40])
    r = baseline.rolling_baseline(h).orderBy("snapshot_hour").collect()
    assert [x.baseline_avg for x in r] == [50.0, 55.0, 60.0, 55.0]
    assert [x.baseline_std for x in r] == [0.0, 7.07, 10.0, 12.91]
    assert [x.trend for x in r] == ["stable", "stable", "rising", "falling"]


def test_rolling_prior_example(spark):
    h = hourly_rows(spark, pcts=[50, 60, 70, 40])
    r = baseline.rolling_baseline_prior(h).orderBy("snapshot_hour").collect()
    assert [x.baseline_avg for x in r] == [None, 50.0, 55.0, 60.0]
    assert [x.baseline_std for x in r] == [None, None, 7.07, 10.0]


def test_baseline_profiles(spark):
    h = hourly_rows(spark, pcts=[50, 60, 70, 40])
    p = baseline.baseline_profile(baseline.rolling_baseline(h)).first()
    assert (p.baseline_avg_occupancy, p.baseline_std_occupancy, p.sample_count) == (55.0, 7.5, 4)
    d = baseline.baseline_profile_direct(h).first()
    assert (d.baseline_avg_occupancy, d.baseline_std_occupancy, d.sample_count) == (55.0, 12.91, 4)


def test_daily_summary_example(spark):
    from datetime import timedelta
    h = hourly_rows(spark, pcts=[50, 60, 70, 40], start=datetime(2025, 1, 1, 1), step=timedelta(hours=1))
    d = baseline.daily_summary(h).first()
    assert (d.avg_occupancy_percent, d.peak_occupancy_percent, d.min_occupancy_percent) == (55.0, 70.0, 40.0)


def test_zscore_example(spark):
    h = hourly_rows(spark, admits=[2, 2, 2, 2, 2, 2, 20])
    z = anomaly.admission_zscores(h).orderBy("detection_time").collect()
    assert [r.z_score for r in z] == [None, 0.0, 0.0, 0.0, 0.0, 0.0, 18.0]
    assert [r.is_anomaly for r in z] == [None, False, False, False, False, False, True]
    assert z[-1].baseline_std == 1.0


def test_inclusive_zscore_example(spark):
    h = hourly_rows(spark, admits=[2, 2, 2, 2, 2, 2, 20])
    z = anomaly.admission_zscores_inclusive(h).orderBy("detection_time").collect()
    assert len(z) == 6
    last = z[-1]
    assert (last.baseline_mean, last.baseline_std, last.z_score, last.is_anomaly) == (4.57, 6.8, 2.268, False)


def test_histogram_matches_brute_force(spark):
    vals = [-3.0, -1.5, 0.0, 0.0, 0.7, 1.2, 2.9, 4.4, 4.4]
    z = spark.createDataFrame([(v,) for v in vals] + [(None,)], "z_score double")
    got = {r.bin: r.row_count for r in anomaly.zscore_histogram(z, bins=30).collect()}
    lo, hi = min(vals), max(vals)
    w = (hi - lo) / 30
    edges = [lo + i * w for i in range(31)]
    want = {b: 0 for b in range(1, 31)}
    for v in vals:
        b = next(b for b in range(1, 31) if edges[b - 1] <= v < edges[b] or (b == 30 and v == hi))
        want[b] += 1
    assert got == want


def test_anomaly_message_format(spark):
    rows = [("W", "ICU 3B", datetime(2025, 1, 1, 7), 7, 3.115, True, 2.34, 2.25, 9, 2.5)]
    z = spark.createDataFrame(rows, "ward_id string, ward_name string, detection_time timestamp, hour_of_day int, "
                                    "z_score double, is_anomaly boolean, baseline_mean double, baseline_std double, "
                                    "current_count long, threshold_used double")
    m = anomaly.anomaly_messages(z).first().message
    assert m == "[HIGH] ICU 3B @ hour 07: z=+3.12 (count=9 vs baseline=2.3 +/- 2.3)"

from datetime import date

from tests.helpers import daily_rows
from wardflow.operators import questions, reports


def test_streak_ignores_missing_dates(spark):
    d = daily_rows(spark, [(date(2024, 1, 1), 70, 80), (date(2024, 1, 2), 70, 80), (date(2024, 1, 4), 70, 80)])
    s = questions.pressure_streaks(d).collect()
    assert len(s) == 1 and s[0].consecutive_days == 3


def test_volatility_population_std(spark):
    from datetime import datetime
    d = daily_rows(spark, [(date(2026, 3, 10 + i), v, v) for i, v in enumerate([50, 60, 70, 40])])
    r = questions.volatility_rank(d, datetime(2026, 4, 1)).first()
    assert (r.mean_occ, r.std_dev_occ, r.volatility_rank) == (55.0, 11.18, 1)


def test_peak_percentiles_all_equal(spark):
    d = daily_rows(spark, [(date(2024, 1, i), 50, 100) for i in range(1, 5)])
    r = questions.peak_percentiles(d).orderBy("report_date").collect()
    assert [x.percentile_rank for x in r] == [0.0] * 4
    assert [x.quartile for x in r] == [1, 2, 3, 4]


def test_week_numbers_keep_years_apart(spark):
    d = daily_rows(spark, [(date(2023, 1, 1), 50, 60), (date(2023, 1, 2), 50, 70), (date(2024, 1, 1), 50, 80)])
    r = questions.week_over_week(d).orderBy("year", "week_num").collect()
    assert [(x.year, x.week_num) for x in r] == [(2023, 0), (2023, 1), (2024, 1)]
    assert r[1].last_week_peak == 60.0 and r[2].last_week_peak is None and r[2].peak_change == 0.0


def test_weighted_and_unweighted_occupancy(spark):
    rows = [("W1", "A", 40, 40, 100.0, "critical"), ("W2", "B", 40, 40, 100.0, "critical"),
            ("W3", "C", 30, 30, 100.0, "critical"), ("W4", "D", 20, 0, 0.0, "normal"),
            ("W5", "E", 20, 0, 0.0, "normal"), ("W6", "F", 25, 0, 0.0, "normal"), ("W7", "G", 15, 0, 0.0, "normal")]
    cur = spark.createDataFrame(rows, "ward_id string, ward_name string, total_beds int, occupied_beds long, "
                                      "occupancy_percent double, status string")
    k = reports.capacity_kpis(cur).first()
    assert k.avg_occupancy == 42.9 and k.critical_ward_names == "A, B, C"
    assert reports.hospital_occupancy(cur).first().occupancy_pct == 58.0

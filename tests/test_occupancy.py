from datetime import datetime

from pyspark.sql import functions as F

from wardflow.operators import occupancy
from wardflow.plans.layers import Layers
from wardflow.schemas import SILVER_SCHEMA

WARDS = "ward_id string, ward_name string, total_beds int, ward_type string, sla_threshold int"


def silver_rows(spark, items):
    """items: (message_id, event_type, ward_id, event_ts[, transfer_from_ward])."""
    rows = []
    for it in items:
        mid, et, ward, t = it[:4]
        frm = it[4] if len(it) > 4 else None
        rows.append((mid, et, "P-" + mid, ward, None, "B", t.isoformat(), None, None, None, frm, None,
                     "f", t, t.date(), t, False, t, t.hour))
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_status_bands_on_rounded_percent(spark):
    # 20 beds; nets -1, 13, 14, 17, 19, 21
    nets = [-1, 13, 14, 17, 19, 21]
    wards = spark.createDataFrame([("W", "W", 20, None, None)], WARDS)
    df = spark.createDataFrame([("W", n) for n in nets], "ward_id string, net long").join(wards, "ward_id")
    got = occupancy.with_occupancy(df, "net").orderBy("net").select("occupancy_percent", "status").collect()
    assert [(r.occupancy_percent, r.status) for r in got] == [
        (0.0, "normal"), (65.0, "normal"), (70.0, "elevated"), (85.0, "warning"),
        (95.0, "critical"), (100.0, "critical")]


def test_clamp_after_running_sum(spark):
    # 2 beds; hourly nets -2, +1, +4, -1 -> occupied 0, 0, 2, 2
    items, k = [], 0
    for h, net in enumerate([-2, 1, 4, -1]):
        et = "ADT_A01" if net > 0 else "ADT_A03"
        for _ in range(abs(net)):
            items.append((f"m{k}", et, "W", datetime(2025, 1, 1, h, 5)))
            k += 1
    wards = spark.createDataFrame([("W", "Ward", 2, None, None)], WARDS)
    h = occupancy.hourly_occupancy(silver_rows(spark, items), wards).orderBy("snapshot_hour")
    assert [r.occupied_beds for r in h.collect()] == [0, 0, 2, 2]


def test_unknown_ward_kept_with_null_capacity(spark):
    items = [("a", "ADT_A01", "W-X", datetime(2025, 1, 1, 1))]
    wards = spark.createDataFrame([("W", "Ward", 2, None, None)], WARDS)
    r = occupancy.hourly_occupancy(silver_rows(spark, items), wards).first()
    assert r.ward_id == "W-X" and r.total_beds is None and r.occupancy_percent is None and r.status is None


def test_current_equals_last_hourly_row(spark, odd_dir):
    L = Layers(spark, odd_dir)
    last = L.hourly.groupBy("ward_id").agg(F.max_by(F.struct("occupied_beds", "occupancy_percent", "status"),
                                                    "snapshot_hour").alias("l"))
    j = L.current.join(last, "ward_id", "full_outer")
    bad = j.where(~(F.col("occupied_beds").eqNullSafe(F.col("l.occupied_beds"))
                    & F.col("occupancy_percent").eqNullSafe(F.col("l.occupancy_percent"))
                    & F.col("status").eqNullSafe(F.col("l.status"))))
    assert bad.count() == 0
    assert L.hourly.where((F.col("occupancy_percent") < 0) | (F.col("occupancy_percent") > 100)).count() == 0


def test_dense_series_carries_values(spark):
    from tests.helpers import hourly_rows
    from datetime import timedelta
    h = hourly_rows(spark, pcts=[10, 20], start=datetime(2025, 1, 1, 0), step=timedelta(hours=3))
    d = occupancy.dense_hourly(h).orderBy("snapshot_hour").collect()
    assert [r.occupancy_percent for r in d] == [10.0, 10.0, 10.0, 20.0]

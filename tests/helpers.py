"""Builders of small hourly and daily tables for golden cases."""

from datetime import datetime, timedelta

from pyspark.sql import types as T

HOURLY_SCHEMA = T.StructType([
    T.StructField("ward_id", T.StringType()),
    T.StructField("ward_name", T.StringType()),
    T.StructField("snapshot_hour", T.TimestampType()),
    T.StructField("occupied_beds", T.LongType()),
    T.StructField("total_beds", T.IntegerType()),
    T.StructField("occupancy_percent", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("admits_count", T.LongType()),
    T.StructField("discharges_count", T.LongType()),
    T.StructField("transfers_count", T.LongType()),
])


def hourly_rows(spark, pcts=None, admits=None, start=datetime(2025, 1, 1, 7), step=timedelta(days=1),
                ward="W-1", name="Ward One"):
    """One slot (same hour each day) unless `step` says otherwise."""
    n = len(pcts if pcts is not None else admits)
    rows = []
    for i in range(n):
        p = float(pcts[i]) if pcts is not None else 50.0
        a = int(admits[i]) if admits is not None else 0
        rows.append((ward, name, start + i * step, 10, 20, p, "normal", a, 0, 0))
    return spark.createDataFrame(rows, HOURLY_SCHEMA)


DAILY_SCHEMA = T.StructType([
    T.StructField("ward_id", T.StringType()),
    T.StructField("ward_name", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("avg_occupancy_percent", T.DoubleType()),
    T.StructField("peak_occupancy_percent", T.DoubleType()),
    T.StructField("min_occupancy_percent", T.DoubleType()),
    T.StructField("total_admits", T.LongType()),
    T.StructField("total_discharges", T.LongType()),
    T.StructField("sla_breach_hours", T.LongType()),
])


def daily_rows(spark, items, ward="W-1", name="Ward One"):
    """items: (date, avg, peak) tuples."""
    rows = [(ward, name, d, float(a), float(p), 0.0, 0, 0, 0) for d, a, p in items]
    return spark.createDataFrame(rows, DAILY_SCHEMA)

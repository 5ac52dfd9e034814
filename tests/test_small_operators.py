from datetime import date, datetime

from pyspark.sql import functions as F

from tests.helpers import hourly_rows
from wardflow.operators import cleaning, serving
from wardflow.operators.baseline import daily_summary
from wardflow.sources.tables import publish_table


def test_union_events_fills_missing_columns(spark):
    a = spark.createDataFrame([("m1", "x")], "message_id string, a string")
    b = spark.createDataFrame([("m2", 1)], "message_id string, b long")
    u = cleaning.union_events(a, b).orderBy("message_id").collect()
    assert [(r.message_id, r.a, r.b) for r in u] == [("m1", "x", None), ("m2", None, 1)]


def test_coerce_timestamps(spark):
    df = spark.createDataFrame([("2025-01-01 10:00:00", "bad", "x")], "event_time string, updated_at string, note string")
    r = cleaning.coerce_timestamps(df).first()
    assert r.event_time == datetime(2025, 1, 1, 10) and r.updated_at is None and r.note == "x"


def test_upsert_daily_is_idempotent(spark):
    from datetime import timedelta
    h = hourly_rows(spark, pcts=[50, 60, 70, 40], start=datetime(2025, 1, 1, 1), step=timedelta(hours=12))
    d = daily_summary(h)
    once = serving.upsert_daily(d, h, date(2025, 1, 1))
    twice = serving.upsert_daily(once, h, date(2025, 1, 1))
    assert once.count() == d.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_publish_table_as_view(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert publish_table(df, "wardflow_test_view").count() == 1
    assert spark.sql("select sum(x) s from wardflow_test_view").first().s == 1

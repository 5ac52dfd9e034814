"""Forecasts of daily admissions, a week at a time.

A ward's level is its mean over the last weeks, which evens out surges of a few days;
the shape of the week is that of the whole hospital, as single wards admit too few
patients a day to show one. Each week is forecast from earlier days only, so past
weeks show how good the method is.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL_DAYS = 28
SHAPE_DAYS = 56
PAST_WEEKS = 4


def weekly_forecasts(hourly: DataFrame, wards: DataFrame, next_week: date, past_weeks: int = PAST_WEEKS) -> DataFrame:
    """Per ward and day, the forecast admissions of the week from `next_week` and of the weeks before it.

    Returns ward_id, forecast_date, week_start, horizon_day, forecast_admits and
    actual_admits, which is null from `next_week` on. Days without hourly rows have no
    admissions; before the first admission the forecast is zero.
    """
    daily = hourly.where("admits_count > 0").groupBy("ward_id", F.to_date("snapshot_hour").alias("day")).agg(F.sum("admits_count").cast("long").alias("admits"))
    daily = daily.checkpoint(eager=True)
    weeks = F.array(*[F.lit(next_week - timedelta(weeks=w)) for w in range(past_weeks, -1, -1)])

    def before(days: int) -> DataFrame:
        """Each day once for every week that may look back on it."""
        told = F.filter(weeks, lambda week: (F.col("day") < week) & (F.col("day") >= F.date_sub(week, days)))
        return daily.withColumn("week_start", F.explode(told))

    level = before(LEVEL_DAYS).groupBy("ward_id", "week_start").agg((F.sum("admits") / LEVEL_DAYS).alias("level"))
    # Seven rows for each week at most.
    by_weekday = before(SHAPE_DAYS).groupBy("week_start", F.weekday("day").alias("weekday")).agg(F.sum("admits").alias("admits"))
    total = by_weekday.groupBy("week_start").agg(F.sum("admits").alias("total"))
    shape = by_weekday.join(total, "week_start").select("week_start", "weekday", (7 * F.col("admits") / F.col("total")).alias("share"))
    asked = wards.select("ward_id", F.explode(weeks).alias("week_start")).withColumn("horizon_day", F.explode(F.sequence(F.lit(1), F.lit(7))))
    asked = asked.withColumn("forecast_date", F.date_add("week_start", F.col("horizon_day") - 1)).withColumn("weekday", F.weekday("forecast_date"))
    asked = asked.join(shape, ["week_start", "weekday"], "left")
    actual = daily.select("ward_id", F.col("day").alias("forecast_date"), "admits")
    told = asked.join(level, ["ward_id", "week_start"], "left").join(actual, ["ward_id", "forecast_date"], "left")
    return told.select(
        "ward_id", "forecast_date", "week_start", "horizon_day",
        F.round(F.coalesce("level", F.lit(0.0)) * F.coalesce("share", F.lit(0.0)), 2).alias("forecast_admits"),
        F.when(F.col("forecast_date") < F.lit(next_week), F.coalesce("admits", F.lit(0))).cast("long").alias("actual_admits"))

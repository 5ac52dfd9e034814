"""Warnings of wards that may overfill within the day.

A ward that starts a day nearly full is likelier to reach a breach. How much likelier
is counted from earlier days: of all ward-days that began in the same band of
occupancy, the share on which a breach began.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BAND_PERCENT = 5
# Ward-days that the share of all bands counts for in one band, and those of an assumed first share.
SHARED_DAYS = 4
FIRST_DAYS, FIRST_SHARE = 5, 0.1
_ALL = -1


def _days(first: Column, last: Column) -> Column:
    """Rows for the days from first to last; none where last is earlier."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def breach_warnings(dense: DataFrame, episodes: DataFrame, today: date, past_days: int = 90) -> DataFrame:
    """The risk that a breach begins, per ward and day, for today and the days before it.

    Takes the dense hourly series and the breach episodes found in it. Returns ward_id,
    warning_date, breach_risk and breached, which is null for today. A ward has a row
    for each day after its first reading unless a breach is open as the day starts.
    Each risk comes from earlier days only. A ward without new readings keeps its last level.
    """
    day = lambda name: F.to_date(name)
    closing = dense.groupBy("ward_id", day("snapshot_hour").alias("day")).agg(F.max_by("occupancy_percent", "snapshot_hour").alias("level"))
    following = F.lead("day").over(Window.partitionBy("ward_id").orderBy("day"))
    starts = closing.withColumn("last", F.least(F.coalesce(following, F.lit(today)), F.lit(today)))
    starts = starts.select("ward_id", F.floor(F.col("level") / BAND_PERCENT).cast("int").alias("band"), _days(F.date_add("day", 1), F.col("last")).alias("warning_date"))
    still_open = episodes.select("ward_id", _days(F.date_add(day("breach_start_time"), 1), F.coalesce(day("resolved_at"), F.lit(today))).alias("warning_date"))
    begun = episodes.select("ward_id", day("breach_start_time").alias("warning_date"), F.lit(True).alias("begun")).distinct()
    calm = (starts.join(still_open, ["ward_id", "warning_date"], "left_anti").join(begun, ["ward_id", "warning_date"], "left")
            .select("ward_id", "warning_date", "band", F.coalesce("begun", F.lit(False)).alias("breached")).checkpoint(eager=True))

    # One row for each day and band, and one for the day over all bands.
    counts = (calm.withColumn("band", F.explode(F.array("band", F.lit(_ALL)))).groupBy("band", "warning_date")
              .agg(F.count("*").alias("n"), F.count_if("breached").alias("hits")))
    earlier = Window.partitionBy("band").orderBy("warning_date").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("band", "warning_date", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("n", "hits")))
    overall = counts.where(F.col("band") == _ALL).select(
        "warning_date", ((F.col("hits") + FIRST_DAYS * FIRST_SHARE) / (F.col("n") + FIRST_DAYS)).alias("share"))
    risks = counts.join(overall, "warning_date").select(
        "band", "warning_date", ((F.col("hits") + SHARED_DAYS * F.col("share")) / (F.col("n") + SHARED_DAYS)).alias("breach_risk"))
    asked = calm.where(F.col("warning_date") >= F.date_sub(F.lit(today), past_days))
    return asked.join(risks, ["band", "warning_date"]).select(
        "ward_id", "warning_date", "breach_risk", F.when(F.col("warning_date") < F.lit(today), F.col("breached")).alias("breached"))

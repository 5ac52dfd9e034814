"""Silver: the five cleaning rules.

1. null ``patient_id``            -> rejected ``null_patient_id``
2. ``event_type`` not exactly one of the three ADT types -> ``invalid_event_type``
3. late arrivals are flagged (kept)
4. ward names are standardized against the ward vocabulary
5. only each patient's latest admit is kept -> others ``duplicate_admission``

A row is rejected for its first failing rule only, and silver plus rejected
equals bronze.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.timeparse import parse_event_ts
from wardflow.schemas import BRONZE_COLUMNS, REJECTED_COLUMNS, SILVER_COLUMNS
from wardflow.settings import ADMIT, DEFAULT_SETTINGS, DISCHARGE, Settings


def name_key(name) -> Column:
    """Matching key of a ward name: upper-cased, trimmed of spaces (U+0020) only."""
    c = F.col(name) if isinstance(name, str) else name
    return F.upper(F.trim(c))


def ward_vocabulary(wards: DataFrame) -> DataFrame:
    """(name_key, standard_name): one standard spelling per matching key."""
    return (
        wards.where(F.col("ward_name").isNotNull())
        .groupBy(name_key("ward_name").alias("name_key"))
        .agg(F.min("ward_name").alias("standard_name"))
    )


def standardize_ward_names(df: DataFrame, wards: DataFrame) -> DataFrame:
    """Replace ward_name by its standard spelling when its key matches a ward;
    unknown names stay exactly as they were. The vocabulary is a dimension, so
    the join is planned as a broadcast when its size is under the threshold."""
    vocab = ward_vocabulary(wards)
    cols = df.columns
    out = df.join(vocab, name_key(df["ward_name"]) == vocab["name_key"], "left")
    return out.select(
        *[F.coalesce(vocab["standard_name"], df["ward_name"]).alias(c) if c == "ward_name" else df[c]
          for c in cols]
    )


def rejection_reason(s: Settings = DEFAULT_SETTINGS) -> Column:
    """Reason of the first failing validation rule, null when both pass."""
    valid_type = F.coalesce(F.col("event_type").isin(*s.event_types), F.lit(False))
    return (
        F.when(F.col("patient_id").isNull(), "null_patient_id")
        .when(~valid_type, "invalid_event_type")
    )


def add_event_time(df: DataFrame, as_of: datetime, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add event_ts, is_late_arrival, processed_at and event_hour."""
    ts = parse_event_ts("timestamp")
    age = F.unix_seconds(F.col("ingestion_timestamp")) - F.unix_seconds(F.col("event_ts"))
    return (
        df.withColumn("event_ts", ts)
        .withColumn("is_late_arrival", F.coalesce(age > s.late_seconds, F.lit(False)))
        .withColumn("processed_at", F.lit(as_of).cast("timestamp"))
        .withColumn("event_hour", F.hour("event_ts"))
    )


def dedup_admissions(df: DataFrame, precedence: tuple = ()) -> tuple[DataFrame, DataFrame]:
    """(kept, admits): exactly one admit per patient_id survives.

    Kept is the admit with the latest event_ts (nulls last), then the greatest
    message_id, `precedence` columns and delivery time; a hash of the whole row
    breaks any further tie, so the choice is the same on every run even between
    copies that differ only in, say, a missing ward name. Only these fields and
    the columns that a query needs are shuffled, and every task first drops what
    loses within its own rows, so a patient id carrying a large share of all rows
    does not overload one task. Dropped admits are ``admits`` minus ``kept`` as
    multisets; use ``dropped_admits`` on the columns you need.
    """
    admits = df.where(F.col("event_type") == ADMIT)
    order = [F.col(c).desc_nulls_last() for c in ("event_ts", "message_id", *precedence, "ingestion_timestamp", "_mark")]
    rank = F.row_number().over(Window.partitionBy("patient_id").orderBy(*order))
    # A name counts by its key, which is the same before and after it is standardized.
    mark = F.xxhash64(*[name_key(c) if c == "ward_name" else F.col(c) for c in df.columns])
    ranked = admits.withColumn("_mark", mark).withColumn("_rank", rank)
    return ranked.where(F.col("_rank") == 1).select(*df.columns), admits


def dropped_admits(admits: DataFrame, kept: DataFrame, cols: list[str]) -> DataFrame:
    """Admits not kept, on the given columns: a multiset difference, which
    equals the projection of the full difference because kept rows are a
    sub-multiset of the admits."""
    return admits.select(*cols).exceptAll(kept.select(*cols))


def with_kept_admit(dropped: DataFrame, kept: DataFrame) -> DataFrame:
    """Attach kept_message_id and kept_event_ts of the patient's kept admit."""
    k = kept.select(
        "patient_id",
        F.col("message_id").alias("kept_message_id"),
        F.col("event_ts").alias("kept_event_ts"),
    )
    return dropped.join(k, "patient_id")


def check_events(bronze: DataFrame, as_of: datetime, s: Settings = DEFAULT_SETTINGS,
                 carry: tuple = ()) -> tuple[DataFrame, DataFrame]:
    """Rules 1 to 3, which judge each row by itself: (passed, failed), failed rows with their ``_reason``."""
    tagged = add_event_time(bronze.select(*BRONZE_COLUMNS, *carry), as_of, s).withColumn(
        "_reason", rejection_reason(s)
    )
    failed = tagged.where(F.col("_reason").isNotNull())
    return tagged.where(F.col("_reason").isNull()).drop("_reason"), failed


def rejected_rows(failed: DataFrame, dropped: DataFrame, as_of: datetime) -> DataFrame:
    """Rejected rows with their reason: those that failed a check, and admissions that lost to a later one."""
    return failed.select(*REJECTED_COLUMNS, F.col("_reason").alias("rejection_reason")).unionByName(
        dropped.withColumn("rejection_reason", F.lit("duplicate_admission"))
    ).withColumn("rejected_at", F.lit(as_of).cast("timestamp"))


def clean_events(bronze: DataFrame, wards: DataFrame, as_of: datetime, s: Settings = DEFAULT_SETTINGS,
                 precedence: tuple = ()) -> tuple[DataFrame, DataFrame]:
    """Bronze -> (silver, rejected). See the module docstring for the rules.

    `precedence` names further columns of `bronze`, kept in silver: of admissions
    equal in time and message id, the one with their greatest values stays."""
    passed, failed = check_events(bronze, as_of, s, precedence)
    others = passed.where(~F.coalesce(F.col("event_type") == ADMIT, F.lit(False)))
    kept, admits = dedup_admissions(passed, precedence)
    cols = [*SILVER_COLUMNS, *precedence]
    # Names don't decide which rows stay, so one join standardizes all that do.
    silver = standardize_ward_names(others.select(*cols).unionByName(kept.select(*cols)), wards)
    dropped = standardize_ward_names(dropped_admits(admits, kept, list(REJECTED_COLUMNS)), wards)
    return silver, rejected_rows(failed, dropped, as_of)


def admission_duplicates(bronze: DataFrame, wards: DataFrame, as_of: datetime,
                         s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Admits dropped by rule 5, each beside the admit that was kept."""
    tagged = add_event_time(bronze.select(*BRONZE_COLUMNS), as_of, s)
    passed = tagged.where(rejection_reason(s).isNull())
    kept, admits = dedup_admissions(passed)
    dropped = dropped_admits(admits, kept, ["message_id", "patient_id", "event_ts"])
    return with_kept_admit(dropped, kept).select(
        "message_id", "patient_id", "event_ts", "kept_message_id", "kept_event_ts"
    )


def union_events(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from a frame are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def both_feeds(file_bronze: DataFrame, broker_bronze: DataFrame) -> DataFrame:
    """The bronze rows of the landing files and the broker as one table. `feed` is 'file' or
    'broker', so that the file's row is the greater one where a patient's admission came by both."""
    feeds = file_bronze.withColumn("feed", F.lit("file")), broker_bronze.withColumn("feed", F.lit("broker"))
    return union_events(*feeds).select(*BRONZE_COLUMNS, "feed")


def event_features(raw: DataFrame) -> DataFrame:
    """Raw events as an analysis table: short names, parsed time, date and hour,
    and marks of admissions and discharges. Nothing is cleaned or left out."""
    is_type = lambda t: F.coalesce(F.col("event_type") == t, F.lit(False))
    return raw.select(
        "message_id", F.col("event_type").alias("event"), F.col("ward_name").alias("ward"), "patient_id",
        parse_event_ts("timestamp").alias("event_time"), is_type(ADMIT).alias("is_admission"), is_type(DISCHARGE).alias("is_discharge"),
    ).select("message_id", "event", "ward", "patient_id", "event_time", F.to_date("event_time").alias("event_date"),
             F.hour("event_time").alias("event_hour"), "is_admission", "is_discharge")


def coerce_timestamps(df: DataFrame) -> DataFrame:
    """Parse every text column whose name contains 'time' or 'date' or ends in
    '_at' as a timestamp; values that do not parse become null."""
    out = df
    for f in df.schema.fields:
        n = f.name.lower()
        if f.dataType.simpleString() == "string" and ("time" in n or "date" in n or n.endswith("_at")):
            out = out.withColumn(f.name, F.try_to_timestamp(F.col(f.name)))
    return out

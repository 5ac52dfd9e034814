"""Bronze: raw events stamped with ingestion metadata, and the dead letter."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.timeparse import event_date_of
from wardflow.schemas import BRONZE_COLUMNS
from wardflow.settings import CRITICAL_FIELDS, EVENT_FIELDS


def bronze_metadata(raw: DataFrame, source_col: str = "landing_file",
                    ingested_col: str = "received_at") -> DataFrame:
    """Add ``source_file``, ``ingestion_timestamp`` and ``event_date`` (the UTC
    date of the event time text, null when it does not parse)."""
    return raw.select(
        *EVENT_FIELDS,
        F.col(source_col).alias("source_file"),
        F.col(ingested_col).cast("timestamp").alias("ingestion_timestamp"),
        event_date_of("timestamp").alias("event_date"),
    )


def has_critical_fields() -> Column:
    """True when message_id, patient_id and event_type are all non-null."""
    cond = F.lit(True)
    for c in CRITICAL_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return cond


def raw_event_json() -> Column:
    """The twelve event fields as one JSON object (nulls written as null)."""
    return F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})


def split_critical_nulls(bronze: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """(good, dead): rows missing a critical field go to the dead letter with
    reason ``null_critical_field``. Empty strings pass."""
    ok = has_critical_fields()
    good = bronze.where(ok).select(*BRONZE_COLUMNS)
    dead = bronze.where(~ok).select(
        raw_event_json().alias("raw_event"),
        F.col("ingestion_timestamp"),
        F.lit(as_of).cast("timestamp").alias("error_timestamp"),
        F.lit("null_critical_field").alias("error_reason"),
    )
    return good, dead


def ingest_bronze(raw: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """Landing rows -> (bronze, dead letter). Bronze + dead letter = input."""
    return split_critical_nulls(bronze_metadata(raw), as_of)

"""Fixed schemas of the layers. Every event field is a nullable string, so that
bad rows reach the quality rules instead of failing the read."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wardflow.settings import EVENT_FIELDS

EVENT_SCHEMA = StructType([StructField(f, StringType(), True) for f in EVENT_FIELDS])

BRONZE_SCHEMA = StructType(
    EVENT_SCHEMA.fields
    + [
        StructField("source_file", StringType(), True),
        StructField("ingestion_timestamp", TimestampType(), True),
        StructField("event_date", DateType(), True),
    ]
)

SILVER_SCHEMA = StructType(
    BRONZE_SCHEMA.fields
    + [
        StructField("event_ts", TimestampType(), True),
        StructField("is_late_arrival", BooleanType(), True),
        StructField("processed_at", TimestampType(), True),
        StructField("event_hour", IntegerType(), True),
    ]
)

DEAD_LETTER_SCHEMA = StructType(
    [
        StructField("raw_event", StringType(), True),
        StructField("ingestion_timestamp", TimestampType(), True),
        StructField("error_timestamp", TimestampType(), True),
        StructField("error_reason", StringType(), True),
    ]
)

REJECTED_COLUMNS = (
    "message_id", "event_type", "patient_id", "ward_id", "ward_name", "timestamp", "bed_id",
)

BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

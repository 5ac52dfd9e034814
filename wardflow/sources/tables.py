"""Source tables, stored as one Parquet data set per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.settings import EVENT_FIELDS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing-zone ADT feed as delivered: the twelve event fields as text,
    the landing file each line came in and when it landed."""
    df = read_table(spark, tables_dir, "adt_events")
    return df.select(
        *[F.col(c).cast("string").alias(c) for c in EVENT_FIELDS],
        F.col("landing_file").cast("string").alias("landing_file"),
        F.col("received_at").cast("timestamp").alias("received_at"),
    )


def flatten_wards(wards: DataFrame) -> DataFrame:
    """The nested ward configuration as a flat dimension, one row per ward."""
    return wards.select(
        "ward_id",
        "ward_name",
        F.col("total_beds").cast("int").alias("total_beds"),
        F.col("avg_length_of_stay_hours").cast("int").alias("avg_length_of_stay_hours"),
        "ward_type",
        F.col("sla_threshold").cast("int").alias("sla_threshold"),
        F.col("normal_admission_rate.min").cast("int").alias("normal_rate_min"),
        F.col("normal_admission_rate.max").cast("int").alias("normal_rate_max"),
        F.col("spike_admission_rate.min").cast("int").alias("spike_rate_min"),
        F.col("spike_admission_rate.max").cast("int").alias("spike_rate_max"),
        F.size("diagnosis_categories").cast("int").alias("diagnosis_count"),
    )


def load_wards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ward dimension (flattened) from the `wards` table."""
    return flatten_wards(read_table(spark, tables_dir, "wards"))


def load_wards_json(spark: SparkSession, path: str) -> DataFrame:
    """The ward dimension from a ward-config JSON document ``{"wards": [...]}``."""
    doc = spark.read.option("multiLine", True).json(path)
    return flatten_wards(doc.select(F.inline("wards")))


def publish_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Expose a layer to SQL under `name`: as a temporary view, or, with
    `path`, as a table written there (replaced) and registered by name.
    Returns the published table as read back through its name."""
    spark = df.sparkSession
    if path is None:
        df.createOrReplaceTempView(name)
    else:
        df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return spark.table(name)

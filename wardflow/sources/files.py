"""Landing JSON files and Parquet layers."""

from __future__ import annotations

from datetime import date as calendar_date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardflow.schemas import EVENT_SCHEMA
from wardflow.settings import EVENT_FIELDS


def read_events_json(spark: SparkSession, path: str) -> DataFrame:
    """Line-delimited JSON events with the fixed twelve-field schema; missing
    keys read as null. Adds ``landing_file`` (the file each line came from)."""
    df = spark.read.schema(EVENT_SCHEMA).option("mode", "PERMISSIVE").json(path)
    return df.select(*EVENT_FIELDS, F.col("_metadata.file_path").alias("landing_file"))


def read_events_json_array(spark: SparkSession, path: str, with_fields: tuple = ()) -> DataFrame:
    """Files holding one (possibly indented) JSON array of events each.

    Read as JSON lines such files give all-null rows; here each file is parsed
    as a whole document and its array elements become rows. `with_fields`
    names extra string keys to keep (e.g. landing metadata).
    """
    schema = StructType(EVENT_SCHEMA.fields + [StructField(f, StringType(), True) for f in with_fields])
    df = spark.read.schema(schema).option("multiLine", True).json(path)
    return df.select(*EVENT_FIELDS, *with_fields, F.col("_metadata.file_path").alias("landing_file"))


def read_layer(spark: SparkSession, path: str, date: str | None = None, schema: StructType | None = None) -> DataFrame:
    """Scan a Parquet layer partitioned by ``event_date``; with `date` (ISO), only
    that day's partitions are listed and read (partition pruning)."""
    reader = spark.read.option("basePath", path)
    reader = reader if schema is None else reader.schema(schema)
    if date is None:
        return reader.parquet(path)
    try:
        day = reader.parquet(f"{path}/event_date={calendar_date.fromisoformat(date)}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        day = spark.createDataFrame([], schema or reader.parquet(path).schema)  # no rows on that day
    return day.where(F.col("event_date") == F.lit(date).cast("date"))


def read_files(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a table of many folders by its files alone, without columns from the folders' names.

    Spark takes time with the square of the number of folders to find those columns.
    """
    reader = spark.read.option("recursiveFileLookup", True).options(**SMALL_FILES)
    return (reader if schema is None else reader.schema(schema)).parquet(path)


def read_events(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a whole event layer as `write_events` stores it, with event_date from the path of each file."""
    day = F.regexp_extract("_metadata.file_path", "^.*/event_date=([^/]*)/", 1)
    return read_files(spark, path, schema).withColumn("event_date", day.try_cast("date"))


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None where there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def with_ward_folder(df: DataFrame) -> DataFrame:
    """Add `ward`, a copy of ward_id to partition files by.

    Spark reads an empty partition value back as null, so ward_id itself stays in the files.
    """
    return df.withColumn("ward", F.col("ward_id"))


BY_DATE = ("event_date",)

# For layers of many small files. On local and mounted disks Hadoop may start a process for each permission that it sets:
# several for a file with a checksum file beside it, fewer without. Parquet's pages hold checksums of their own.
SMALL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def writing_tasks(spark: SparkSession) -> int:
    """How many tasks share the writing of many small files, which take time by their number rather than their bytes."""
    return max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def by_date_and_ward(df: DataFrame) -> DataFrame:
    """Rows with their ward folder, dealt so that one task writes each folder and few tasks share a date."""
    return with_ward_folder(df).repartitionByRange(writing_tasks(df.sparkSession), "event_date", "ward")


def write_events(df: DataFrame, path: str, mode: str = "overwrite",
                 partition_cols: tuple = ("event_date", "ward")) -> None:
    """Write an event layer partitioned by date and ward, or BY_DATE alone: a
    folder for each ward and day costs more than its few rows where there are
    many wards, and a job that reads whole days gains nothing from it.

    Rows are first clustered by the partition columns, so each task writes few
    files per partition instead of one file per (task, partition) pair. By date
    alone, adaptive execution splits a day that is too large for one task and
    merges small ones.
    """
    cols = list(partition_cols)
    if "ward" in cols:
        out = by_date_and_ward(df)
    else:
        out = df.hint("rebalance", *cols) if cols else df
    # An overwrite replaces the whole layer, also partitions that the new rows lack.
    w = out.write.mode(mode).options(partitionOverwriteMode="static", **SMALL_FILES)
    if cols:
        w = w.partitionBy(*cols)
    w.parquet(path)


def write_gold(df: DataFrame, path: str, partition_cols: tuple = ("ward",)) -> None:
    """Replace a whole gold table, partitioned by ward."""
    cols = list(partition_cols)
    df = with_ward_folder(df) if "ward" in cols else df
    out = df.repartition(writing_tasks(df.sparkSession), *cols) if cols else df
    w = out.write.mode("overwrite").options(partitionOverwriteMode="static", **SMALL_FILES)
    if cols:
        w = w.partitionBy(*cols)
    w.parquet(path)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Append dead-letter or rejected rows to an unpartitioned table."""
    df.write.mode("append").parquet(path)

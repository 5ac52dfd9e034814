"""Helpers shared by the text operators: tables, saved steps and Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.session import shared_dir

BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a fresh folder below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/wardflow-text/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared folder and read from there.

    Later steps neither compute them again nor lose them with an executor.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Ends the session's Arrow batches at BATCH_BYTES, so that long texts take no more memory than short ones."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def column(name: str) -> Column:
    """A top-level column, whatever characters its name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_report(df: DataFrame, inputs: Sequence[str], carry: Sequence[str], report: str,
                compute: Callable[[list[pa.Array]], list[pa.Array]]) -> DataFrame:
    """Report columns computed from Arrow batches, beside the struct `row` of the carried columns.

    `compute` gets the input columns of a batch and returns one array for each
    field of the schema string `report`. Carried columns stay in their struct, so
    their names can't clash with the report's. Inputs that are carried too go to
    Python once.
    """
    bound_batches(df.sparkSession)
    carry = list(carry)
    others = [c for c in inputs if c not in carry]
    source = df.select(F.struct(*(column(c) for c in carry)).alias("row"),
                       *(column(c).alias(f"in_{i}") for i, c in enumerate(others)))
    fields = T.StructType.fromDDL(report)
    names = ["row", *fields.names]
    schema = T.StructType([source.schema["row"], *fields.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row = batch.column(0)
                given = [row.field(carry.index(c)) if c in carry else batch.column(1 + others.index(c)) for c in inputs]
                yield pa.RecordBatch.from_arrays([row, *compute(given)], names=names)

    return source.mapInArrow(run, schema)

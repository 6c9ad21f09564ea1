"""Helpers the corpus operators share: whole rows as one column, and tables in shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """A new folder for intermediate tables, under `spark.checkpoint.dir`.

    Executors and the driver must all reach it. Only a local session may do without the setting.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="corpus-")
    return f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """`df` written once and read back: later steps neither recompute it nor depend on executors."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def nested(df: DataFrame, leave_out: str | None = None, **inputs: Column) -> DataFrame:
    """All columns of `df` but one as the struct `row`, beside the named inputs; no names can clash."""
    whole = F.struct(*[F.col(f"`{name}`") for name in df.columns if name != leave_out])
    return df.select(whole.alias("row"), *[value.alias(name) for name, value in inputs.items()])


def unnested(df: DataFrame, **results: Column) -> DataFrame:
    """The columns in `row`, then the results; a result replaces a column of the same name."""
    names = [n for n in df.schema["row"].dataType.names if n.lower() not in {r.lower() for r in results}]
    kept = [F.col("row").getField(n).alias(n) for n in names]
    return df.select(*kept, *[value.alias(name) for name, value in results.items()])


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Arrow batches in smaller parts, so that what a task builds from long texts stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        del batch
        pa.default_memory_pool().release_unused()

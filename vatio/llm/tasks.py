"""Running array functions on the executors."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Bytes of a slice of rows that array functions work on, unless a single row is larger.
SLICE = 4 << 20
PACKAGE = Path(__file__).resolve().parents[1]
_sent: set[str] = set()
#: Unless it is set, Spark hands over 10,000 rows at once, however long; this lies below SLICE, as a batch may exceed it by a row.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def send_package(spark: SparkSession) -> None:
    """Give the executors this package, once per application, and its session batches of a few megabytes."""
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(SLICE * 7 // 8))
    context = spark.sparkContext
    if context.applicationId in _sent:
        return
    target = os.path.join(tempfile.mkdtemp(prefix="vatio-"), "vatio_tasks.zip")
    with zipfile.ZipFile(target, "w") as archive:
        for path in sorted(PACKAGE.rglob("*.py")):
            archive.write(path, path.relative_to(PACKAGE.parent))
    context.addPyFile(target)
    _sent.add(context.applicationId)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in halves of halves, each of a few megabytes, so that what is computed of one stays small."""
    if batch.nbytes <= SLICE or batch.num_rows < 2:
        yield batch
        return
    half = batch.num_rows // 2
    yield from slices(batch.slice(0, half))
    yield from slices(batch.slice(half))


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows, a few megabytes at a time.  Python processes outlive their tasks, so they give back what Arrow keeps in reserve."""
    while (batch := next(batches, None)) is not None:
        yield from slices(batch)
    pa.default_memory_pool().release_unused()


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | pa.Table], schema: str) -> DataFrame:
    """``function`` applied to the rows, a few megabytes at a time."""
    send_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in map(function, small_batches(batches)):
            yield from out.to_batches() if isinstance(out, pa.Table) else [out]

    return df.mapInArrow(run, schema)
